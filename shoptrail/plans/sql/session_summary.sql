WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, event_id) AS n FROM raw_events
)
SELECT session_id, first(user_id ORDER BY n) AS user_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS event_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration_seconds,
       max(n) FILTER (event_type = 'session_end') - 1 AS pages_viewed,
       coalesce(last(exit_reason ORDER BY n) FILTER (event_type = 'session_end'), 'unknown')
           AS exit_reason
FROM numbered
GROUP BY session_id
