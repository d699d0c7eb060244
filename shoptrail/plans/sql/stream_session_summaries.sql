WITH gaps AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY session_id ORDER BY arrived_at)
                           + INTERVAL 30 MINUTE AS resumes
    FROM shop_events WHERE session_id IS NOT NULL
),
stretches AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY session_id ORDER BY arrived_at)
           AS stretch
    FROM gaps
)
SELECT session_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       first(user_id ORDER BY delivery_id) AS user_id, count(*) AS event_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration_seconds,
       coalesce(last(reason ORDER BY delivery_id) FILTER (event_type = 'session_end'), 'unknown')
           AS exit_reason
FROM stretches
GROUP BY session_id, stretch
