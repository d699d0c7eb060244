WITH steps AS (
    SELECT *, event_type IS DISTINCT FROM
              lag(event_type) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS is_step
    FROM raw_events WHERE session_id <> ''
),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY ts, event_id) FILTER (is_step) AS path,
           sum(total_amount) FILTER (event_type = 'purchase') AS amount
    FROM steps GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS rank, path, count(*) AS sessions,
       100 * count(*) / sum(count(*)) OVER () AS share_pct, coalesce(sum(amount), 0)::DECIMAL(18, 2)
           AS revenue
FROM paths
GROUP BY path
QUALIFY rank <= 50
