WITH stepped AS (
    SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS step_start, nullif(user_id, '') AS shopper,
           arrived_at = min(arrived_at) OVER (PARTITION BY user_id) AS is_first
    FROM shop_events
)
SELECT step_start, count(*) AS events, count(DISTINCT shopper) FILTER (is_first) AS new_users,
       (sum(events) OVER w)::BIGINT AS total_events, (sum(new_users) OVER w)::BIGINT AS total_users
FROM stepped
GROUP BY step_start
WINDOW w AS (ORDER BY step_start)
