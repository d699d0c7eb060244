WITH timed AS (
    SELECT *, date_trunc('minute', ts) AS window_start,
           arrived_at <= window_start + INTERVAL 70 SECOND AS on_time
    FROM shop_events WHERE ts IS NOT NULL
)
SELECT window_start, count(*) FILTER (on_time) AS on_time_events,
       count(*) FILTER (NOT on_time) AS late_events,
       count(DISTINCT user_id) FILTER (on_time) AS active_users,
       coalesce(sum(total_amount) FILTER (on_time AND event_type = 'purchase'), 0)::DECIMAL(18, 2)
           AS revenue
FROM timed
GROUP BY ALL
