SELECT date_trunc('minute', arrived_at) AS window_start, count(DISTINCT user_id) AS active_users,
       count(*) AS total_events
FROM shop_events
GROUP BY ALL
