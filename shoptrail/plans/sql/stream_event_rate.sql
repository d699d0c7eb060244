SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(*) / 10 AS events_per_second
FROM shop_events
GROUP BY ALL
