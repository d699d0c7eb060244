SELECT date_trunc('hour', ts) AS metric_timestamp, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS total_sessions,
       count(*) FILTER (event_type = 'product_view') AS product_views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2)
           AS total_revenue,
       (round(total_events / 36) / 100)::DECIMAL(18, 2) AS avg_events_per_second
FROM raw_events
GROUP BY metric_timestamp
