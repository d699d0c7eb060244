SELECT date_trunc('minute', arrived_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT nullif(user_id, '')) AS active_users, count(*) AS events,
       count(*) FILTER (event_type = 'product_view') AS product_views
FROM shop_events, range(5) AS shifts(back)
GROUP BY ALL
