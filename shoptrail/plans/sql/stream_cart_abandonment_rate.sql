SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
       count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS carts,
       count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchases,
       100 * (carts - purchases) / nullif(carts, 0) AS abandonment_pct
FROM shop_events
WHERE event_type IN ('add_to_cart', 'purchase')
GROUP BY window_start
