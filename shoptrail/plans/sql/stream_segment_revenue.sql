SELECT date_trunc('hour', arrived_at) AS window_start,
       coalesce(u.user_segment, 'unknown') AS user_segment, coalesce(u.country, 'unknown')
           AS country,
       count(*) AS purchases, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM shop_events LEFT JOIN shop_users u USING (user_id)
WHERE event_type = 'purchase'
GROUP BY ALL
