SELECT delivery_id, event_id, e.user_id, u.user_id IS NOT NULL AS known_user,
       coalesce(u.name, e.user_name) AS user_name,
       coalesce(u.user_segment, e.user_segment) AS user_segment,
       coalesce(u.device, e.device) AS device,
       coalesce(u.city, e.location.city) AS city,
       coalesce(u.country, e.location.country) AS country,
       join_date
FROM shop_events e LEFT JOIN shop_users u ON e.user_id = u.user_id
