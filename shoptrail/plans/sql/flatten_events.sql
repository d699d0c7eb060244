SELECT delivery_id, event_id, ts, event_type, session_id, user_id, user_name, user_segment, device,
       location.city AS city, location.country AS country, product_id, product_name, product_price,
       product_category, order_id, total_amount, payment_method, session_duration_seconds,
       reason AS exit_reason
FROM shop_events
