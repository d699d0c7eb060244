checked AS (
    SELECT *, CASE
        WHEN NOT decoded THEN ['undecodable', NULL]
        WHEN event_id IS NULL THEN ['missing', 'event_id']
        WHEN event_type IS NULL THEN ['missing', 'event_type']
        WHEN session_id IS NULL THEN ['missing', 'session_id']
        WHEN (doc ->> 'timestamp') IS NULL THEN ['missing', 'timestamp']
        WHEN user_id IS NULL THEN ['missing', 'user_id']
        WHEN ts IS NULL THEN ['bad_timestamp', 'timestamp']
        WHEN length(city) > 100 THEN ['too_long', 'city']
        WHEN length(country) > 100 THEN ['too_long', 'country']
        WHEN length(device) > 20 THEN ['too_long', 'device']
        WHEN length(event_id) > 50 THEN ['too_long', 'event_id']
        WHEN length(event_type) > 50 THEN ['too_long', 'event_type']
        WHEN length(order_id) > 50 THEN ['too_long', 'order_id']
        WHEN length(payment_method) > 50 THEN ['too_long', 'payment_method']
        WHEN length(product_category) > 50 THEN ['too_long', 'product_category']
        WHEN length(product_id) > 50 THEN ['too_long', 'product_id']
        WHEN length(product_name) > 200 THEN ['too_long', 'product_name']
        WHEN length(reason) > 50 THEN ['too_long', 'reason']
        WHEN length(session_id) > 100 THEN ['too_long', 'session_id']
        WHEN length(user_id) > 50 THEN ['too_long', 'user_id']
        WHEN length(user_name) > 100 THEN ['too_long', 'user_name']
        WHEN length(user_segment) > 50 THEN ['too_long', 'user_segment']
        WHEN (doc ->> 'product_price') IS NOT NULL AND product_price IS NULL
            THEN ['bad_number', 'product_price']
        WHEN (doc ->> 'session_duration_seconds') IS NOT NULL AND session_duration_seconds IS NULL
            THEN ['bad_number', 'session_duration_seconds']
        WHEN (doc ->> 'total_amount') IS NOT NULL AND total_amount IS NULL
            THEN ['bad_number', 'total_amount']
    END AS fault
    FROM wire
)
