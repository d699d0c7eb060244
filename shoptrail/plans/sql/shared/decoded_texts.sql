objects AS MATERIALIZED (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS doc FROM texts
),
wire AS MATERIALIZED (
    SELECT *,
           doc IS NOT NULL AS decoded,
           doc ->> 'event_id' AS event_id,
           CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT[\d:.]+')
                THEN try_cast(doc ->> 'timestamp' AS TIMESTAMP) END AS ts,
           doc ->> 'event_type' AS event_type,
           doc ->> 'session_id' AS session_id,
           doc ->> 'user_id' AS user_id,
           doc ->> 'user_name' AS user_name,
           doc ->> 'user_segment' AS user_segment,
           doc ->> 'device' AS device,
           doc ->> '$.location.city' AS city,
           doc ->> '$.location.country' AS country,
           doc ->> 'product_id' AS product_id,
           doc ->> 'product_name' AS product_name,
           try_cast(doc ->> 'product_price' AS DECIMAL(10, 2)) AS product_price,
           doc ->> 'product_category' AS product_category,
           try_cast(doc ->> 'quantity' AS INT) AS quantity,
           doc ->> 'order_id' AS order_id,
           try_cast(doc ->> 'total_amount' AS DECIMAL(10, 2)) AS total_amount,
           doc ->> 'payment_method' AS payment_method,
           try_cast(doc ->> 'session_duration_seconds' AS INT) AS session_duration_seconds,
           doc ->> 'reason' AS reason
    FROM objects
)
