WITH
-- include first_deliveries,
timed AS (FROM kept WHERE ts IS NOT NULL AND session_id IS NOT NULL),
carts AS (
    SELECT session_id, last(user_id ORDER BY ts, delivery_id) AS user_id, max(ts) AS last_add_at,
           count(*) AS lines, coalesce(sum(product_price * quantity), 0)::DECIMAL(18, 2)
               AS cart_value
    FROM timed WHERE event_type = 'add_to_cart' GROUP BY session_id
)
SELECT *, session_id IN (SELECT session_id FROM timed WHERE event_type = 'checkout_start')
              AS checkout_started
FROM carts c
WHERE NOT EXISTS (FROM timed p WHERE p.event_type = 'purchase' AND p.session_id = c.session_id
                  AND p.ts BETWEEN last_add_at AND last_add_at + INTERVAL 30 MINUTE)
