WITH
-- include first_deliveries,
orders AS (
    SELECT session_id, 'ORD-' || upper(sha256(session_id)[:12]) AS order_id,
           list({product_id: product_id, product_name: product_name, price: product_price,
                 quantity: quantity, subtotal: (product_price * quantity)::DECIMAL(18, 2)}
                ORDER BY ts NULLS LAST, delivery_id) AS items,
           sum(product_price * quantity)::DECIMAL(18, 2) AS subtotal
    FROM kept
    WHERE event_type = 'add_to_cart' AND product_price IS NOT NULL AND quantity IS NOT NULL
        AND session_id IN (SELECT session_id FROM kept WHERE event_type = 'checkout_start')
    GROUP BY session_id
)
SELECT *, round(subtotal * 0.08, 2)::DECIMAL(18, 2) AS tax,
       if(subtotal < 50, 10, 0)::DECIMAL(18, 2) AS shipping,
       (subtotal + tax + shipping)::DECIMAL(18, 2) AS total_amount
FROM orders
