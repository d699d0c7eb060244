WITH
-- include first_deliveries,
moves AS (
    SELECT session_id, product_id,
           list(if(event_type = 'add_to_cart', quantity, -quantity)::BIGINT ORDER BY delivery_id)
               AS steps,
           last(product_price ORDER BY delivery_id) FILTER (event_type = 'add_to_cart') AS price
    FROM kept m
    WHERE event_type IN ('add_to_cart', 'remove_from_cart')
        AND session_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
        AND NOT EXISTS (FROM kept p WHERE p.event_type = 'purchase'
                        AND p.session_id = m.session_id AND p.delivery_id > m.delivery_id)
    GROUP BY ALL
)
SELECT session_id, product_id,
       list_reduce(steps, lambda held, step: greatest(held + step, 0), 0::BIGINT) AS quantity,
       price, (price * quantity)::DECIMAL(18, 2) AS line_value
FROM moves
WHERE quantity > 0
