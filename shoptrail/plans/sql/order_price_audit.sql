WITH
-- include first_deliveries,
priced AS (
    SELECT *, [line.price * line.quantity FOR line IN items] AS amounts
    FROM kept WHERE event_type = 'purchase'
)
SELECT event_id, order_id, total_amount,
       if(list_count(amounts) = len(amounts), list_sum(amounts), NULL)::DECIMAL(18, 2)
           AS expected_subtotal,
       round(expected_subtotal * 0.08, 2)::DECIMAL(18, 2) AS expected_tax,
       (10 * (expected_subtotal < 50)::INT)::DECIMAL(18, 2) AS expected_shipping,
       (expected_subtotal + expected_tax + expected_shipping)::DECIMAL(18, 2) AS expected_total,
       CASE WHEN expected_subtotal IS NULL THEN 'unpriceable'
            WHEN subtotal IS DISTINCT FROM expected_subtotal THEN 'subtotal'
            WHEN tax IS DISTINCT FROM expected_tax THEN 'tax'
            WHEN shipping IS DISTINCT FROM expected_shipping THEN 'shipping'
            WHEN total_amount IS DISTINCT FROM expected_total THEN 'total_amount'
            ELSE 'ok' END AS verdict,
       count(order_id) OVER (PARTITION BY order_id ORDER BY delivery_id) > 1 AS repeated_order
FROM priced
