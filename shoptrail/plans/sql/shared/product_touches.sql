touches AS (
    SELECT ts, event_type, user_id, product_id, product_name, product_category,
           NULL AS order_id, NULL AS quantity, NULL AS subtotal
    FROM kept
    WHERE event_type IN ('product_view', 'add_to_cart')
    UNION ALL
    SELECT ts, 'purchase', NULL, line.product_id, line.product_name, NULL,
           order_id, line.quantity, line.subtotal
    FROM lines
)
