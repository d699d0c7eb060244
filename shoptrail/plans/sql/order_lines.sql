WITH
-- include first_deliveries,
-- include purchased_lines
SELECT event_id, line_no, order_id, user_id, ts, line.product_id, line.product_name, line.price,
       line.quantity, line.subtotal AS line_subtotal
FROM lines
