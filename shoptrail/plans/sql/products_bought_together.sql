WITH
-- include first_deliveries,
-- include purchased_lines,
baskets AS (
    SELECT order_id, line.product_id AS product, count(*) OVER (PARTITION BY product) AS orders
    FROM lines WHERE order_id IS NOT NULL AND product IS NOT NULL GROUP BY order_id, product
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       (SELECT count(DISTINCT order_id) FROM baskets) * count(*) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
