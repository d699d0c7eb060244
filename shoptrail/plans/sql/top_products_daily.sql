WITH
-- include first_deliveries,
-- include purchased_lines,
viewed AS (
    SELECT ts::DATE AS metric_date, product_id, max(product_name) AS product_name,
           max(product_category) AS product_category, count(*) AS views
    FROM kept
    WHERE event_type = 'product_view' AND ts IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
sold AS (
    SELECT ts::DATE AS metric_date, line.product_id AS product_id,
           count(DISTINCT order_id) AS orders, sum(line.subtotal) AS amount
    FROM lines GROUP BY ALL
)
SELECT metric_date,
       row_number() OVER (PARTITION BY metric_date ORDER BY views DESC, product_id)::INT AS rank,
       product_id, product_name, product_category, views, coalesce(orders, 0) AS purchases,
       coalesce(amount, 0)::DECIMAL(18, 2) AS revenue
FROM viewed LEFT JOIN sold USING (metric_date, product_id)
QUALIFY rank <= 20
