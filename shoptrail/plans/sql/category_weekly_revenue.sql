WITH
-- include first_deliveries,
-- include purchased_lines,
weeks AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, coalesce(category, 'unknown') AS category,
           count(DISTINCT order_id) AS orders, coalesce(sum(line.quantity), 0)::BIGINT AS units,
           coalesce(sum(line.subtotal), 0)::DECIMAL(18, 2) AS revenue
    FROM lines LEFT JOIN shop_products p ON p.product_id = line.product_id
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, 100 * w.revenue / nullif(sum(w.revenue) OVER (PARTITION BY w.week_start), 0)
           AS share_pct,
       (w.revenue - coalesce(e.revenue, 0))::DECIMAL(18, 2) AS revenue_change
FROM weeks w LEFT JOIN weeks e ON e.category = w.category AND e.week_start = w.week_start - 7
