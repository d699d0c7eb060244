WITH
-- include first_deliveries,
marked AS (
    SELECT *, coalesce(delivery_id >= (
        SELECT min(delivery_id) FROM shop_events WHERE arrived_at >= TIMESTAMP '2025-04-13'
    ), false) AS is_new
    FROM kept WHERE ts IS NOT NULL
),
touches AS (
    SELECT ts, is_new, event_type, user_id, product_id, NULL AS order_id, NULL AS line
    FROM marked WHERE event_type IN ('product_view', 'add_to_cart')
    UNION ALL
    SELECT ts, is_new, event_type, NULL, line.product_id, order_id, line
    FROM (SELECT *, unnest(items) AS line FROM marked WHERE event_type = 'purchase')
),
products AS (
    SELECT ts::DATE AS metric_date, product_id, bool_and(is_new) AS all_new,
           bool_or(is_new) AS any_new,
           count(DISTINCT user_id) FILTER (event_type = 'product_view') AS unique_viewers,
           count(*) FILTER (event_type = 'product_view') AS total_views,
           count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
           count(DISTINCT order_id) AS purchases,
           coalesce(sum(line.quantity), 0)::BIGINT AS units_sold,
           coalesce(sum(line.subtotal), 0)::DECIMAL(18, 2) AS total_revenue
    FROM touches WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT metric_date, product_id,
       CASE WHEN bool_and(all_new) OVER dates THEN 'inserted'
            WHEN bool_or(any_new) OVER dates THEN 'updated' ELSE 'kept' END AS change,
       unique_viewers, total_views, cart_adds, purchases, units_sold, total_revenue,
       if(total_views > 0 AND row_number() OVER ranking <= 20, row_number() OVER ranking, NULL)::INT
           AS rank
FROM products
WINDOW dates AS (PARTITION BY metric_date),
       ranking AS (PARTITION BY metric_date ORDER BY total_views DESC, product_id)
