WITH
-- include first_deliveries,
-- include purchased_lines,
-- include product_touches
SELECT ts::DATE AS metric_date, product_id, max(product_name) AS product_name,
       max(product_category) AS product_category,
       count(DISTINCT user_id) FILTER (event_type = 'product_view') AS unique_viewers,
       count(*) FILTER (event_type = 'product_view') AS total_views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(DISTINCT order_id) AS purchases,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS total_revenue,
       (round(100 * total_revenue / nullif(units_sold, 0)) / 100)::DECIMAL(18, 2) AS avg_price,
       (round(10000 * cart_adds / nullif(total_views, 0)) / 100)::DECIMAL(18, 2)
           AS view_to_cart_rate,
       (round(10000 * purchases / nullif(cart_adds, 0)) / 100)::DECIMAL(18, 2)
           AS cart_to_purchase_rate,
       (round(10000 * purchases / nullif(total_views, 0)) / 100)::DECIMAL(18, 2)
           AS overall_conversion_rate
FROM touches
WHERE ts IS NOT NULL AND product_id IS NOT NULL
GROUP BY metric_date, product_id
