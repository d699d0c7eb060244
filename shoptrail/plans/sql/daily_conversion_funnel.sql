WITH days AS (
    SELECT ts::DATE AS metric_date,
           count(*) FILTER (event_type = 'session_start') AS starts,
           count(*) FILTER (event_type = 'product_view') AS views,
           count(*) FILTER (event_type = 'add_to_cart') AS carts,
           count(*) FILTER (event_type = 'checkout_start') AS checkouts,
           count(*) FILTER (event_type = 'purchase') AS sales,
           coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2)
               AS total_revenue
    FROM raw_events GROUP BY ALL
)
SELECT metric_date, starts AS total_sessions, views AS product_views, carts AS cart_adds,
       checkouts AS checkouts_started, sales AS purchases_completed,
       (round(10000 * views / nullif(starts, 0)) / 100)::DECIMAL(18, 2) AS view_rate,
       (round(10000 * carts / nullif(starts, 0)) / 100)::DECIMAL(18, 2) AS cart_rate,
       (round(10000 * checkouts / nullif(starts, 0)) / 100)::DECIMAL(18, 2) AS checkout_rate,
       (round(10000 * sales / nullif(starts, 0)) / 100)::DECIMAL(18, 2) AS purchase_rate,
       (round(10000 * (views - carts) / nullif(views, 0)) / 100)::DECIMAL(18, 2)
           AS view_to_cart_drop,
       (round(10000 * (carts - checkouts) / nullif(carts, 0)) / 100)::DECIMAL(18, 2)
           AS cart_to_checkout_drop,
       (round(10000 * (checkouts - sales) / nullif(checkouts, 0)) / 100)::DECIMAL(18, 2)
           AS checkout_to_purchase_drop,
       total_revenue,
       (round(100 * total_revenue / nullif(sales, 0)) / 100)::DECIMAL(18, 2) AS avg_order_value
FROM days
