WITH kept AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1
        AND event_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
        AND session_id IS NOT NULL AND user_id IS NOT NULL
),
-- include purchased_lines,
-- include product_touches,
product_days AS (
    SELECT ts::DATE AS day, product_id, count(*) FILTER (event_type = 'product_view') AS views,
           sum(subtotal) AS amount,
           row_number() OVER (PARTITION BY day ORDER BY views DESC, product_id) AS rank
    FROM touches WHERE product_id IS NOT NULL GROUP BY day, product_id
),
events AS (SELECT *, if(event_type = 'purchase', total_amount, 0) AS amount FROM kept),
totals AS (
    SELECT 'daily_user_metrics' AS mart, count(DISTINCT (ts::DATE, user_id)) AS row_count,
           sum(amount) AS amount FROM events
    UNION ALL
    SELECT 'hourly_metrics', count(DISTINCT date_trunc('hour', ts)), sum(amount) FROM events
    UNION ALL
    SELECT 'daily_conversion_funnel', count(DISTINCT ts::DATE), sum(amount) FROM events
    UNION ALL
    SELECT 'user_cohorts', count(DISTINCT user_id), sum(amount)
    FROM events WHERE ts::DATE <= DATE '2025-04-13'
    UNION ALL
    SELECT 'daily_product_metrics', count(*), sum(amount) FROM product_days
    UNION ALL
    SELECT 'top_products_daily', count(*), sum(amount)
    FROM product_days WHERE views > 0 AND rank <= 20
)
SELECT mart, row_count, coalesce(amount, 0)::DECIMAL(18, 2) AS revenue FROM totals
