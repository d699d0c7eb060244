SELECT 'raw_events' AS object_name, 'table' AS kind, count(*) AS row_count FROM raw_events
UNION ALL
SELECT unnest(['daily_user_metrics', 'daily_product_metrics', 'user_cohorts',
               'daily_conversion_funnel', 'hourly_metrics', 'top_products_daily']), 'table', 0
UNION ALL
SELECT 'v_today_summary', 'view', 1
UNION ALL
SELECT 'v_last_7_days_trend', 'view', count(DISTINCT ts::DATE)
FROM raw_events WHERE ts::DATE >= DATE '2025-04-06'
UNION ALL
SELECT 'v_top_products', 'view', least(count(DISTINCT (product_name, product_category)), 20)
FROM raw_events WHERE product_name IS NOT NULL
