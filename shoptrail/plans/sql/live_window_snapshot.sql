WITH
-- include decoded_messages,
events AS (SELECT *, date_trunc('minute', broker_ts) AS start FROM wire WHERE decoded),
users AS (
    SELECT count(DISTINCT user_id) AS users FROM events GROUP BY start ORDER BY start DESC LIMIT 1
),
sales AS (
    SELECT sum(total_amount) AS amount, count(total_amount) AS priced
    FROM events WHERE event_type = 'purchase' GROUP BY start ORDER BY start DESC LIMIT 1
)
SELECT 'realtime:top_products' AS metric_key,
       row_number() OVER (ORDER BY count(*) DESC, product_id, product_name, product_category)::INT
           AS rank,
       product_id, product_name, product_category, count(*)::DECIMAL(18, 2) AS metric_value
FROM events
WHERE event_type = 'product_view'
GROUP BY product_id, product_name, product_category
QUALIFY rank <= 10
UNION ALL
SELECT 'realtime:active_users', 1, NULL, NULL, NULL, users::DECIMAL(18, 2) FROM users
UNION ALL
SELECT 'realtime:revenue_last_minute', 1, NULL, NULL, NULL, amount::DECIMAL(18, 2) FROM sales
UNION ALL
SELECT 'realtime:avg_order_value', 1, NULL, NULL, NULL,
       (round(100 * amount / nullif(priced, 0)) / 100)::DECIMAL(18, 2) AS mean
FROM sales
