WITH
-- include decoded_lines,
-- include history_rules,
stored AS (
    FROM checked WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1
)
SELECT ts::DATE AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (event_type = 'session_start') AS starts,
       count(*) FILTER (event_type = 'product_view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS carts,
       count(*) FILTER (event_type = 'checkout_start') AS checkouts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue,
       (round(10000 * purchases / nullif(starts, 0)) / 100)::DECIMAL(18, 2) AS purchase_rate
FROM stored
GROUP BY event_date
