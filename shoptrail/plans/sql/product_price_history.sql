WITH views AS (
    SELECT *, product_price IS DISTINCT FROM
              lag(product_price) OVER (PARTITION BY product_id ORDER BY ts, event_id) AS is_change
    FROM raw_events
    WHERE event_type = 'product_view' AND product_id IS NOT NULL AND product_price IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY product_id ORDER BY ts, event_id)
                  AS period_no
    FROM views
)
SELECT product_id, period_no, min(product_price) AS price, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to, count(*)
           AS views
FROM numbered
GROUP BY product_id, period_no
