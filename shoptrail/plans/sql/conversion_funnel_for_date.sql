WITH stages(stage_no, stage, kind) AS (
    VALUES (1, 'Sessions', 'session_start'), (2, 'Views', 'product_view'),
           (3, 'Carts', 'add_to_cart'),
           (4, 'Checkouts', 'checkout_start'), (5, 'Purchases', 'purchase')
),
counts AS (
    SELECT stage_no, stage, sum((event_type = kind)::INT)::BIGINT AS event_count,
           first(event_count) OVER (ORDER BY stage_no) AS starts
    FROM stages LEFT JOIN raw_events ON ts::DATE = DATE '2025-04-13'
    GROUP BY stage_no, stage
)
SELECT stage_no, stage, event_count,
       if(stage_no = 1, 100, round(10000 * event_count / nullif(starts, 0)) / 100)::DECIMAL(18, 2)
           AS conversion_rate
FROM counts
