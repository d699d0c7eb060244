WITH stages(stage_no, stage, kind) AS (
    VALUES (1, 'Sessions', 'session_start'), (2, 'Product Views', 'product_view'),
           (3, 'Add to Cart', 'add_to_cart'), (4, 'Checkout', 'checkout_start'),
           (5, 'Purchase', 'purchase')
)
SELECT stage_no, stage, count(event_type) AS event_count,
       coalesce(100 * event_count / nullif(first(event_count) OVER w, 0), 100) AS pct_of_sessions,
       if(stage_no > 2, coalesce(100 * event_count / nullif(lag(event_count) OVER w, 0), 0), NULL)
           AS converted_pct,
       100 - converted_pct AS drop_pct
FROM stages LEFT JOIN shop_events ON event_type = kind
GROUP BY stage_no, stage
WINDOW w AS (ORDER BY stage_no)
