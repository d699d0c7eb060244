WITH
-- include decoded_lines,
stages(stage_no, stage, kind) AS (
    VALUES (1, 'Sessions', 'session_start'), (2, 'Add to Cart', 'add_to_cart'),
           (3, 'Checkout Start', 'checkout_start'), (4, 'Purchase', 'purchase')
)
SELECT stage_no, stage, count(event_type) AS event_count,
       if(stage_no = 1, 100, 100 * event_count / nullif(first(event_count) OVER w, 0))
           AS pct_of_sessions,
       100 * (lag(event_count) OVER w - event_count) / nullif(lag(event_count) OVER w, 0)
           AS lost_pct
FROM stages LEFT JOIN wire ON event_type = kind
GROUP BY stage_no, stage
WINDOW w AS (ORDER BY stage_no)
