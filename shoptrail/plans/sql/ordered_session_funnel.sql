WITH RECURSIVE stages(stage_no, event_type) AS (
    VALUES (1, 'session_start'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout_start'),
           (5, 'purchase')
),
steps AS (FROM raw_events JOIN stages USING (event_type) WHERE session_id <> ''),
reached AS (
    SELECT session_id, stage_no, min(ts) AS ts, NULL::DOUBLE AS seconds
    FROM steps WHERE stage_no = 1 GROUP BY ALL
    UNION ALL
    SELECT s.session_id, s.stage_no, min(s.ts), (epoch_us(min(s.ts)) - epoch_us(r.ts)) / 1e6
    FROM reached r
    JOIN steps s ON s.session_id = r.session_id AND s.stage_no = r.stage_no + 1 AND s.ts >= r.ts
    GROUP BY s.session_id, s.stage_no, r.ts
)
SELECT stage_no, event_type, count(session_id) AS sessions,
       100 * sessions / nullif(lag(sessions) OVER (ORDER BY stage_no), 0) AS pct_of_previous,
       avg(seconds) AS avg_seconds
FROM stages LEFT JOIN reached USING (stage_no)
GROUP BY stage_no, event_type
