WITH
-- include decoded_lines,
-- include history_rules,
fates AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN 'rejected'
                   WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'already_stored'
                   WHEN row_number() OVER (PARTITION BY event_id, fault ORDER BY line_id) > 1
                       THEN 'repeated'
                   ELSE 'inserted' END AS fate
    FROM checked
)
SELECT file_name, count(*) AS lines, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'inserted')
           AS inserted,
       coalesce(sum(total_amount) FILTER (fate = 'inserted' AND event_type = 'purchase'), 0)
           ::DECIMAL(18, 2) AS inserted_revenue
FROM fates
GROUP BY file_name
