WITH dated AS (
    SELECT *, (min(ts) OVER (PARTITION BY session_id))::DATE AS start_date FROM raw_events
)
SELECT start_date, count(DISTINCT session_id) AS sessions, count(*) AS events,
       count(*) FILTER (ts::DATE > start_date) AS carried_over
FROM dated
GROUP BY ALL
