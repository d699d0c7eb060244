WITH gaps AS (
    SELECT *,
           coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true)
                  AS starts
    FROM raw_events WHERE user_id <> ''
),
visits AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM gaps
)
SELECT user_id, visit_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (event_type = 'purchase')
           AS purchases
FROM visits
GROUP BY ALL
