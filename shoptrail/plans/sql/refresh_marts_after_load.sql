WITH events AS (
    SELECT *, ingestion_timestamp >= '2025-04-13 00:00:00+00' AS is_new,
           count(DISTINCT user_id) OVER (PARTITION BY date_trunc('hour', ts)) AS hour_users
    FROM raw_events
)
SELECT ts::DATE AS metric_date,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS change,
       count(DISTINCT user_id) AS user_rows, count(DISTINCT (user_id, session_id)) AS user_sessions,
       count(DISTINCT hour(ts)) AS hour_rows, count(*) AS events, max(hour_users)
           AS peak_hour_users,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue
FROM events
GROUP BY metric_date
