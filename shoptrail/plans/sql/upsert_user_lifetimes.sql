SELECT user_id,
       CASE WHEN min(ingestion_timestamp) >= '2025-04-13 00:00:00+00' THEN 'inserted'
            WHEN max(ingestion_timestamp) >= '2025-04-13 00:00:00+00' THEN 'updated'
            ELSE 'kept' END AS change,
       min(ts)::DATE AS cohort_date, max(ts)::DATE AS last_session_date,
       count(DISTINCT session_id) AS total_sessions,
       count(*) FILTER (event_type = 'purchase') AS total_purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2)
           AS lifetime_revenue,
       (min(ts) FILTER (event_type = 'purchase'))::DATE AS first_purchase_date,
       first(total_amount ORDER BY ts, event_id) FILTER (event_type = 'purchase')
           AS first_purchase_amount
FROM raw_events
GROUP BY user_id
