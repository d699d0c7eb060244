SELECT user_id, min(ts)::DATE AS cohort_date,
       (min(ts) FILTER (event_type = 'purchase'))::DATE AS first_purchase_date,
       first(total_amount ORDER BY ts, event_id) FILTER (event_type = 'purchase')
           AS first_purchase_amount,
       count(*) FILTER (event_type = 'purchase') AS total_purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2)
           AS lifetime_revenue,
       (DATE '2025-04-13' - first_purchase_date)::INT AS days_since_first_purchase,
       count(DISTINCT session_id) AS total_sessions, max(ts)::DATE AS last_session_date,
       DATE '2025-04-13' - last_session_date <= 30 AS is_active
FROM raw_events
WHERE ts::DATE <= DATE '2025-04-13'
GROUP BY user_id
