WITH events AS (
    SELECT *, date_trunc('week', min(ts) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM raw_events WHERE user_id <> ''
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM events GROUP BY ALL)
SELECT cohort_week, ((ts::DATE - cohort_week) // 7)::INT AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_users AS retention_pct,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_no))::DECIMAL(18, 2)
           AS cumulative_revenue
FROM events JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
