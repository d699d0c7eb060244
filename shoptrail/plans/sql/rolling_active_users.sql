WITH days AS (
    SELECT DISTINCT user_id, ts::DATE AS day, (min(ts) OVER (PARTITION BY user_id))::DATE
           AS first_day
    FROM raw_events WHERE user_id <> ''
)
SELECT metric_date, count(DISTINCT user_id) FILTER (first_day = metric_date) AS new_users,
       count(DISTINCT user_id) FILTER (day = metric_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > metric_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS metric_date FROM days)
JOIN days ON day BETWEEN metric_date - 29 AND metric_date
GROUP BY metric_date
