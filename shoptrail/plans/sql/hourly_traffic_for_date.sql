SELECT hour(ts)::INT AS hour_of_day, count(*) AS events, count(DISTINCT user_id) AS users
FROM raw_events
WHERE ts::DATE = DATE '2025-04-13'
GROUP BY ALL
