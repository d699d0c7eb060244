SELECT ts::DATE AS event_date, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (event_type = 'purchase')
           AS purchases,
       sum(if(event_type = 'purchase', total_amount, 0))::DECIMAL(18, 2) AS revenue
FROM raw_events
WHERE ts::DATE >= DATE '2025-04-06'
GROUP BY ALL
