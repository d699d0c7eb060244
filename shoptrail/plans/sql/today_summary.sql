SELECT count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS total_sessions,
       count(*) AS total_events, sum((event_type = 'purchase')::INT)::BIGINT AS purchases,
       sum(if(event_type = 'purchase', total_amount, 0))::DECIMAL(18, 2) AS revenue
FROM raw_events
WHERE ts::DATE = DATE '2025-04-13'
