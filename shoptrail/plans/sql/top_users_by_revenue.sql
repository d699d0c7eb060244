SELECT row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, user_id, user_name)::INT
           AS rank,
       user_id, user_name, sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM raw_events
WHERE event_type = 'purchase'
GROUP BY user_id, user_name
QUALIFY rank <= 10
