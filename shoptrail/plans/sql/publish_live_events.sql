SELECT CASE WHEN event_type IN ('add_to_cart', 'remove_from_cart') THEN 'cart_events'
            WHEN event_type = 'purchase' THEN 'purchases'
            WHEN event_type IN ('session_start', 'session_end') THEN 'sessions'
            ELSE 'page_views' END AS topic,
       nullif(if(topic = 'sessions', coalesce(session_id, user_id), user_id), '') AS msg_key,
       count(*) AS messages, count(DISTINCT event_id) AS events,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(total_amount)::DECIMAL(18, 2) AS amount
FROM shop_events
GROUP BY ALL
