WITH
-- include decoded_lines
SELECT line_id, if(decoded, 'sent', 'failed') AS status,
       CASE WHEN event_type IN ('add_to_cart', 'remove_from_cart') THEN 'cart_events'
            WHEN event_type = 'purchase' THEN 'purchases'
            WHEN event_type IN ('session_start', 'session_end') THEN 'sessions'
            WHEN decoded THEN 'page_views' END AS topic,
       nullif(if(topic = 'sessions', coalesce(session_id, user_id), user_id), '') AS msg_key,
       event_id, if(decoded, line, NULL) AS msg_value
FROM wire
