WITH
-- include decoded_messages,
routed AS (
    SELECT topic, msg_key,
           CASE WHEN event_type IN ('add_to_cart', 'remove_from_cart') THEN 'cart_events'
                WHEN event_type = 'purchase' THEN 'purchases'
                WHEN event_type IN ('session_start', 'session_end') THEN 'sessions'
                ELSE 'page_views' END AS expected_topic,
           if(expected_topic = 'sessions', coalesce(session_id, user_id), user_id) AS expected_key
    FROM wire WHERE decoded
)
SELECT topic, expected_topic, count(*) AS messages,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(nullif(expected_key, ''))) AS wrong_keys
FROM routed GROUP BY topic, expected_topic
