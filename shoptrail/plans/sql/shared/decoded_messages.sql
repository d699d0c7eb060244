texts AS (SELECT *, try(decode(msg_value)) AS body FROM topic_messages),
-- include decoded_texts
