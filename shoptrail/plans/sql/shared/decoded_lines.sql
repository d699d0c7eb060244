texts AS (SELECT *, line AS body FROM event_lines),
-- include decoded_texts
