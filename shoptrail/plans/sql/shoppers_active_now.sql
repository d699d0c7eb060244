SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'product_view') AS product_views,
       max(ts) AS last_ts, last(event_type ORDER BY ts, event_id) AS last_event_type,
       last(session_id ORDER BY ts, event_id) AS last_session_id
FROM raw_events
WHERE user_id <> '' AND ts BETWEEN '2025-04-13 23:55:00+00' AND '2025-04-14 00:00:00+00'
GROUP BY ALL
