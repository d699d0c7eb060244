SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, min(ts) AS first_event, max(ts) AS last_event
FROM raw_events
