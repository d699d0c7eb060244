WITH minutes AS (
    SELECT date_trunc('minute', arrived_at) AS start, count(*) AS events
    FROM shop_events GROUP BY ALL
),
gaps AS (
    SELECT lag(start) OVER w + INTERVAL 1 MINUTE AS silent_from, start AS resumed_at,
           date_diff('minute', silent_from, start) AS silent_minutes,
           lag(events) OVER w AS events_before, events AS events_after
    FROM minutes WINDOW w AS (ORDER BY start)
)
FROM gaps WHERE silent_minutes >= 5
