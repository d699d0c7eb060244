WITH
-- include decoded_messages,
windows AS (
    SELECT time_bucket(INTERVAL 10 SECOND, broker_ts) + INTERVAL 10 SECOND AS shown_from,
           count(*) AS events
    FROM wire WHERE decoded GROUP BY ALL
),
followed AS (
    SELECT *, shown_from + INTERVAL 300 SECOND AS expiry,
           lead(shown_from) OVER (ORDER BY shown_from) AS next_from
    FROM windows
)
SELECT shown_from, least(expiry, next_from) AS shown_until,
       'realtime:events_per_second' AS metric_key, events / 10 AS metric_value,
       next_from IS NULL OR expiry < next_from AS lapses
FROM followed
