WITH
-- include decoded_messages,
ids AS (
    SELECT coalesce(min(h.ts), min(m.broker_ts))::DATE AS event_date,
           count(h.event_id) > 0 AS is_stored, count(m.event_id) > 0 AS is_sent,
           bool_or(m.event_type IS DISTINCT FROM h.event_type
                   OR m.session_id IS DISTINCT FROM h.session_id
                   OR m.user_id IS DISTINCT FROM h.user_id
                   OR m.device IS DISTINCT FROM h.device) AS differs
    FROM (FROM wire WHERE event_id IS NOT NULL) m FULL JOIN raw_events h ON m.event_id = h.event_id
    GROUP BY coalesce(m.event_id, h.event_id)
)
SELECT event_date, count(*) FILTER (is_stored AND is_sent) AS in_both,
       count(*) FILTER (NOT is_stored) AS topics_only, count(*) FILTER (NOT is_sent)
           AS history_only,
       count(*) FILTER (is_stored AND is_sent AND differs) AS differing
FROM ids
GROUP BY ALL
