WITH
-- include decoded_messages,
-- include history_rules,
-- include added_events,
refused AS (SELECT * EXCLUDE (fault) FROM checked WHERE fault IS NOT NULL),
-- Text within a raised limit is hidden from the rules.
rechecked AS (
    WITH wire AS (
        SELECT * REPLACE (if(length(device) > 50, device, NULL) AS device,
                          if(length(user_name) > 200, user_name, NULL) AS user_name),
               device AS whole_device, user_name AS whole_name
        FROM refused
    ),
    -- include history_rules
    SELECT * FROM checked
),
held AS (
    SELECT event_id, ts, device, user_name, total_amount FROM raw_events
    UNION ALL SELECT event_id, ts, device, user_name, total_amount FROM added
),
judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN 'rejected'
        WHEN event_id IN (SELECT event_id FROM held) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY event_id, fault IS NULL
            ORDER BY broker_ts, topic, msg_partition, msg_offset) = 1 THEN 'inserted'
        ELSE 'repeated'
    END AS fate
    FROM rechecked
),
history AS (
    SELECT * FROM held
    UNION ALL
    SELECT event_id, ts, whole_device, whole_name, total_amount FROM judged WHERE fate = 'inserted'
)
SELECT topic, msg_partition, msg_offset, fate, history.*
FROM judged LEFT JOIN history ON history.event_id = if(fault IS NULL, judged.event_id, NULL)
