added AS (
    SELECT * FROM checked
    WHERE fault IS NULL AND event_id NOT IN (SELECT event_id FROM raw_events)
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY broker_ts, topic, msg_partition, msg_offset) = 1
)
