WITH
-- include decoded_messages,
-- include history_rules
SELECT topic, msg_partition, msg_offset, fault[1] AS reject_reason, fault[2] AS field_name
FROM checked
WHERE fault IS NOT NULL
