WITH
-- include decoded_messages,
keyed AS (SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS n FROM wire)
SELECT topic, msg_partition, count(*) AS messages, count(*) FILTER (NOT decoded) AS undecodable,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       payload_bytes / 1048576 AS payload_mib,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       messages / greatest(1, (epoch_us(max(broker_ts)) - epoch_us(min(broker_ts))) / 1e6)
           AS messages_per_second,
       count(*) FILTER (msg_key IS NULL) AS keyless, max(n) AS top_key_messages
FROM keyed
GROUP BY topic, msg_partition
