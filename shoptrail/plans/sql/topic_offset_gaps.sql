WITH steps AS (
    SELECT topic, msg_partition,
           msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
           broker_ts < max(broker_ts) OVER in_order AS is_behind
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS messages, count(*) FILTER (skipped > 0) AS gaps,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       coalesce(max(skipped), 0) AS longest_gap, count(*) FILTER (is_behind) AS out_of_time_order
FROM steps GROUP BY topic, msg_partition
