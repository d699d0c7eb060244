"""Topic audits: volume, routing, offset gaps, schema drift and reconciliation with history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)

from shoptrail.functions.arithmetic import coalesce_zero, sum_or_zero
from shoptrail.functions.clock import seconds_between, utc_date
from shoptrail.functions.events import coalesce_unknown
from shoptrail.functions.json_text import json_field_types, json_shape
from shoptrail.operators import sequences
from shoptrail.operators.selection import filter_not_null
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.wire import (
    ROUTING_COLUMNS,
    decode_events,
    route_events,
    wire_name,
)
from shoptrail.schemas import EVENT

_MIB = 1024 * 1024
_COMPARED_COLUMNS = ("event_type", "session_id", "user_id", "device")


def delivery_stats(messages: DataFrame) -> DataFrame:
    """Compute volume, decode failures, bytes, throughput and key skew per topic partition."""
    per_key = (
        decode_events(messages, "msg_value", ["event_type"])
        .groupBy("topic", "msg_partition", "msg_key")
        .agg(
            count("*").alias("messages"),
            count_if(~col("decoded")).alias("undecodable"),
            sum_or_zero(octet_length("msg_value")).alias("payload_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("broker_ts").alias("first_ts"),
            F.max("broker_ts").alias("last_ts"),
        )
    )
    has_null_key = col("msg_key").isNull()
    elapsed_seconds = greatest(
        seconds_between(F.min("first_ts"), F.max("last_ts")), lit(1.0)
    )
    return per_key.groupBy("topic", "msg_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("undecodable").alias("undecodable"),
        F.sum("payload_bytes").alias("payload_bytes"),
        (F.sum("payload_bytes") / _MIB).alias("payload_mib"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("messages") / elapsed_seconds).alias("messages_per_second"),
        sum_or_zero(when(has_null_key, col("messages"))).alias("keyless"),
        coalesce_zero(F.max(when(~has_null_key, col("messages")))).alias(
            "top_key_messages"
        ),
    )


def audit_routing(messages: DataFrame) -> DataFrame:
    """Count decodable messages and incorrect keys by actual and expected topic.

    Single-topic consumers miss misrouted messages, and an incorrect key breaks per-user ordering.
    """
    events = decode_events(messages, "msg_value", ROUTING_COLUMNS).filter("decoded")
    actual_routes = events.select(
        struct("topic", "msg_key").alias("found"), *ROUTING_COLUMNS
    )
    return (
        route_events(actual_routes)
        .groupBy("found.topic", col("topic").alias("expected_topic"))
        .agg(
            count("*").alias("messages"),
            count_if(~col("msg_key").eqNullSafe(col("found.msg_key"))).alias(
                "wrong_keys"
            ),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count missing offsets and out-of-order timestamps per partition.

    Gaps indicate lost or compacted messages. Out-of-order rows can be dropped by a watermark.
    """
    partition_cols = ["topic", "msg_partition"]
    offsets = messages.select(*partition_cols, "msg_offset", "broker_ts")
    with_previous = SkewAwareWindow.of(offsets, partition_cols, ["msg_offset"]).before(
        previous=sequences.max_aggregator("msg_offset"),
        newest_ts=sequences.max_aggregator("broker_ts"),
    )
    gap_size = coalesce_zero(col("msg_offset") - col("previous") - 1)
    return with_previous.rows.groupBy(*partition_cols).agg(
        count("*").alias("messages"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        count_if(col("broker_ts") < col("newest_ts")).alias("out_of_time_order"),
    )


def reconcile(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Count event ids per date found only in the topics, only in the history table, or in both.

    ``differing`` counts stored events that conflict with at least one message. All versions of an
    event match if and only if their min equals their max, so one aggregation replaces a join and
    combines duplicate messages before the shuffle.
    """
    version = struct(*_COMPARED_COLUMNS).alias("version")
    sent = filter_not_null(
        decode_events(messages, "msg_value", ["event_id", *_COMPARED_COLUMNS]),
        "event_id",
    )
    per_event = (
        sent.select("event_id", version, "broker_ts")
        .unionByName(
            history.select("event_id", version, "ts"), allowMissingColumns=True
        )
        .groupBy("event_id")
        .agg(
            F.min("broker_ts").alias("sent_at"),
            F.min("ts").alias("stored_ts"),
            (F.min("version") != F.max("version")).alias("differs"),
        )
    )
    is_sent = col("sent_at").isNotNull()
    is_stored = col("stored_ts").isNotNull()
    return per_event.groupBy(
        utc_date(coalesce("stored_ts", "sent_at")).alias("event_date")
    ).agg(
        count_if(is_sent & is_stored).alias("in_both"),
        count_if(~is_stored).alias("topics_only"),
        count_if(~is_sent).alias("history_only"),
        count_if(is_stored & col("differs")).alias("differing"),
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level fields per event type: their JSON types and whether the schema has them.

    Messages are aggregated by JSON shape first, so fields are extracted only once per group.
    """
    shape_counts = (
        decode_events(messages, "msg_value", ["event_type"])
        .filter("decoded")
        .groupBy(
            coalesce_unknown("event_type").alias("event_type"),
            json_shape(col("msg_value").cast("string")).alias("layout"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )
    fields = explode(json_field_types(col("layout"))).alias("field_name", "json_kind")
    return (
        shape_counts.select("*", fields)
        .groupBy("event_type", "field_name", "json_kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*map(wire_name, EVENT.names)))
    )
