"""Streaming event deduplication with bounded state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    struct,
    when,
)

from shoptrail.functions.clock import HOUR, interval_text, period_start, shift_timestamp
from shoptrail.operators import sequences
from shoptrail.operators.selection import filter_not_null
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.runtime import broadcast_if_small, checkpoint_reliably
from shoptrail.sources.feeds import FEED_ORDER
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog
from shoptrail.streaming.jobs import (
    UPDATING_WATERMARK_DELAY,
    StreamJob,
    with_arrival_watermark,
    with_batch_timestamp,
)
from shoptrail.streaming.lateness import WatermarkTracker

TOPIC_RETENTION = 168 * HOUR


def dedup_job(
    feed: DataFrame,
    folder: StoragePath,
    memory: timedelta = TOPIC_RETENTION,
    delay: timedelta = UPDATING_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that appends deliveries whose event id was not seen within the ``memory`` TTL.

    A dropped duplicate still resets the TTL of its id. Deliveries with a null event id are always
    kept. The state stores only ids and timestamps and flags the few duplicated ids, so all other
    payloads bypass aggregation. Dropped deliveries go to the ``repeats`` side output.

    A delivery more than ``delay`` late is not covered by the state, and is kept unless its event is
    already in the output. If an earlier copy arrives after a later one was emitted, ``settled``
    returns the earlier one instead.
    """
    duplicate_ids_df = _find_duplicate_ids(with_arrival_watermark(feed, delay), memory)
    payloads_df = feed.select(struct(*feed.columns).alias("row"))
    stream_df = duplicate_ids_df.unionByName(payloads_df, allowMissingColumns=True)
    watermark_tracker = WatermarkTracker(feed, folder, timedelta(0))
    output_log = BatchLog(folder / "events", feed.schema)
    duplicates_log = BatchLog(folder / "repeats", feed.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_reliably(batch_df)
        deliveries_df = filter_not_null(batch_df, "row").select("row.*")
        watermark_update = watermark_tracker.advance(deliveries_df, batch_id)
        is_late = watermark_update.was_closed(shift_timestamp("arrived_at", delay))
        join_keys = {
            "identity": _dedup_key(),
            "period": period_start("arrived_at", memory),
        }
        duplicate_keys_df = broadcast_if_small(
            checkpoint_reliably(filter_not_null(batch_df, "period").drop("row"))
        )
        joined_df = deliveries_df.withColumns(join_keys).join(
            duplicate_keys_df, list(join_keys), "left"
        )
        is_possible_duplicate = col("deliveries").isNotNull() | is_late
        candidates_df = checkpoint_reliably(joined_df.filter(is_possible_duplicate))

        retained_df = candidates_df.filter(
            ~is_late & (col("arrived_at") == col("passes_at"))
        )
        if (
            watermark_update.has_late_rows
            and not candidates_df.filter(is_late).isEmpty()
        ):
            emitted_ids_df = output_log.read(before=batch_id).select(
                _dedup_key().alias("identity")
            )
            unseen_df = candidates_df.filter(is_late).join(
                emitted_ids_df, "identity", "left_anti"
            )
            retained_df = retained_df.unionByName(
                _deduplicate_deliveries(checkpoint_reliably(unseen_df), memory)
            )
        earliest_row = min_by(struct(*feed.columns), struct(*FEED_ORDER)).alias("row")
        retained_df = checkpoint_reliably(
            retained_df.groupBy(*join_keys).agg(earliest_row).select("row.*")
        )
        duplicates_log.append(
            candidates_df.join(retained_df, "delivery_id", "left_anti"), batch_id
        )
        output_log.append(
            joined_df.filter(~is_possible_duplicate)
            .select(*feed.columns)
            .union(retained_df),
            batch_id,
        )

    def read_settled() -> DataFrame:
        if not watermark_tracker.has_late_rows():
            return output_log.read()
        return _deduplicate_deliveries(
            output_log.read().union(duplicates_log.read()), memory
        )

    side_outputs = watermark_tracker.side_outputs(read_settled) | {
        "repeats": duplicates_log.read
    }
    return StreamJob(
        folder, stream_df, "update", write_batch, output_log.read, side_outputs
    )


def _dedup_key() -> Column:
    """Return the deduplication key: the event id, or the delivery id if the event id is null."""
    return coalesce(concat(lit("e"), "event_id"), col("delivery_id").cast("string"))


def _find_duplicate_ids(arrivals_df: DataFrame, memory: timedelta) -> DataFrame:
    """Return each batch's duplicated ids, with the arrival time of the delivery to keep, if any.

    ``dropDuplicatesWithinWatermark`` would keep an arbitrary copy, and its state expiry depends on
    batch boundaries. Instead, time is split into periods of length ``memory``. Only an id's first
    arrival in a period is kept, and only if its last arrival in the previous period is more than
    ``memory`` earlier. The watermark evicts a period's state once the next period ends.
    """
    arrived_at = col("arrived_at")
    sliding_window = F.window(
        arrived_at, interval_text(2 * memory), interval_text(memory)
    )
    is_current_period = arrived_at >= shift_timestamp("window.start", memory)
    first_arrival = F.min(when(is_current_period, arrived_at))
    is_new = F.min(when(is_current_period, col("batch_stamp"))) == F.max("batch_stamp")
    is_within_ttl = first_arrival <= shift_timestamp(
        F.max(when(~is_current_period, arrived_at)), memory
    )
    retained_arrival = when(is_new & ~is_within_ttl.eqNullSafe(True), first_arrival)
    return (
        with_batch_timestamp(arrivals_df)
        .select(
            "batch_stamp", arrived_at, _dedup_key().alias("identity"), sliding_window
        )
        .groupBy("window", "identity")
        .agg(retained_arrival.alias("passes_at"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
        .withColumn("period", shift_timestamp("window.start", memory))
        .drop("window")
    )


def _deduplicate_deliveries(deliveries_df: DataFrame, memory: timedelta) -> DataFrame:
    """Deduplicate stored deliveries using the same rule as the streaming job."""
    window = SkewAwareWindow.of(
        deliveries_df.withColumn("id", _dedup_key()), ["id"], FEED_ORDER
    )
    with_previous_df = window.before(
        previous=sequences.max_aggregator("arrived_at")
    ).rows
    is_duplicate = (
        col("arrived_at") <= shift_timestamp("previous", memory)
    ).eqNullSafe(True)
    return with_previous_df.filter(~is_duplicate).select(*deliveries_df.columns)
