"""Deduplication and delivery quality metrics. The lowest delivery id per event is canonical."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    min_by,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from shoptrail.functions.arithmetic import sum_or_zero, integer_divide
from shoptrail.functions.clock import HOUR, SECOND, to_micros, micros_between, utc_date
from shoptrail.operators import sequences
from shoptrail.operators.selection import filter_not_null
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.runtime import checkpoint_reliably, fits_broadcast
from shoptrail.schemas import EVENT

_REPORT_COLUMNS = (
    "delivery_id",
    "arrived_at",
    "ts",
    "event_type",
    "session_id",
    "user_id",
    "device",
    "total_amount",
)


def deduplicate_deliveries(
    feed: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Return ``columns`` from each event's first delivery, if that delivery matches ``condition``.

    A duplicate may differ from the first delivery in any column, so the filter cannot run before
    deduplication. For non-matching rows, only the two ids are shuffled, not the payload. Rows
    with a null event id are dropped.
    """
    payload = struct(*columns)
    if condition is not None:
        payload = when(condition, payload)
    first_deliveries = (
        filter_not_null(feed, "event_id")
        .select("event_id", "delivery_id", payload.alias("event"))
        .groupBy("event_id")
        .agg(min_by("event", "delivery_id").alias("event"))
    )
    return filter_not_null(first_deliveries, "event").select("event.*")


def deduplicate_deliveries_selective(
    feed: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Deduplicate like ``deduplicate_deliveries``, optimized for a highly selective filter.

    The filter is pushed down to the scan, so only matching candidates are sorted. They are checked
    against each event's lowest delivery id, which reads just two columns of the feed. If the
    candidate hashes are small enough to broadcast, all other events are pruned before the shuffle.
    """
    deliveries = filter_not_null(feed, "event_id")
    candidates = deliveries.filter(condition)
    candidate_hashes = candidates.select(xxhash64("event_id").alias("hash"))
    if fits_broadcast(candidate_hashes):
        is_candidate = xxhash64("event_id") == col("hash")
        deliveries = deliveries.join(
            broadcast(candidate_hashes), is_candidate, "left_semi"
        )
    min_delivery_ids = deliveries.groupBy("event_id").agg(
        F.min("delivery_id").alias("lowest")
    )
    first_candidates = candidates.groupBy("event_id").agg(
        F.min("delivery_id").alias("own"),
        min_by(struct(*columns), "delivery_id").alias("event"),
    )
    # Use <= because an equality would become a second join key and reshuffle both sides.
    first_deliveries = (
        first_candidates.hint("shuffle_hash")
        .join(min_delivery_ids, "event_id")
        .filter("own <= lowest")
    )
    return first_deliveries.select("event.*")


def delivery_conflicts(feed: DataFrame) -> DataFrame:
    """Return each event's first delivery, delivery count and a flag for conflicting duplicates.

    Deliveries are compared by content hash to avoid shuffling wide payloads.
    """
    return (
        filter_not_null(feed, "event_id")
        .select("event_id", *_REPORT_COLUMNS, _content_digest().alias("digest"))
        .groupBy("event_id")
        .agg(
            min_by(struct(*_REPORT_COLUMNS), "delivery_id").alias("first"),
            count_distinct("delivery_id").alias("deliveries"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
        .select("event_id", "first.*", "deliveries", "conflicting")
    )


def _content_digest() -> Column:
    """Hash the event payload. 64 bits suffice, as hashes are only compared within one event."""
    # Normalize first: JSON truncates timestamps to milliseconds and distinguishes 0.0 from -0.0.
    normalized = {
        "ts": unix_micros("ts"),
        "product_rating": col("product_rating") + 0.0,
    }
    content = (normalized.get(name, col(name)).alias(name) for name in EVENT.names)
    return xxhash64(to_json(struct(*content)))


def delay_profile(feed: DataFrame) -> DataFrame:
    """Compute delay metrics and out-of-order counts per arrival date. Quantiles are exact.

    A delivery is out of order if an earlier delivery in its session has a later event time.
    """
    deliveries = checkpoint_reliably(
        feed.select("delivery_id", "arrived_at", "ts", "session_id").distinct()
    )
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    delay_histogram = checkpoint_reliably(
        deliveries.groupBy(
            arrival_date, micros_between("ts", "arrived_at").alias("delay")
        ).count()
    )
    delay, count = col("delay"), col("count")
    delay_conditions = {
        "no_ts": delay.isNull(),
        "early": delay < 0,
        "over_10s": delay > to_micros(10 * SECOND),
        "over_2h": delay > to_micros(2 * HOUR),
    }
    counts = delay_histogram.groupBy("arrival_date").agg(
        F.sum(count).alias("deliveries"),
        *(
            sum_or_zero(when(condition, count)).alias(name)
            for name, condition in delay_conditions.items()
        ),
    )
    out_of_order_counts = (
        SkewAwareWindow.of(
            filter_not_null(deliveries, "session_id", "ts"),
            ["session_id"],
            ["delivery_id"],
        )
        .before(newest_ts=sequences.max_aggregator("ts"))
        .rows.groupBy(arrival_date)
        .agg(count_if(col("newest_ts") > col("ts")).alias("out_of_order"))
    )
    return (
        counts.join(
            _delay_quantiles(filter_not_null(delay_histogram, "delay")),
            "arrival_date",
            "left",
        )
        .join(out_of_order_counts, "arrival_date", "left")
        .fillna(0, "out_of_order")
    )


def _delay_quantiles(delay_histogram: DataFrame) -> DataFrame:
    cumulative_counts = SkewAwareWindow.of(
        delay_histogram, ["arrival_date"], ["delay"]
    ).through(last_place=sequences.sum_aggregator("count"))
    daily_totals = delay_histogram.groupBy("arrival_date").agg(
        F.sum("count").alias("size")
    )

    def percentile(pct: int) -> Column:
        nearest_rank = integer_divide(col("size") * pct + 99, 100)
        return F.min(when(col("last_place") >= nearest_rank, col("delay")))

    return (
        cumulative_counts.rows.join(daily_totals, "arrival_date")
        .groupBy("arrival_date")
        .agg(
            percentile(50).alias("median_delay_us"),
            percentile(99).alias("p99_delay_us"),
        )
    )
