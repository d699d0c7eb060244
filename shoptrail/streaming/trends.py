"""Windowed streaming jobs for trending products, segment revenue and approximate distinct users."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from shoptrail.functions.arithmetic import money_sum
from shoptrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    interval_text,
    to_micros,
    period_start,
)
from shoptrail.functions.events import null_if_empty, coalesce_unknown, revenue
from shoptrail.operators.ranking import build_rank_order, get_top_n_per_group
from shoptrail.operators.selection import filter_by_event_type, filter_has_product
from shoptrail.operators.sketches import build_hll_sketch
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import PRODUCT_VIEW, PURCHASE
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import KeyedTable, PeriodIndexedLog
from shoptrail.streaming.jobs import StreamJob


def trending_job(
    feed: DataFrame,
    folder: StoragePath,
    n: int = 10,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> StreamJob:
    """Build a job that ranks the ``n`` most viewed products in each sliding window.

    ``length`` must be a multiple of ``slide``. Views are pre-aggregated into one bucket per slide.
    Every window affected by a batch, however old, is re-ranked from those counts and overwritten.
    """
    bucket = col("step")
    overlap_micros = to_micros(length - slide)

    def count_views_by_bucket(events_df: DataFrame) -> DataFrame:
        bucket_start = unix_micros(period_start("arrived_at", slide)).alias("step")
        # Group by product_name instead of taking its max() to avoid a sort-based aggregation.
        views_df = filter_has_product(filter_by_event_type(events_df, PRODUCT_VIEW))
        return views_df.groupBy(bucket_start, "product_id", "product_name").count()

    def explode_buckets_until(last_bucket: Column) -> Column:
        return explode(
            sequence(bucket - overlap_micros, last_bucket, lit(to_micros(slide)))
        )

    def rank_products(counts_df: DataFrame) -> DataFrame:
        products_df = (
            counts_df.withColumn("window_start", timestamp_micros("step"))
            .groupBy("window_start", "product_id")
            .agg(
                F.max("product_name").alias("product_name"),
                F.sum("count").alias("view_count"),
            )
        )
        return get_top_n_per_group(
            products_df, "window_start", build_rank_order("view_count", "product_id"), n
        )

    counts_log = PeriodIndexedLog(
        folder / "steps", count_views_by_bucket(feed).schema, "step"
    )
    rankings_table = KeyedTable(
        folder / "lists",
        rank_products(count_views_by_bucket(feed)).schema,
        ["window_start", "rank"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = counts_log.append(count_views_by_bucket(batch_df), batch_id)
        affected_df = counts_df.select(bucket).distinct()
        overlapping_df = counts_log.read(
            batch_id,
            affected_df.withColumn(
                "step", explode_buckets_until(bucket + overlap_micros)
            ),
        )
        exploded_df = counts_df.union(overlapping_df).withColumn(
            "step", explode_buckets_until(bucket)
        )
        window_starts_df = affected_df.withColumn(
            "step", explode_buckets_until(bucket)
        ).distinct()
        rankings_table.upsert(
            rank_products(exploded_df.join(window_starts_df, "step", "left_semi")),
            batch_id,
        )

    return StreamJob(folder, feed, "append", write_batch, rankings_table.read)


def build_segment_revenue_job(
    feed: DataFrame,
    read_users: Callable[[], DataFrame],
    folder: StoragePath,
    length: timedelta = HOUR,
) -> StreamJob:
    """Build a job that aggregates purchases and revenue by window, user segment and user country.

    User profiles are reloaded for each batch. Purchases are pre-aggregated per user, so the guest
    account adds only one row per window to the join. The totals are additive, so the job needs no
    streaming state and never drops late rows.
    """
    dimensions = ("user_segment", "country")

    def aggregate_by_segment(purchases_df: DataFrame) -> DataFrame:
        return (
            purchases_df.groupBy(
                period_start("arrived_at", length).alias("window_start"), "user_id"
            )
            .agg(count("*").alias("purchases"), revenue().alias("revenue"))
            .join(read_users(), "user_id", "left")
            .groupBy(
                "window_start",
                *(coalesce_unknown(name).alias(name) for name in dimensions)
            )
            .agg(
                F.sum("purchases").alias("purchases"),
                money_sum("revenue").alias("revenue"),
            )
        )

    stream_df = filter_by_event_type(feed, PURCHASE).select(
        "arrived_at", "user_id", "event_type", "total_amount"
    )
    table = KeyedTable(
        folder / "totals",
        aggregate_by_segment(stream_df).schema,
        ["window_start", *dimensions],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(aggregate_by_segment(batch_df), batch_id)

    return StreamJob(folder, stream_df, "append", write_batch, table.read)


def approx_users_job(
    feed: DataFrame,
    folder: StoragePath,
    length: timedelta = DAY,
    slide: timedelta = HOUR,
) -> StreamJob:
    """Build a job that estimates distinct users over long sliding windows.

    Events, however late, are merged into one stored HyperLogLog sketch per ``slide``, of at most
    16 KiB. Only the sketches, not the events, are replicated across the overlapping windows.
    """
    merge_exprs = F.sum("events").alias("events"), hll_union_agg("users").alias("users")

    def aggregate_by_bucket(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(period_start("arrived_at", slide).alias("step")).agg(
            count("*").alias("events"),
            build_hll_sketch(null_if_empty("user_id")).alias("users"),
        )

    sketch_table = KeyedTable(
        folder / "steps", aggregate_by_bucket(feed).schema, ["step"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint_reliably(aggregate_by_bucket(batch_df))
        combined_df = new_df.union(
            sketch_table.read(before=batch_id, among=new_df.select("step"))
        )
        sketch_table.upsert(combined_df.groupBy("step").agg(*merge_exprs), batch_id)

    def read_result() -> DataFrame:
        window = F.window("step", interval_text(length), interval_text(slide))
        window_start = col("window.start").alias("window_start")
        approx_users = hll_sketch_estimate("users").alias("approx_users")
        return (
            sketch_table.read()
            .groupBy(window)
            .agg(*merge_exprs)
            .select(window_start, "events", approx_users)
        )

    return StreamJob(folder, feed, "append", write_batch, read_result)
