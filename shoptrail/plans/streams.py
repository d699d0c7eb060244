"""Streaming jobs that process the stored feed from start to finish.

Each job declares the columns it needs, so ordering a large feed shuffles only those columns.
Rerunning a job with the same location incrementally processes newly arrived files.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shoptrail.functions.clock import MINUTE, SECOND
from shoptrail.operators.carts import DEFAULT_ABANDONMENT_TIMEOUT
from shoptrail.plans.common import (
    write_reports,
    resolve_output_folder,
    replay_feed,
    read_table_stream,
)
from shoptrail.schemas import DELIVERY
from shoptrail.sources.datasets import read_users
from shoptrail.sources.feeds import FEED_ORDER
from shoptrail.streaming import dedup, event_time, metrics, sessions, trends, windows
from shoptrail.streaming.jobs import StreamJob

_CART_COLUMNS = ("session_id", "event_type", "product_id", "product_price", "quantity")


def stream_active_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count distinct users and events per minute."""
    return _run_updating_metric(
        spark, data_dir, location, metrics.active_users(), ["user_id"]
    )


def stream_revenue_per_minute(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute revenue, purchase count and average order value per minute."""
    return _run_updating_metric(
        spark,
        data_dir,
        location,
        metrics.revenue_metric(),
        ["event_type", "total_amount"],
    )


def stream_cart_abandonment_rate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compare add-to-cart sessions with purchasing sessions in five-minute windows."""
    columns = ["event_type", "session_id"]
    return _run_updating_metric(
        spark, data_dir, location, metrics.cart_abandonment_metric(), columns
    )


def stream_event_rate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute events per second and distinct users in ten-second windows."""
    return _run_updating_metric(
        spark, data_dir, location, metrics.event_rate_metric(), ["user_id"]
    )


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count users, events and product views in five-minute windows sliding every minute."""
    columns = ["event_type", "user_id"]
    return _run_updating_metric(
        spark, data_dir, location, metrics.sliding_activity(), columns
    )


def stream_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    low: int = 10,
    high: int = 10_000,
) -> DataFrame:
    """Emit one alert for each closed one-minute window with too few or too many events."""
    build_job = partial(windows.closing_job, metric=metrics.volume_alarms(low, high))
    return _run_replay_job(spark, data_dir, location, build_job, ["user_id"])


def stream_metric_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store per-minute metrics in long format: timestamp, metric name and value."""
    build_job = partial(
        windows.history_job, metric=metrics.metric_rows(), keys=["metric_name"]
    )
    return _run_replay_job(
        spark, data_dir, location, build_job, ["event_type", "user_id", "total_amount"]
    )


def stream_trending_products(
    spark: SparkSession, data_dir: str, location: str | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by views in five-minute windows sliding every minute."""
    build_job = partial(trends.trending_job, n=n)
    return _run_replay_job(
        spark,
        data_dir,
        location,
        build_job,
        ["event_type", "product_id", "product_name"],
    )


def stream_segment_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate hourly purchases and revenue by the segment and country in the user's profile."""
    folder = resolve_output_folder(spark, location, "segments")
    feed = read_table_stream(spark, data_dir, "shop_events")
    return trends.build_segment_revenue_job(
        feed, partial(read_users, spark, data_dir), folder
    ).drain()


def stream_approx_active_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct users in 24-hour windows sliding every hour."""
    return _run_replay_job(
        spark, data_dir, location, trends.approx_users_job, ["user_id"]
    )


def stream_event_time_windows(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    grace: timedelta = 10 * SECOND,
) -> DataFrame:
    """Count events per event-time minute, separating out those delayed by more than ``grace``."""
    return _run_replay_job(
        spark, data_dir, location, partial(event_time.event_time_job, grace=grace)
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate deliveries, dropping events already received in the previous seven days."""
    return _run_replay_job(spark, data_dir, location, dedup.dedup_job).select(
        "delivery_id",
        "event_id",
        "arrived_at",
        "ts",
        "event_type",
        "user_id",
        "total_amount",
    )


def stream_session_summaries(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    quiet: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Emit a summary of each session after the inactivity timeout given by ``quiet``."""
    columns = ["session_id", "user_id", "ts", "event_type", "reason"]
    return _run_replay_job(
        spark, data_dir, location, partial(sessions.summaries_job, quiet=quiet), columns
    )


def stream_abandoned_cart_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    wait: timedelta = DEFAULT_ABANDONMENT_TIMEOUT,
) -> DataFrame:
    """Emit an alert for each add-to-cart event not followed by a purchase within ``wait``."""
    build_job = partial(sessions.cart_alerts_job, wait=wait)
    return _run_replay_job(
        spark, data_dir, location, build_job, [*_CART_COLUMNS, "user_id"]
    )


def stream_open_carts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each cart's contents after applying all additions, removals and purchases."""
    columns = [*_CART_COLUMNS, "event_id"]
    return _run_replay_job(
        spark, data_dir, location, sessions.open_carts_job, columns, ["delivery_id"]
    )


def _run_updating_metric(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    metric: windows.WindowMetric,
    columns: list[str],
) -> DataFrame:
    return _run_replay_job(
        spark, data_dir, location, partial(windows.updating_job, metric=metric), columns
    )


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    build: Callable[..., StreamJob],
    columns: Sequence[str] = DELIVERY.names,
    order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Replay the feed through a job and return its result, treating the input as complete."""
    folder = resolve_output_folder(spark, location, "stream")
    replay = replay_feed(data_dir, folder, columns, order)
    job = replace(build(replay.stream(), folder=folder), tasks=replay.tasks())
    result = replay.run(job.drain)
    if "settled" not in job.side_outputs:
        return result
    late_count_df = job.side_outputs["late_arrivals"]().agg(count("*").alias("rows"))
    write_reports(folder, late_arrivals=late_count_df)
    return job.side_outputs["settled"]()
