"""Real-time serving layer: topic consumers, the metrics snapshot and dashboard queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.functions.clock import HOUR, SECOND
from shoptrail.operators import dashboard
from shoptrail.plans.common import (
    END_OF_TODAY,
    write_reports,
    resolve_output_folder,
    replay_messages,
    read_table_stream,
)
from shoptrail.schemas import METRIC_PREFIX
from shoptrail.sources.datasets import read_table
from shoptrail.streaming.jobs import await_all
from shoptrail.streaming.live import LiveThroughput, LiveTotals, LiveWindows
from shoptrail.streaming.monitor import ProgressMonitor, StoredLogOffsetRanges
from shoptrail.streaming.snapshot import Snapshot, flatten_snapshot_entries

REFRESH_INTERVAL = 2 * SECOND
FIRST_REFRESH = END_OF_TODAY - 3 * HOUR
LAST_REFRESH = END_OF_TODAY - REFRESH_INTERVAL


def live_totals_snapshot(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate the topics into the dashboard's five metric keys and return their final values."""
    folder = resolve_output_folder(spark, location, "live-totals")
    snapshot = Snapshot(folder / "snapshot")
    totals = LiveTotals(
        read_table_stream(spark, data_dir, "topic_messages"), snapshot, folder
    )
    totals.run()
    write_reports(folder, messages=totals.intake_report(), types=totals.type_report())
    entry = coalesce("name", lit("")).alias("entry")
    metric_values = flatten_snapshot_entries(snapshot.read())
    return metric_values.select(
        "metric_key", entry, "rank", "metric_value", "ttl_seconds"
    )


def live_window_snapshot(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute windowed metrics from topics and return the latest users, sales and top products."""
    folder = resolve_output_folder(spark, location, "live-windows")
    snapshot = Snapshot(folder / "snapshot")
    replay = replay_messages(data_dir, folder)
    metrics = LiveWindows(replay.stream(), snapshot, folder)
    replay.run(metrics.run)
    write_reports(folder, types=metrics.type_counts())
    entries = snapshot.read().filter(
        col("metric_key") != METRIC_PREFIX + "events_per_second"
    )
    return flatten_snapshot_entries(entries).select(
        "metric_key",
        coalesce("rank", lit(1)).alias("rank"),
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        col("category").alias("product_category"),
        "metric_value",
    )


def publish_window_throughput(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Publish ten-second throughput to the snapshot and return when each value is visible."""
    folder = resolve_output_folder(spark, location, "throughput")
    replay = replay_messages(data_dir, folder, batch_bytes)
    snapshot = Snapshot(folder / "snapshot")
    throughput = LiveThroughput(replay.stream(), snapshot, folder / "throughput")
    replay.run(throughput.job.drain)
    return throughput.timeline()


def stream_progress_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the windowed metric jobs and report rates, state, late rows and lag per micro-batch."""
    folder = resolve_output_folder(spark, location, "monitor")
    replay = replay_messages(data_dir, folder)
    monitor = ProgressMonitor(folder / "progress", StoredLogOffsetRanges(replay.table))
    metrics = LiveWindows(
        monitor.watch(replay.stream()), Snapshot(folder / "snapshot"), folder
    )

    def drain() -> None:
        with monitor.running(metrics.jobs) as queries:
            while not await_all(queries, patience=5 * SECOND):
                monitor.record(queries)

    replay.run(drain)
    return monitor.read()


def dashboard_readings(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_REFRESH,
    last: datetime = LAST_REFRESH,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Return the dashboard's headline metrics as of each refresh.

    Also registers the final refresh's panels as the temp views ``dashboard_top_products``,
    ``dashboard_event_types`` and ``dashboard_funnel``.
    """
    writes = read_table(spark, data_dir, "metric_writes")
    final_refresh = dashboard.get_values_as_of(writes, last - (last - first) % interval)
    for name, panel in dashboard.build_panels(final_refresh).items():
        panel.createOrReplaceTempView(f"dashboard_{name}")
    return dashboard.get_headline_metrics(
        dashboard.get_values_per_refresh(writes, first, last, interval)
    )
