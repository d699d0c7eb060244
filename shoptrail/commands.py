"""CLI commands that run a deployment's jobs against its sources and sinks.

``topics`` is a ``kafka://host:port`` address or a directory. ``state`` is a per-job directory used
to resume after a restart. With a trigger interval (``every``), a job runs until interrupted;
otherwise it stops after processing its backlog. Batches are capped by
``spark.shoptrail.batchBytes`` unless ``batch_limit`` is set. ``limits`` raises field length limits,
e.g. ``device=50,user_name=200``.
"""

import inspect
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shoptrail.functions.clock import timestamp_lit
from shoptrail.operators import dashboard as dashboard_values
from shoptrail.operators import traffic
from shoptrail.operators.validation import raised_limits
from shoptrail.operators.wire import messages_to_feed
from shoptrail.schemas import DELIVERY
from shoptrail.sources import event_files, feeds
from shoptrail.sources.database import JdbcMetricTable
from shoptrail.sources.redis_mirror import RedisMirror
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.topics import RECEIVED_MESSAGE, open_topics
from shoptrail.streaming import (
    dedup,
    event_time,
    loading,
    metrics,
    producers,
    sessions,
    trends,
)
from shoptrail.streaming.jobs import (
    CLOSING_WATERMARK_DELAY,
    StreamJob,
    await_all,
    start_console_stream,
)
from shoptrail.streaming.live import LiveTotals, LiveWindows
from shoptrail.streaming.service import LiveService
from shoptrail.streaming.snapshot import Snapshot
from shoptrail.streaming.windows import closing_job, updating_job
from shoptrail.warehouse import backup, compaction, marts
from shoptrail.warehouse.catalog import Warehouse
from shoptrail.warehouse.lifetimes import LifetimeTable
from shoptrail.warehouse.quarantine import Quarantine
from shoptrail.warehouse.views import build_daily_report

DEFAULT_DATABASE = "shop"

# Job factories for ``follow``. Each takes an event feed and the job's state directory.
FEED_JOBS = {
    "active_users": lambda feed, state: updating_job(
        feed, metrics.active_users(), state
    ),
    "revenue": lambda feed, state: updating_job(feed, metrics.revenue_metric(), state),
    "cart_abandonment": lambda feed, state: updating_job(
        feed, metrics.cart_abandonment_metric(), state
    ),
    "event_rate": lambda feed, state: updating_job(
        feed, metrics.event_rate_metric(), state
    ),
    "sliding_activity": lambda feed, state: updating_job(
        feed, metrics.sliding_activity(), state
    ),
    "volume_alarms": lambda feed, state, delay=CLOSING_WATERMARK_DELAY: closing_job(
        feed, metrics.volume_alarms(), state, delay=delay
    ),
    "trending_products": trends.trending_job,
    "approx_users": trends.approx_users_job,
    "event_time": event_time.event_time_job,
    "dedup": dedup.dedup_job,
    "session_summaries": sessions.summaries_job,
    "cart_alerts": sessions.cart_alerts_job,
    "open_carts": sessions.open_carts_job,
}


def setup(
    spark: SparkSession,
    warehouse: str,
    database: str = DEFAULT_DATABASE,
    today: date | None = None,
) -> DataFrame:
    """Create the history table, marts and SQL views, preserving existing data."""
    catalog = Warehouse(spark, warehouse, database)
    catalog.set_up(today)
    return catalog.inventory()


def sql(
    spark: SparkSession,
    warehouse: str,
    statement: str,
    database: str = DEFAULT_DATABASE,
    today: date | None = None,
) -> DataFrame:
    """Run a SQL statement against the warehouse's tables, views and funnel function."""
    catalog = Warehouse(spark, warehouse, database)
    catalog.set_up(today)
    catalog.use()
    return spark.sql(statement)


def replay(
    spark: SparkSession,
    files: str,
    topics: str,
    state: str,
    lines_per_second: int | None = None,
) -> DataFrame:
    """Replay JSON Lines files to the four topics."""
    sink = open_topics(spark, topics)
    return producers.build_replay_job(
        files, sink, StoragePath(spark, state), lines_per_second
    ).drain()


def publish(
    spark: SparkSession,
    feed: str,
    topics: str,
    state: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream typed events from a Parquet directory to the four topics."""
    events = feeds.read_parquet_stream(StoragePath(spark, feed), DELIVERY)
    job = producers.build_publish_job(
        events, open_topics(spark, topics), StoragePath(spark, state)
    )
    return job.drain(every)


def load(
    spark: SparkSession,
    topics: str,
    warehouse: str,
    state: str,
    batch_limit: int | None = None,
    every: timedelta | None = None,
    limits: str = "",
) -> dict[str, DataFrame]:
    """Load unconsumed events from the topics into the history table."""
    messages = open_topics(spark, topics).subscribe(batch_limit)
    history = Warehouse(spark, warehouse).history
    job = loading.load_job(
        messages, history, StoragePath(spark, state), limits=raised_limits(limits)
    )
    return {"messages": job.drain(every), "history": job.side_outputs["table_stats"]()}


def reload(spark: SparkSession, warehouse: str, state: str, limits: str) -> DataFrame:
    """Reprocess the records quarantined by the loader with this state, using higher length limits."""
    history = Warehouse(spark, warehouse).history
    state_dir = StoragePath(spark, state)
    loader = loading.message_loader(
        RECEIVED_MESSAGE, history, state_dir, limits=raised_limits(limits)
    )
    Quarantine(loader).reload()
    return Quarantine(loader).fates().groupBy("fate", "reject_reason").count()


def update(
    spark: SparkSession,
    topics: str,
    warehouse: str,
    state: str,
    as_of: date | None = None,
    batch_limit: int | None = None,
    limits: str = "",
) -> dict[str, DataFrame]:
    """Load unconsumed events, then bring all six marts up to date with the history table."""
    reports = load(spark, topics, warehouse, state, batch_limit, limits=limits)
    catalog = Warehouse(spark, warehouse)
    marts.catch_up(catalog, as_of or _today())
    return reports | {"marts": marts.compute_control_totals(catalog)}


def backfill(spark: SparkSession, files: str, warehouse: str, state: str) -> DataFrame:
    """Merge JSON Lines files directly into the history table."""
    history = Warehouse(spark, warehouse).history
    lines = event_files.read_lines(spark, files)
    return loading.backfill(lines, history, StoragePath(spark, state))


def ingest(
    spark: SparkSession, files: str, topics: str, warehouse: str, state: str
) -> DataFrame:
    """Ingest JSON Lines files into the history table via the topics, and return a daily report."""
    history = Warehouse(spark, warehouse).history
    loading.load_files(
        files, open_topics(spark, topics), history, StoragePath(spark, state)
    )
    return build_daily_report(history.read())


def export(spark: SparkSession, feed: str, location: str) -> DataFrame:
    """Export a Parquet directory of typed events to JSON Lines, and return counts by event type."""
    files = event_files.export_events(
        spark.read.schema(DELIVERY).parquet(feed), location
    )
    return traffic.type_counts(event_files.read_events(spark, files, ["event_type"]))


def rebuild(
    spark: SparkSession, feed: str, warehouse: str, as_of: date | None = None
) -> DataFrame:
    """Rebuild all six marts from a Parquet directory of typed events, as of today by default."""
    catalog = Warehouse(spark, warehouse)
    events = spark.read.schema(DELIVERY).parquet(feed)
    marts.rebuild_all(catalog, events, as_of or _today())
    return marts.compute_control_totals(catalog)


def refresh(
    spark: SparkSession,
    warehouse: str,
    loaded_since: datetime,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh all six marts and the user lifetimes table with recently loaded history."""
    catalog = Warehouse(spark, warehouse)
    history = catalog.history.read()
    new_events = history.filter(
        col("ingestion_timestamp") >= timestamp_lit(loaded_since)
    )
    marts.refresh_all(catalog, marts.get_event_dates(new_events), as_of or _today())
    LifetimeTable(StoragePath(spark, warehouse) / "user_lifetimes").merge(history)
    return marts.compute_daily_totals(catalog)


def compact(
    spark: SparkSession, warehouse: str, file_bytes: int = compaction.DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact small files in each date partition of the history table."""
    return compaction.compact_partitions(
        Warehouse(spark, warehouse).history, file_bytes
    )


def dump(
    spark: SparkSession, warehouse: str, target: str, today: date | None = None
) -> DataFrame:
    """Dump the warehouse's definitions and data to text files."""
    if not StoragePath(spark, warehouse).exists():
        raise FileNotFoundError(f"There is nothing at {warehouse}")
    return backup.dump_warehouse(
        Warehouse(spark, warehouse), StoragePath(spark, target), today
    )


def restore(
    spark: SparkSession, source: str, warehouse: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Restore a dump into a new warehouse."""
    return backup.restore_warehouse(
        StoragePath(spark, source), Warehouse(spark, warehouse, database)
    )


def totals(
    spark: SparkSession,
    topics: str,
    snapshot: str,
    state: str,
    every: timedelta | None = None,
    redis: str | None = None,
    batch_limit: int | None = None,
) -> dict[str, DataFrame]:
    """Update the five dashboard keys with running totals since the earliest message."""
    messages = open_topics(spark, topics).subscribe(batch_limit)
    consumer = LiveTotals(
        messages, _open_snapshot(spark, snapshot, redis), StoragePath(spark, state)
    )
    consumer.run(every)
    return {"messages": consumer.intake_report(), "types": consumer.type_report()}


def windows(
    spark: SparkSession,
    topics: str,
    snapshot: str,
    state: str,
    batch_limit: int | None = None,
    every: timedelta | None = None,
    redis: str | None = None,
) -> DataFrame:
    """Update the dashboard keys with users and sales from the latest one-minute window."""
    messages = open_topics(spark, topics).subscribe(batch_limit)
    consumer = LiveWindows(
        messages, _open_snapshot(spark, snapshot, redis), StoragePath(spark, state)
    )
    consumer.run(every)
    return consumer.type_counts()


def follow(
    spark: SparkSession,
    job: str,
    topics: str,
    state: str,
    every: timedelta | None = None,
    batch_limit: int | None = None,
    delay: timedelta | None = None,
) -> dict[str, DataFrame]:
    """Run a streaming job on the topics, such as revenue, volume_alarms or cart_alerts.

    ``delay`` is the watermark delay: how long a job that emits final rows waits for late events.
    """
    if job not in FEED_JOBS:
        raise ValueError(f"There is no job {job!r}; choose from {', '.join(FEED_JOBS)}")
    feed = messages_to_feed(open_topics(spark, topics).subscribe(batch_limit))
    options = {} if delay is None else {"delay": delay}
    if not options.keys() <= inspect.signature(FEED_JOBS[job]).parameters.keys():
        raise ValueError(f"The job {job} takes rows of any age and has no delay")
    return _run_to_completion(
        FEED_JOBS[job](feed, StoragePath(spark, state), **options), every
    )


def record(
    spark: SparkSession,
    topics: str,
    state: str,
    every: timedelta | None = None,
    jdbc: str | None = None,
    batch_limit: int | None = None,
    delay: timedelta = CLOSING_WATERMARK_DELAY,
) -> dict[str, DataFrame]:
    """Write the metrics of each closed one-minute window to the state directory or a database.

    A window closes once event time has advanced ``delay`` past its end.
    """
    sink = JdbcMetricTable(spark, jdbc) if jdbc else None
    feed = messages_to_feed(open_topics(spark, topics).subscribe(batch_limit))
    job = closing_job(
        feed, metrics.metric_rows(), StoragePath(spark, state), delay=delay, sink=sink
    )
    return _run_to_completion(job, every)


def watch(
    spark: SparkSession, topics: str, state: str, every: timedelta | None = None
) -> None:
    """Print the running count of each event type to the console."""
    counts = traffic.type_counts(
        messages_to_feed(open_topics(spark, topics).subscribe(), ["event_type"])
    )
    await_all(
        [start_console_stream(counts, StoragePath(spark, state), "complete", every)]
    )


def dashboard(spark: SparkSession, snapshot: str) -> dict[str, DataFrame]:
    """Show the dashboard's current headline metrics and panels."""
    values = dashboard_values.get_values_as_of(
        _open_snapshot(spark, snapshot).read(), datetime.now(UTC)
    )
    return {
        "figures": dashboard_values.get_headline_metrics(values),
        **dashboard_values.build_panels(values),
    }


def serve(
    spark: SparkSession,
    files: str,
    topics: str,
    warehouse: str,
    state: str,
    lines_per_second: int | None = None,
) -> DataFrame:
    """Replay files while running the loader and live totals consumers and showing the dashboard."""
    history = Warehouse(spark, warehouse).history
    broker = open_topics(spark, topics)
    service = LiveService(
        files, broker, history, StoragePath(spark, state), lines_per_second
    )
    service.run(show=lambda df: df.show(truncate=False))
    return service.report()


def _today() -> date:
    return datetime.now(UTC).date()


def _run_to_completion(job: StreamJob, every: timedelta | None) -> dict[str, DataFrame]:
    reports = {"result": job.drain(every)}
    if read_late_arrivals := job.side_outputs.get("late_arrivals"):
        reports["late arrivals"] = read_late_arrivals().agg(count("*").alias("rows"))
    return reports


def _open_snapshot(
    spark: SparkSession, path: str, redis: str | None = None
) -> Snapshot:
    return Snapshot(
        StoragePath(spark, path), RedisMirror.connect(redis) if redis else None
    )
