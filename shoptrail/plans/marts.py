"""Warehouse setup, mart refreshes and table maintenance."""

import uuid
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    unix_seconds,
    when,
)

from shoptrail.functions.clock import HOUR, timestamp_lit, period_start, utc_date
from shoptrail.operators import rollups, shoppers
from shoptrail.plans.common import (
    START_OF_TODAY,
    TODAY,
    write_reports,
    resolve_output_folder,
    replay_messages,
)
from shoptrail.runtime import broadcast_if_small, checkpoint_reliably, get_parallelism
from shoptrail.schemas import USER
from shoptrail.sources.datasets import read_feed, read_history, read_users
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import ParquetTable, write_once
from shoptrail.streaming import loading
from shoptrail.warehouse import backup, compaction, marts
from shoptrail.warehouse.catalog import Warehouse
from shoptrail.warehouse.history import import_history, with_event_date
from shoptrail.warehouse.lifetimes import LifetimeTable


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Set up a warehouse, import the history, rerun setup, and count rows per table and view."""
    database = database or f"shoptrail_{uuid.uuid4().hex}"
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, location, "warehouse").path, database
    )
    warehouse.set_up(today)
    import_history(warehouse.history, read_history(spark, data_dir))
    warehouse.set_up(today)
    return warehouse.inventory()


def daily_user_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Populate the mart of activity, session time and revenue per day and user."""
    metrics = rollups.compute_daily_user_metrics(read_history(spark, data_dir))
    return _populate_mart("daily_user_metrics", metrics, location)


def daily_product_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Populate the mart of views, cart adds, sales and conversion per day and product."""
    daily_activity = rollups.aggregate_daily_product_activity(
        rollups.clean_product_events(read_feed(spark, data_dir))
    )
    return _populate_mart(
        "daily_product_metrics", rollups.daily_product_metrics(daily_activity), location
    )


def user_cohorts(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = TODAY
) -> DataFrame:
    """Populate the mart of each user's cohort, first purchase, lifetime value and activity."""
    cohorts = rollups.build_user_cohorts(read_history(spark, data_dir), as_of)
    return _populate_mart("user_cohorts", cohorts, location)


def daily_conversion_funnel(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Populate the mart of daily funnel counts, conversion rates, drop-offs and revenue."""
    funnel = rollups.compute_daily_conversion_funnel(read_history(spark, data_dir))
    return _populate_mart("daily_conversion_funnel", funnel, location)


def hourly_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Populate the mart of traffic, users, sessions and revenue per clock hour."""
    metrics = rollups.compute_hourly_metrics(read_history(spark, data_dir))
    return _populate_mart("hourly_metrics", metrics, location)


def top_products_daily(
    spark: SparkSession, data_dir: str, location: str | None = None, n: int = 20
) -> DataFrame:
    """Populate the mart of each day's most viewed products, with their orders and revenue."""
    daily_activity = rollups.aggregate_daily_product_activity(
        rollups.clean_product_events(read_feed(spark, data_dir))
    )
    return _populate_mart(
        "top_products_daily", rollups.top_products_daily(daily_activity, n), location
    )


def build_all_marts(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = TODAY
) -> DataFrame:
    """Rebuild all six marts from the feed and return each mart's row count and revenue."""
    warehouse = _open_warehouse(spark, location)
    marts.rebuild_all(warehouse, read_feed(spark, data_dir), as_of)
    return marts.compute_control_totals(warehouse)


def refresh_marts_after_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_since: datetime = START_OF_TODAY,
) -> DataFrame:
    """Build activity marts from earlier loads, refresh incrementally, and return daily totals."""
    warehouse = _open_warehouse(spark, location)
    history = read_history(spark, data_dir)
    is_new = col("ingestion_timestamp") >= timestamp_lit(loaded_since)
    marts.store(warehouse, marts.build_activity_marts(history.filter(~is_new)))
    marts.refresh_activity_marts(warehouse, history, history.filter(is_new))
    return _classify_date_changes(history, is_new).join(
        marts.compute_daily_totals(warehouse), "metric_date", "right"
    )


def refresh_product_marts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    arrived_since: datetime = START_OF_TODAY,
) -> DataFrame:
    """Build product marts from earlier deliveries, refresh incrementally, and return their rows."""
    warehouse = _open_warehouse(spark, location)
    feed = read_feed(spark, data_dir)
    first_new_id = F.min(
        when(col("arrived_at") >= timestamp_lit(arrived_since), col("delivery_id"))
    )
    (cutoff_id,) = feed.agg(
        coalesce(first_new_id, F.max("delivery_id") + 1, lit(0))
    ).first()
    events = checkpoint_reliably(rollups.clean_product_events(feed))
    is_new = col("delivery_id") >= cutoff_id
    marts.store(warehouse, marts.build_product_marts(events.filter(~is_new)))
    marts.refresh_products(warehouse, feed, cutoff_id)

    join_keys = ["metric_date", "product_id"]
    metric_columns = (
        "unique_viewers",
        "total_views",
        "cart_adds",
        "purchases",
        "units_sold",
    )
    return (
        warehouse.table("daily_product_metrics")
        .read()
        .join(
            warehouse.table("top_products_daily").read().select(*join_keys, "rank"),
            join_keys,
            "left",
        )
        .join(
            _classify_date_changes(
                rollups.extract_product_interactions(events), is_new
            ),
            "metric_date",
        )
        .select(*join_keys, "change", *metric_columns, "total_revenue", "rank")
    )


def topics_to_marts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = TODAY,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Seed a warehouse with history, load the topics, refresh marts, and return a daily summary."""
    output_dir = resolve_output_folder(spark, location, "topics-to-marts")
    warehouse = Warehouse(spark, output_dir.path)
    import_history(warehouse.history, read_history(spark, data_dir))
    marts.catch_up(warehouse, as_of)
    replay = replay_messages(data_dir, output_dir, batch_bytes)
    job = loading.load_job(replay.stream(), warehouse.history, output_dir / "load")
    write_reports(output_dir, messages=replay.run(job.drain))
    marts.catch_up(warehouse, as_of)
    return marts.build_daily_overview(warehouse)


def compact_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    file_bytes: int = compaction.DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write the history as hourly loads, compact it, and return its rows with file counts."""
    history = _open_warehouse(spark, location).history
    _write_hourly_loads(history, read_history(spark, data_dir))
    report = compaction.compact_partitions(history, file_bytes)
    with_file_counts = history.read().join(broadcast_if_small(report), "event_date")
    return with_file_counts.select(*history.schema.names, *report.columns[1:])


def backup_and_restore_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = TODAY
) -> DataFrame:
    """Populate a warehouse, dump it to text, restore a copy, and return the restored history."""
    output_dir = resolve_output_folder(spark, location, "backup")
    source, target = (
        Warehouse(spark, (output_dir / name).path, f"shoptrail_{uuid.uuid4().hex}")
        for name in ("source", "restored")
    )
    if not backup.is_complete_dump(output_dir / "dump"):
        import_history(source.history, read_history(spark, data_dir))
        marts.catch_up(source, as_of)
        source.set_up(as_of)
        write_reports(
            output_dir, dumped=backup.dump_warehouse(source, output_dir / "dump", as_of)
        )
    write_reports(
        output_dir, restored=backup.restore_warehouse(output_dir / "dump", target)
    )
    return target.history.read().drop("event_date")


def upsert_user_lifetimes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_since: datetime = START_OF_TODAY,
) -> DataFrame:
    """Build the lifetime table from earlier loads, upsert the new load, and report the changes."""
    lifetimes = LifetimeTable(
        resolve_output_folder(spark, location, "lifetimes") / "user_lifetimes"
    )
    history = read_history(spark, data_dir)
    lifetimes.merge(
        history.filter(col("ingestion_timestamp") < timestamp_lit(loaded_since))
    )
    lifetimes.merge(history)
    return lifetimes.read(changes_since=loaded_since)


def merge_user_profiles(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert profiles derived from events into a copy of the users table."""
    users = read_users(spark, data_dir)
    history = read_history(spark, data_dir)
    merged = checkpoint_reliably(shoppers.upsert_profiles(users, history))
    output_dir = resolve_output_folder(spark, location, "profiles")
    ParquetTable(output_dir / "merged_users", USER, ["user_id"]).replace(merged)
    return merged.select(
        *("user_id", "change", "name", "email"),
        *("user_segment", "device", "city", "country", "join_date"),
    )


def _open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    return Warehouse(spark, resolve_output_folder(spark, location, "warehouse").path)


def _populate_mart(mart_name: str, df: DataFrame, location: str | None) -> DataFrame:
    table = _open_warehouse(df.sparkSession, location).table(mart_name)
    table.replace(df)
    return table.read()


def _classify_date_changes(events: DataFrame, is_new: Column) -> DataFrame:
    change_type = when(bool_and(is_new), "inserted").when(bool_or(is_new), "updated")
    by_date = events.groupBy(utc_date("ts").alias("metric_date"))
    return by_date.agg(change_type.otherwise("kept").alias("change"))


def _write_hourly_loads(history: ParquetTable, events: DataFrame) -> None:
    """Append events not yet in the table, in separate files per event date and ingestion hour."""
    staging_dir = StoragePath(
        history.place.spark, f"{history.place.path}_loads-{uuid.uuid4().hex}"
    )
    ingestion_hour = unix_seconds(period_start("ingestion_timestamp", HOUR))
    new_events = with_event_date(events).join(history.read(), "event_id", "left_anti")
    range_keys = ("event_date", "hour", "event_id")
    partitioned = new_events.withColumn("hour", ingestion_hour).repartitionByRange(
        get_parallelism(staging_dir.spark), *range_keys
    )
    write_once(partitioned, staging_dir, "event_date", "hour")
    for file_path in staging_dir.files():
        *_, date_dir, hour_dir, file_name = file_path.split("/")
        StoragePath(staging_dir.spark, file_path).move_to(
            history.place / date_dir / f"{hour_dir.replace('=', '-')}-{file_name}"
        )
    staging_dir.remove()
