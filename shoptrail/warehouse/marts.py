"""Full rebuilds of the marts from the feed, and incremental refreshes of affected dates."""

import hashlib
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shoptrail.functions.arithmetic import money_sum, sum_or_zero
from shoptrail.functions.clock import timestamp_lit, utc_date
from shoptrail.functions.columns import alias_columns
from shoptrail.operators import rollups
from shoptrail.runtime import checkpoint_reliably, run_concurrently
from shoptrail.sources.storage import Journal, StoragePath
from shoptrail.warehouse.catalog import MARTS, Warehouse
from shoptrail.warehouse.history import with_event_date, with_order_lines

_REVENUE_COLUMNS = {"user_cohorts": "lifetime_revenue", "top_products_daily": "revenue"}


def build_activity_marts(events: DataFrame) -> dict[str, DataFrame]:
    """Build the marts in which each date depends only on that date's rows in the history table."""
    return {
        "daily_user_metrics": rollups.compute_daily_user_metrics(events),
        "hourly_metrics": rollups.compute_hourly_metrics(events),
        "daily_conversion_funnel": rollups.compute_daily_conversion_funnel(events),
    }


def build_product_marts(events: DataFrame) -> dict[str, DataFrame]:
    """Build the two product marts, which are also computed per date but need purchase ``items``."""
    daily_activity = checkpoint_reliably(
        rollups.aggregate_daily_product_activity(events)
    )
    return {
        "daily_product_metrics": rollups.daily_product_metrics(daily_activity),
        "top_products_daily": rollups.top_products_daily(daily_activity),
    }


def store(warehouse: Warehouse, marts: Mapping[str, DataFrame]) -> None:
    """Fully overwrite each of the given marts."""
    writes = [partial(warehouse.table(name).replace, df) for name, df in marts.items()]
    run_concurrently(warehouse.spark, writes)


def rebuild_all(warehouse: Warehouse, feed: DataFrame, as_of: date) -> None:
    """Rebuild all six marts from the same events, which are deduplicated only once."""
    events = checkpoint_reliably(rollups.get_complete_events(feed))
    cohorts = {"user_cohorts": rollups.build_user_cohorts(events, as_of)}
    store(
        warehouse, build_activity_marts(events) | build_product_marts(events) | cohorts
    )


def refresh_activity_marts(
    warehouse: Warehouse, history: DataFrame, new_events: DataFrame
) -> list[date]:
    """Recompute the activity marts for the dates in ``new_events`` and return those dates.

    ``history`` must already include the new events. Distinct counts are not additive, so each
    affected date is fully rebuilt, which also makes the refresh idempotent.
    """
    dates = get_event_dates(new_events)
    if dates:
        affected_events = with_event_date(history).filter(col("event_date").isin(dates))
        _overwrite_date_partitions(warehouse, build_activity_marts(affected_events))
    return dates


def refresh_products(
    warehouse: Warehouse, feed: DataFrame, first_delivery: int
) -> list[date]:
    """Recompute the product marts for dates affected by deliveries from ``first_delivery`` onward.

    ``feed`` is the full feed, so duplicates of older events affect no dates. Returns the dates.
    """
    new_events = rollups.clean_product_events(
        feed, col("delivery_id") >= first_delivery
    )
    dates = get_event_dates(rollups.extract_product_interactions(new_events))
    if dates:
        date_filter = (col("ts") >= timestamp_lit(dates[0])) & utc_date("ts").isin(
            dates
        )
        _overwrite_date_partitions(
            warehouse,
            build_product_marts(rollups.clean_product_events(feed, date_filter)),
        )
    return dates


def refresh_all(
    warehouse: Warehouse, dates: Collection[date | str], as_of: date
) -> None:
    """Refresh five marts for ``dates`` from stored events and order lines, and rebuild cohorts."""
    history = warehouse.history.read()
    if dates:
        affected_events = history.filter(
            col("event_date").cast("string").isin(*map(str, dates))
        )
        events_with_items = with_order_lines(warehouse.history, affected_events)
        _overwrite_date_partitions(
            warehouse,
            build_activity_marts(affected_events)
            | build_product_marts(events_with_items),
        )
    store(warehouse, {"user_cohorts": rollups.build_user_cohorts(history, as_of)})


def catch_up(warehouse: Warehouse, as_of: date) -> list[str]:
    """Sync all six marts with the history table and return the refreshed dates.

    A date is refreshed if its partition's files have changed since the last successful run.
    """
    journal = Journal(
        StoragePath(warehouse.spark, warehouse.location) / "_mart_refreshes"
    )
    last_refresh = journal.last()
    digests = defaultdict(hashlib.sha256)
    for file_path in sorted(warehouse.history.read().inputFiles()):
        *_, partition_dir, file_name = file_path.split("/")
        digests[partition_dir.partition("=")[2]].update(file_name.encode())
    partition_hashes = {day: digest.hexdigest() for day, digest in digests.items()}
    dates = sorted(
        day
        for day, _ in partition_hashes.items() - last_refresh.get("dates", {}).items()
    )
    if dates or last_refresh.get("as_of") != str(as_of):
        refresh_all(warehouse, dates, as_of)
        journal.append({"dates": partition_hashes, "as_of": str(as_of)})
    return dates


def get_event_dates(events: DataFrame) -> list[date]:
    """Return the distinct UTC event dates in ascending order."""
    return sorted(row[0] for row in events.select(utc_date("ts")).distinct().collect())


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and revenue of each stored mart for reconciliation."""

    def compute_mart_totals(name: str) -> DataFrame:
        df = warehouse.table(name).read()
        return df.agg(
            lit(name).alias("mart"),
            count("*").alias("row_count"),
            money_sum(_REVENUE_COLUMNS.get(name, "total_revenue")).alias("revenue"),
        )

    return reduce(DataFrame.union, map(compute_mart_totals, MARTS))


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-date totals from the three stored activity marts."""
    user_totals = (
        warehouse.table("daily_user_metrics")
        .read()
        .groupBy("metric_date")
        .agg(
            count("*").alias("user_rows"), F.sum("session_count").alias("user_sessions")
        )
    )
    hourly_totals = (
        warehouse.table("hourly_metrics")
        .read()
        .groupBy(utc_date("metric_timestamp").alias("metric_date"))
        .agg(
            count("*").alias("hour_rows"),
            F.sum("total_events").alias("events"),
            F.max("unique_users").alias("peak_hour_users"),
        )
    )
    funnel_totals = (
        warehouse.table("daily_conversion_funnel")
        .read()
        .select("metric_date", "purchases_completed", "total_revenue")
        .toDF("metric_date", "purchases", "revenue")
    )
    return user_totals.join(hourly_totals, "metric_date", "full").join(
        funnel_totals, "metric_date", "full"
    )


def build_daily_overview(warehouse: Warehouse) -> DataFrame:
    """Return one row per date with key metrics from each of the six stored marts."""
    day, one = col("metric_date"), lit(1)
    columns_by_mart = {
        "hourly_metrics": {
            "day": utc_date("metric_timestamp"),
            "events": col("total_events"),
        },
        "daily_user_metrics": {"day": day, "users": one},
        "daily_conversion_funnel": {"day": day, "revenue": col("total_revenue")},
        "user_cohorts": {
            "day": col("cohort_date"),
            "cohort_users": one,
            "cohort_revenue": col("lifetime_revenue"),
        },
        "daily_product_metrics": {
            "day": day,
            "units_sold": col("units_sold"),
            "line_revenue": col("total_revenue"),
        },
        "top_products_daily": {
            "day": day,
            "top": when(col("rank") == 1, col("product_id")),
        },
    }
    mart_dfs = (
        warehouse.table(name).read().select(*alias_columns(columns))
        for name, columns in columns_by_mart.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), mart_dfs
    )
    return combined_df.groupBy(col("day").alias("metric_date")).agg(
        sum_or_zero("events").alias("events"),
        sum_or_zero("users").alias("users"),
        money_sum("revenue").alias("revenue"),
        sum_or_zero("cohort_users").alias("cohort_users"),
        money_sum("cohort_revenue").alias("cohort_revenue"),
        sum_or_zero("units_sold").alias("units_sold"),
        money_sum("line_revenue").alias("line_revenue"),
        F.max("top").alias("top_product_id"),
    )


def _overwrite_date_partitions(
    warehouse: Warehouse, marts: Mapping[str, DataFrame]
) -> None:
    writes = [
        partial(warehouse.table(name).replace_dates, df) for name, df in marts.items()
    ]
    run_concurrently(warehouse.spark, writes)
