"""Standard traffic and revenue reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import products, sessions, shoppers, sketches, traffic
from shoptrail.plans.common import END_OF_TODAY, TODAY, resolve_output_folder
from shoptrail.sources.datasets import read_feed, read_history
from shoptrail.sources.tables import ParquetTable
from shoptrail.warehouse.history import compute_table_stats
from shoptrail.warehouse.views import query_temp_view


def history_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table's size, user and session counts, and time range."""
    return compute_table_stats(read_history(spark, data_dir))


def today_summary(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Query ``v_today_summary`` for one day's users, sessions, events, purchases and revenue."""
    return query_temp_view(read_history(spark, data_dir), "v_today_summary", today)


def last_7_days_trend(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Users, sessions and sales per day from a week ago on: the view ``v_last_7_days_trend``."""
    return query_temp_view(read_history(spark, data_dir), "v_last_7_days_trend", today)


def top_products_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query ``v_top_products`` for the top 20 product names by total event count."""
    return query_temp_view(read_history(spark, data_dir), "v_top_products")


def top_viewed_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names in the feed by view count."""
    return products.top_viewed_names(read_feed(spark, data_dir), n)


def hourly_traffic_for_date(
    spark: SparkSession, data_dir: str, day: date = TODAY
) -> DataFrame:
    """Count events and users per hour for the given day."""
    return traffic.compute_hourly_traffic(read_history(spark, data_dir), day)


def top_users_by_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by purchase revenue."""
    return shoppers.get_top_spenders(read_history(spark, data_dir), n)


def event_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received events by type, with each type's share and display label."""
    return traffic.compute_event_type_shares(
        traffic.type_counts(read_feed(spark, data_dir))
    )


def events_by_session_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, attributing each event to its session's start date."""
    return sessions.events_by_session_day(read_history(spark, data_dir))


def cumulative_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running event and distinct user counts every five seconds, in arrival order."""
    return traffic.compute_cumulative_activity(read_feed(spark, data_dir))


def shoppers_active_now(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TODAY
) -> DataFrame:
    """Return the users active in the last five minutes, each with their latest event."""
    return shoppers.get_recently_active_users(read_history(spark, data_dir), now)


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write daily sketches and merge them to estimate users and sessions over longer periods."""
    daily_sketches = sketches.build_daily_reach_sketches(read_history(spark, data_dir))
    folder = resolve_output_folder(spark, location, "reach")
    sketch_table = ParquetTable(
        folder / "daily_reach", daily_sketches.schema, ["event_date"]
    )
    sketch_table.replace(daily_sketches)
    return sketches.roll_up_reach(sketch_table.read())


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value and session duration percentiles per day and device."""
    return sketches.estimate_value_percentiles(read_history(spark, data_dir))
