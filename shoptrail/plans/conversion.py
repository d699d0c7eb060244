"""Funnels and conversion rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import funnels
from shoptrail.operators.wire import decode_events
from shoptrail.plans.common import TODAY
from shoptrail.sources.datasets import read_archive, read_feed, read_history
from shoptrail.warehouse.views import query_temp_funnel


def conversion_funnel_for_date(
    spark: SparkSession, data_dir: str, day: date = TODAY
) -> DataFrame:
    """One day's five stages as shares of its session starts: ``calculate_conversion_rate(day)``."""
    return query_temp_funnel(read_history(spark, data_dir), day)


def funnel_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard funnel over the entire feed, with drop-off between stages."""
    return funnels.dashboard_funnel(
        funnels.count_funnel_stages(read_feed(spark, data_dir))
    )


def overall_conversion(
    spark: SparkSession,
    data_dir: str,
    target_pct: float = funnels.CONVERSION_TARGET_PCT,
) -> DataFrame:
    """Compare the entire feed's per-view and per-session conversion rates with a target."""
    return funnels.summarize_conversion(read_feed(spark, data_dir), target_pct)


def file_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-stage funnel from the event files, with drop-off at each stage."""
    events = decode_events(read_archive(spark, data_dir), "line", ["event_type"])
    return funnels.build_drop_off_funnel(funnels.count_funnel_stages(events))


def conversion_by_segment(
    spark: SparkSession,
    data_dir: str,
    target_pct: float = funnels.CONVERSION_TARGET_PCT,
) -> DataFrame:
    """Compare conversion with the target for every combination of segment, device and country."""
    return funnels.build_conversion_cube(read_history(spark, data_dir), target_pct)


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach the five stages in order, and measure the time between stages."""
    return funnels.build_ordered_funnel(read_history(spark, data_dir))
