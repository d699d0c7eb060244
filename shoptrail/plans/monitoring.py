"""Data quality and pipeline health checks."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import audits, deliveries, sketches, traffic
from shoptrail.sources.datasets import read_feed, read_history, read_messages


def topic_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, failures, bytes, throughput and key skew per topic partition."""
    return audits.delivery_stats(read_messages(spark, data_dir))


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit messages whose topic or key differs from the one expected for their event."""
    return audits.audit_routing(read_messages(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps and out-of-order timestamps in each topic partition."""
    return audits.find_offset_gaps(read_messages(spark, data_dir))


def reconcile_topics_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topics with the history table, reporting missing and mismatched events per day."""
    return audits.reconcile(
        read_messages(spark, data_dir), read_history(spark, data_dir)
    )


def wire_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed fields and JSON types per event type to detect schema drift."""
    return audits.profile_fields(read_messages(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order arrivals per day to help choose a watermark delay."""
    return deliveries.delay_profile(read_feed(spark, data_dir))


def traffic_outages(
    spark: SparkSession, data_dir: str, min_silent_minutes: int = 5
) -> DataFrame:
    """Detect intervals with no incoming events, which per-window alerts cannot catch."""
    return traffic.detect_outages(read_feed(spark, data_dir), min_silent_minutes)


def baseline_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's traffic with the same hour over the previous seven days."""
    return traffic.detect_baseline_anomalies(read_feed(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, sessions and products account for at least 0.5% of traffic."""
    return sketches.estimate_hot_keys(read_feed(spark, data_dir))
