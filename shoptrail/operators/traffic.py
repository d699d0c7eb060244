"""Traffic metrics: event volume, event type breakdowns, and outage and anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from shoptrail.functions.arithmetic import sum_or_zero, integer_divide
from shoptrail.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from shoptrail.functions.columns import ColumnOrName
from shoptrail.functions.events import coalesce_unknown
from shoptrail.functions.text import display_label
from shoptrail.operators import sequences
from shoptrail.operators.ranking import percent_of_total
from shoptrail.operators.selection import filter_by_date, filter_has_user
from shoptrail.operators.sequences import SkewAwareWindow


def type_counts(events: DataFrame) -> DataFrame:
    """Count events by type, treating a missing type as ``unknown``."""
    by_type = events.groupBy(coalesce_unknown("event_type").alias("event_type"))
    return by_type.agg(F.count("*").alias("event_count"))


def compute_event_type_shares(counts: DataFrame) -> DataFrame:
    """Add a display label and percentage of all events to each type's count, sorted by type."""
    return counts.select(
        "event_type",
        display_label("event_type").alias("label"),
        "event_count",
        percent_of_total("event_count").alias("share_pct"),
    ).orderBy("event_type")


def compute_hourly_traffic(history: DataFrame, day: date) -> DataFrame:
    """Count events and distinct users per hour of ``day``. Hours without events are omitted."""
    return (
        filter_by_date(history, day)
        .groupBy(utc_hour("ts").alias("hour_of_day"))
        .agg(F.count("*").alias("events"), count_distinct("user_id").alias("users"))
        .orderBy("hour_of_day")
    )


def compute_cumulative_activity(
    feed: DataFrame, interval: timedelta = 5 * SECOND
) -> DataFrame:
    """Compute cumulative event and distinct user counts at the end of each non-empty interval.

    Each user is counted only in the interval of their first arrival, which turns the running
    distinct count into a running sum.
    """
    step_start = period_start("arrived_at", interval).alias("step_start")
    first_arrivals = (
        filter_has_user(feed)
        .groupBy("user_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    interval_counts = (
        feed.select(step_start, lit(False).alias("is_debut"))
        .unionByName(first_arrivals.select(step_start, lit(True).alias("is_debut")))
        .groupBy("step_start")
        .agg(
            count_if(~col("is_debut")).alias("events"),
            count_if("is_debut").alias("new_users"),
        )
    )
    window = SkewAwareWindow.in_periods(
        interval_counts, "step_start", utc_date("step_start")
    )
    return window.through(
        total_events=sequences.sum_aggregator("events"),
        total_users=sequences.sum_aggregator("new_users"),
    ).rows


def detect_outages(feed: DataFrame, min_gap_minutes: int = 5) -> DataFrame:
    """Find consecutive clock minutes with no arrivals, with event counts just before and after."""
    minute_counts = feed.groupBy(
        period_start("arrived_at", MINUTE).alias("minute")
    ).count()
    window = SkewAwareWindow.in_periods(minute_counts, "minute", utc_date("minute"))
    with_previous = window.before(
        earlier=sequences.last_aggregator(struct("minute", "count"))
    ).rows
    gap_start = shift_timestamp("earlier.minute", MINUTE)
    gap_minutes = integer_divide(micros_between(gap_start, "minute"), to_micros(MINUTE))
    return with_previous.filter(gap_minutes >= max(min_gap_minutes, 1)).select(
        gap_start.alias("silent_from"),
        col("minute").alias("resumed_at"),
        gap_minutes.alias("silent_minutes"),
        col("earlier.count").alias("events_before"),
        col("count").alias("events_after"),
    )


def explode_hour_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per clock hour from ``start`` to ``end``, inclusive."""
    epoch_seconds = sequence(
        unix_seconds(start), unix_seconds(end), lit(HOUR // SECOND)
    )
    return explode(transform(epoch_seconds, timestamp_seconds))


def detect_baseline_anomalies(
    feed: DataFrame, lookback_days: int = 7, tolerance: int = 5
) -> DataFrame:
    """Compare hourly arrival counts with the same hour on previous days, including empty hours.

    The baseline uses the median and the median absolute deviation (MAD), so one flash sale does
    not mask the next. An hour is anomalous if it deviates by more than ``tolerance * max(MAD, 1)``.
    """
    active_hours = feed.groupBy(
        period_start("arrived_at", HOUR).alias("hour_start")
    ).count()
    bounds = active_hours.agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    hourly_counts = (
        bounds.select(explode_hour_range("first", "last").alias("hour_start"))
        .unionByName(active_hours, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(sum_or_zero("count").alias("event_count"))
    )
    same_hour_window = Window.partitionBy(utc_hour("hour_start")).orderBy("hour_start")
    previous_counts = collect_list("event_count").over(
        same_hour_window.rowsBetween(-lookback_days, -1)
    )

    def median(values: Column) -> Column:
        return when(
            size(values) == lookback_days, sort_array(values)[(lookback_days - 1) // 2]
        )

    baseline = col("baseline_median")
    deviations = transform("earlier", lambda count: F.abs(count - baseline))
    margin = tolerance * greatest("baseline_spread", lit(1))
    anomaly_status = (
        when(baseline.isNull(), "no_baseline")
        .when(col("event_count") > baseline + margin, "high")
        .when(col("event_count") < baseline - margin, "low")
        .otherwise("normal")
    )
    return (
        hourly_counts.withColumn("earlier", previous_counts)
        .withColumn("baseline_median", median(col("earlier")))
        .withColumn("baseline_spread", median(deviations))
        .withColumn("verdict", anomaly_status)
        .drop("earlier")
    )
