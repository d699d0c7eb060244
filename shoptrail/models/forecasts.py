"""Forecast next week's hourly traffic per device from daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    least,
    lit,
    percentile,
    sqrt,
    weekday,
    when,
)

from shoptrail.functions.arithmetic import coalesce_zero, safe_divide, sum_or_zero
from shoptrail.functions.clock import (
    HOUR,
    SECOND,
    WEEK,
    timestamp_lit,
    period_start,
    seconds_between,
    utc_date,
    utc_hour,
)
from shoptrail.functions.events import coalesce_unknown
from shoptrail.operators.traffic import explode_hour_range
from shoptrail.runtime import checkpoint_reliably

_MAX_BASELINE_QUANTILE = 0.9


def forecast_traffic(
    feed: DataFrame,
    cutoff: datetime,
    horizon: timedelta = WEEK,
    half_life: timedelta = WEEK,
) -> DataFrame:
    """Forecast hourly event arrivals over ``horizon`` from ``cutoff``, which must be on the hour.

    All devices share one seasonal baseline, since rare devices have too few events to fit their
    own. The baseline is scaled by each device's level, in which past hours decay exponentially
    with ``half_life``. ``actual_events`` is the observed count, for evaluation only.
    """
    hour = period_start("arrived_at", HOUR)
    device = coalesce_unknown("device")
    counts = checkpoint_reliably(
        feed.groupBy(device.alias("device"), hour.alias("hour_start")).count()
    )
    first_hour = timestamp_lit(cutoff)
    last_hour = timestamp_lit(cutoff + horizon - HOUR)
    is_past = col("hour_start") < first_hour
    weight = F.pow(
        0.5, seconds_between("hour_start", first_hour) / (half_life / SECOND)
    )

    baseline = checkpoint_reliably(
        _compute_seasonal_baseline(counts.filter(is_past), is_past, last_hour)
    )
    exposure = baseline.filter(is_past).agg(F.sum(weight * col("usual"))).scalar()
    device_levels = (
        counts.filter(is_past)
        .join(baseline, "hour_start")
        .groupBy("device")
        .agg(F.sum(weight * col("credible_share") * col("count")).alias("seen"))
    )
    return (
        device_levels.withColumn(
            "hour_start", explode_hour_range(first_hour, last_hour)
        )
        .join(baseline, "hour_start")
        .join(counts, ["device", "hour_start"], "left")
        .select(
            "device",
            "hour_start",
            coalesce_zero("count").alias("actual_events"),
            coalesce_zero(col("usual") * safe_divide("seen", exposure)).alias(
                "forecast_events"
            ),
        )
    )


def _compute_seasonal_baseline(
    past_counts: DataFrame, is_past: Column, last_hour: Column
) -> DataFrame:
    """Compute the hourly baseline (``usual``) from the first arrival to the end of the forecast.

    The baseline is the hour-of-day mean, including empty hours, times the square root of the
    weekday factor. The square root damps that factor because it is based on few observations.
    Spikes such as traffic floods or flash sales are capped at a high quantile for that hour of day;
    ``credible_share`` is the fraction of events retained.
    """
    hour_window = Window.partitionBy(utc_hour("hour_start"))
    weekday_window = Window.partitionBy(weekday(utc_date("hour_start")))
    outlier_cap = percentile("arrivals", _MAX_BASELINE_QUANTILE).over(hour_window)
    totals = checkpoint_reliably(
        past_counts.agg(F.min("hour_start").alias("first"))
        .select(explode_hour_range("first", last_hour).alias("hour_start"))
        .unionByName(past_counts, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(when(is_past, sum_or_zero("count")).alias("arrivals"))
        .withColumn("events", when(is_past, least("arrivals", outlier_cap)))
    )
    hourly_mean = coalesce(
        avg("events").over(hour_window), totals.agg(avg("events")).scalar()
    )
    expected = F.sum(when(is_past, col("daily"))).over(weekday_window)
    weekday_factor = coalesce(
        safe_divide(F.sum("events").over(weekday_window), expected), lit(1.0)
    )
    return totals.withColumn("daily", hourly_mean).select(
        "hour_start",
        (col("daily") * sqrt(weekday_factor)).alias("usual"),
        safe_divide("events", "arrivals").alias("credible_share"),
    )
