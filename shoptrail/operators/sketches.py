"""Approximate aggregations using bounded-size sketches, where exact results are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from shoptrail.functions.clock import utc_date
from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.functions.events import is_event_type, when_event_type, coalesce_unknown
from shoptrail.operators.selection import filter_not_null, filter_by_event_type
from shoptrail.runtime import get_parallelism
from shoptrail.schemas import PURCHASE, SESSION_END

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_KEY_COLUMNS = ("user_id", "session_id", "product_id")


def build_hll_sketch(id_column: ColumnOrName) -> Column:
    """Aggregate non-null ids into a HyperLogLog sketch.

    The sketch ignores empty strings, so ids are hashed first to ensure an empty id is counted.
    """
    value = as_column(id_column)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)


def build_daily_reach_sketches(history: DataFrame) -> DataFrame:
    """Return one row per day with the event count and HLL sketches of users and sessions."""
    return history.groupBy(utc_date("ts").alias("event_date")).agg(
        count("*").alias("events"),
        build_hll_sketch("user_id").alias("users"),
        build_hll_sketch("session_id").alias("sessions"),
    )


def roll_up_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per day, week, month and overall.

    Requires only the output of ``build_daily_reach_sketches``.
    """
    event_date = col("event_date")
    period_by_grain = create_map(
        *(lit("day"), event_date),
        *(lit("week"), trunc(event_date, "week")),
        *(lit("month"), trunc(event_date, "month")),
        *(lit("all"), lit(None)),
    )
    return (
        daily_sketches.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(event_date)).alias("period_start"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("approx_sessions"),
        )
        .drop("period")
    )


def estimate_value_percentiles(history: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate order value and session duration percentiles per day and device.

    The relative rank error is at most ``1 / accuracy``.
    """
    value = coalesce(
        when_event_type(PURCHASE, "total_amount"),
        when_event_type(SESSION_END, "session_duration_seconds"),
    )
    values = filter_by_event_type(history, PURCHASE, SESSION_END).select(
        when(is_event_type(PURCHASE), "order_value")
        .otherwise("session_seconds")
        .alias("measure"),
        utc_date("ts").alias("metric_date"),
        coalesce_unknown("device").alias("device"),
        value.cast("double").alias("value"),
    )
    quantiles = percentile_approx("value", list(_QUANTILES.values()), accuracy)
    return (
        filter_not_null(values, "value")
        .groupBy("measure", "metric_date", "device")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_hot_keys(
    raw_events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find users, sessions and products with at least ``min_share`` of all rows, using a sketch.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. It is
    sized for ``max_error / 2`` and filtered at ``min_share - max_error / 2``, so every qualifying
    key is reported and none below ``min_share - max_error`` is. Partial sketches are merged in two
    stages so that no single task receives them all.
    """
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_hot_keys = math.ceil(1 / (min_share - max_error))
    keys = filter_not_null(
        raw_events.unpivot([], list(_KEY_COLUMNS), "key_kind", "key_value"), "key_value"
    )
    salt = spark_partition_id() % get_parallelism(raw_events.sparkSession)
    sketch = expr(f"approx_top_k_accumulate(key_value, {num_counters})")
    combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        keys.withColumn("lane", salt)
        .groupBy("key_kind", "lane")
        .agg(sketch.alias("sketch"))
        .groupBy("key_kind")
        .agg(
            expr(f"approx_top_k_estimate({combine_sql}, {max_hot_keys})").alias(
                "leaders"
            )
        )
        .select("key_kind", inline("leaders").alias("key_value", "approx_events"))
        .withColumn("total_events", raw_events.agg(count("*")).scalar())
        .filter(
            col("approx_events") >= col("total_events") * (min_share - max_error / 2)
        )
    )
