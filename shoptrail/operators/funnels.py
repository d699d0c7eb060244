"""Conversion funnels. Funnels count events unless noted otherwise, so rates can exceed 100%."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from shoptrail.functions.arithmetic import (
    money_sum,
    coalesce_zero,
    percent,
    sum_or_zero,
)
from shoptrail.functions.clock import seconds_between
from shoptrail.functions.columns import ColumnOrName, alias_columns
from shoptrail.functions.events import (
    count_events,
    when_event_type,
    coalesce_unknown,
    revenue,
)
from shoptrail.operators import sequences
from shoptrail.operators.selection import filter_by_event_type, filter_has_session
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.schemas import (
    ADD_TO_CART,
    CHECKOUT_START,
    FUNNEL_TYPES,
    PRODUCT_VIEW,
    PURCHASE,
    SESSION_START,
)

CONVERSION_TARGET_PCT = 10.0

# Stage display labels by event type, for the dashboard and the file report.
DASHBOARD_STAGES = {
    SESSION_START: "Sessions",
    PRODUCT_VIEW: "Product Views",
    ADD_TO_CART: "Add to Cart",
    CHECKOUT_START: "Checkout",
    PURCHASE: "Purchase",
}
REPORT_STAGES = {
    SESSION_START: "Sessions",
    ADD_TO_CART: "Add to Cart",
    CHECKOUT_START: "Checkout Start",
    PURCHASE: "Purchase",
}

_CONVERSION_EVENT_TYPES = {
    "sessions": SESSION_START,
    "views": PRODUCT_VIEW,
    "purchases": PURCHASE,
}


def count_funnel_stages(events: DataFrame) -> DataFrame:
    """Return a single row of event counts, with one column named after each funnel event type."""
    return events.agg(
        *alias_columns({stage: count_events(stage) for stage in FUNNEL_TYPES})
    )


def unpivot_stage_counts(counts: DataFrame, stages: Mapping[str, str]) -> DataFrame:
    """Unpivot stage counts into one row per stage, including the previous stage's count."""
    stage_structs = []
    previous_count = lit(None).cast("bigint")
    for stage_no, (event_type, label) in enumerate(stages.items(), start=1):
        stage_fields = {
            "stage_no": lit(stage_no),
            "stage": lit(label),
            "event_count": col(event_type),
            "previous_count": previous_count,
        }
        stage_structs.append(struct(*alias_columns(stage_fields)))
        previous_count = col(event_type)
    return counts.select("*", inline(array(*stage_structs)))


def dashboard_funnel(counts: DataFrame) -> DataFrame:
    """Build the five-stage funnel, with each stage as a percentage of sessions.

    Stages after product views also get conversion and drop-off rates. With no sessions,
    ``pct_of_sessions`` is 100 for every stage. Conversion is 0 if the previous stage is empty.
    """
    conversion_pct = when(
        col("stage_no") > 2, coalesce_zero(percent("event_count", "previous_count"))
    )
    return unpivot_stage_counts(counts, DASHBOARD_STAGES).select(
        "stage_no",
        "stage",
        "event_count",
        coalesce(percent("event_count", SESSION_START), lit(100.0)).alias(
            "pct_of_sessions"
        ),
        conversion_pct.alias("converted_pct"),
        (100 - conversion_pct).alias("drop_pct"),
    )


def build_drop_off_funnel(counts: DataFrame) -> DataFrame:
    """Build the four-stage funnel (excluding views) with percentages of sessions and drop-off."""
    pct_of_sessions = when(col("stage_no") == 1, 100.0).otherwise(
        percent("event_count", SESSION_START)
    )
    drop_off_count = col("previous_count") - col("event_count")
    return unpivot_stage_counts(counts, REPORT_STAGES).select(
        "stage_no",
        "stage",
        "event_count",
        pct_of_sessions.alias("pct_of_sessions"),
        percent(drop_off_count, "previous_count").alias("lost_pct"),
    )


def build_conversion_metrics(
    sessions: ColumnOrName,
    views: ColumnOrName,
    purchases: ColumnOrName,
    target_pct: float = CONVERSION_TARGET_PCT,
) -> dict[str, Column]:
    """Build view and session conversion percentages, and flag whether the latter meets the target.

    The view count is clamped to a minimum of 1.
    """
    overall_conversion = coalesce_zero(percent(purchases, sessions))
    return {
        "view_conversion": percent(purchases, greatest(views, lit(1))),
        "overall_conversion": overall_conversion,
        "target_met": overall_conversion >= target_pct,
    }


def summarize_conversion(
    events: DataFrame, target_pct: float = CONVERSION_TARGET_PCT
) -> DataFrame:
    """Return a single row with total session starts, views, purchases and conversion metrics."""
    counts = events.agg(
        *(
            count_events(stage).alias(name)
            for name, stage in _CONVERSION_EVENT_TYPES.items()
        )
    )
    return counts.withColumns(
        build_conversion_metrics(*_CONVERSION_EVENT_TYPES, target_pct)
    )


def build_conversion_cube(
    history: DataFrame, target_pct: float = CONVERSION_TARGET_PCT
) -> DataFrame:
    """Build a conversion cube over segment, device and country. A null dimension means "all".

    Events are pre-aggregated per user, so the cube's 8x row expansion applies to users, not events.
    """
    dimensions = ("user_segment", "device", "country")
    per_user = history.groupBy(
        "user_id", *(coalesce_unknown(dim).alias(dim) for dim in dimensions)
    ).agg(
        *(
            count_events(stage).alias(name)
            for name, stage in _CONVERSION_EVENT_TYPES.items()
        ),
        revenue().alias("revenue"),
    )
    sums = alias_columns(
        {name: sum_or_zero(name) for name in _CONVERSION_EVENT_TYPES}
        | {"revenue": money_sum("revenue")}
    )
    cube = per_user.cube(*dimensions).agg(
        count_distinct("user_id").alias("users"), *sums
    )
    # Spark's cube omits the grand total on empty input, so add an all-null row to guarantee one.
    placeholder_row = history.sparkSession.range(0, 1, 1, 1).drop("id")
    return (
        cube.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(sum_or_zero("users").alias("users"), *sums)
        .withColumns(build_conversion_metrics(*_CONVERSION_EVENT_TYPES, target_pct))
    )


def build_ordered_funnel(history: DataFrame) -> DataFrame:
    """Count sessions (not events) reaching the five stages in order, with the mean time per step.

    A stage is reached at its earliest event at or after the previous stage. Breaking timestamp
    ties by stage lets running minimums over a single sort replace four self-joins.
    """
    stage_no = array_position(lit(list(FUNNEL_TYPES)), col("event_type"))
    funnel_events = filter_by_event_type(
        filter_has_session(history), *FUNNEL_TYPES
    ).select("session_id", "ts", "event_id", "event_type", stage_no.alias("step"))
    window = SkewAwareWindow.of(
        funnel_events, ["session_id"], ["ts", "step", "event_id"]
    )
    stage_timestamps = {SESSION_START: when_event_type(SESSION_START, "ts")}
    for stage, next_stage in pairwise(FUNNEL_TYPES):
        window = window.through(
            **{f"{stage}_at": sequences.min_aggregator(stage_timestamps[stage])}
        )
        stage_timestamps[next_stage] = when(
            isnotnull(f"{stage}_at"), when_event_type(next_stage, "ts")
        )

    per_session = window.rows.groupBy("session_id").agg(
        *(
            F.min(timestamp).alias(stage)
            for stage, timestamp in stage_timestamps.items()
        )
    )
    avg_durations = [
        avg(seconds_between(*transition)) for transition in pairwise(FUNNEL_TYPES)
    ]
    totals = per_session.agg(
        *(count(stage).alias(stage) for stage in FUNNEL_TYPES),
        array(lit(None), *avg_durations).alias("waits"),
    )
    return unpivot_stage_counts(
        totals, {stage: stage for stage in FUNNEL_TYPES}
    ).select(
        "stage_no",
        col("stage").alias("event_type"),
        col("event_count").alias("sessions"),
        percent("event_count", "previous_count").alias("pct_of_previous"),
        element_at("waits", col("stage_no")).alias("avg_seconds"),
    )
