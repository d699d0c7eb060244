"""Live metric definitions. ``windows`` can run each one on a stream or a stored table.

Events are not deduplicated: an event that is delivered twice is counted twice.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shoptrail.functions.arithmetic import percent, safe_divide, rounded_ratio
from shoptrail.functions.clock import MINUTE, SECOND, shift_timestamp
from shoptrail.functions.events import (
    null_if_empty,
    is_event_type,
    when_event_type,
    purchase_amount,
)
from shoptrail.operators.selection import filter_not_null
from shoptrail.schemas import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, TOTAL
from shoptrail.streaming.windows import WindowMetric


def active_users(window_duration: timedelta = MINUTE) -> WindowMetric:
    """Build a metric that counts distinct users and total events per window."""
    return WindowMetric(
        window_duration, {"total_events": lit(1)}, {"active_users": col("user_id")}
    )


def revenue_metric(window_duration: timedelta = MINUTE) -> WindowMetric:
    """Build a metric for revenue, purchase count and average order value per window.

    A purchase with a null total contributes only to the purchase count.
    """

    def build_report(totals_df: DataFrame) -> DataFrame:
        return totals_df.select(
            "window_start",
            col("revenue").cast(TOTAL),
            "purchase_count",
            rounded_ratio("revenue", "priced").alias("avg_order_value"),
        )

    return WindowMetric(
        window_duration,
        _purchase_sum_columns(),
        where=is_event_type(PURCHASE),
        report=build_report,
    )


def cart_abandonment_metric(window_duration: timedelta = 5 * MINUTE) -> WindowMetric:
    """Build a metric that compares sessions with a cart add to sessions with a purchase.

    The two are counted independently, so purchases of carts from earlier windows can make the
    abandonment rate negative.
    """

    def build_report(totals_df: DataFrame) -> DataFrame:
        abandonment_pct = percent(col("carts") - col("purchases"), "carts")
        return totals_df.withColumn("abandonment_pct", abandonment_pct)

    distinct_columns = {
        "carts": when_event_type(ADD_TO_CART, "session_id"),
        "purchases": when_event_type(PURCHASE, "session_id"),
    }
    return WindowMetric(
        window_duration,
        {},
        distinct_columns,
        where=is_event_type(ADD_TO_CART, PURCHASE),
        report=build_report,
    )


def event_rate_metric(window_duration: timedelta = 10 * SECOND) -> WindowMetric:
    """Build a metric for the event count, distinct users and events per second in each window."""

    def build_report(totals_df: DataFrame) -> DataFrame:
        rate = (col("event_count") / (window_duration / SECOND)).alias(
            "events_per_second"
        )
        return totals_df.select("window_start", "event_count", "unique_users", rate)

    distinct_columns = {"unique_users": col("user_id")}
    return WindowMetric(
        window_duration, {"event_count": lit(1)}, distinct_columns, report=build_report
    )


def volume_alarms(
    min_events: int = 10, max_events: int = 10_000, window_duration: timedelta = MINUTE
) -> WindowMetric:
    """Build a metric that flags windows with a count below ``min_events`` or above ``max_events``.

    Run it in a job that emits only closed windows, since every window starts with a low count.
    Empty windows produce no row and no alarm; use ``traffic.detect_outages`` to find them.
    """

    def build_report(totals_df: DataFrame) -> DataFrame:
        event_count = col("event_count")
        direction = (
            when(event_count < min_events, "low")
            .when(event_count > max_events, "high")
            .alias("direction")
        )
        return filter_not_null(
            totals_df.select("window_start", event_count, "user_count", direction),
            "direction",
        )

    distinct_columns = {"user_count": col("user_id")}
    return WindowMetric(
        window_duration, {"event_count": lit(1)}, distinct_columns, report=build_report
    )


def sliding_activity(
    window_duration: timedelta = 5 * MINUTE, slide_duration: timedelta = MINUTE
) -> WindowMetric:
    """Build a metric that counts identified users, events and product views in sliding windows."""

    def build_report(totals_df: DataFrame) -> DataFrame:
        window_end = shift_timestamp("window_start", window_duration).alias(
            "window_end"
        )
        return totals_df.select(
            "window_start", window_end, "active_users", "events", "product_views"
        )

    sum_columns = {
        "events": lit(1),
        "product_views": when(is_event_type(PRODUCT_VIEW), 1).otherwise(0),
    }
    return WindowMetric(
        window_duration,
        sum_columns,
        {"active_users": null_if_empty("user_id")},
        slide_duration,
        report=build_report,
    )


def metric_rows(window_duration: timedelta = MINUTE) -> WindowMetric:
    """Build a metric that unpivots traffic and revenue to (time, name, value), omitting nulls."""

    def build_report(totals_df: DataFrame) -> DataFrame:
        wide_df = totals_df.withColumn(
            "avg_order_value", safe_divide("revenue", "priced")
        ).drop("priced")
        value_columns = [col(name).cast("double") for name in wide_df.columns[1:]]
        long_df = wide_df.unpivot(
            "window_start", value_columns, "metric_name", "metric_value"
        )
        return filter_not_null(long_df, "metric_value")

    sum_columns = {"total_events": lit(1), **_purchase_sum_columns()}
    return WindowMetric(
        window_duration,
        sum_columns,
        {"active_users": col("user_id")},
        report=build_report,
    )


def _purchase_sum_columns() -> dict[str, Column]:
    return {
        "revenue": purchase_amount(),
        "purchase_count": when_event_type(PURCHASE, lit(1)),
        "priced": purchase_amount().isNotNull().cast("int"),
    }
