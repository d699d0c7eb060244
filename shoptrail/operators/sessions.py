"""Session and visit analysis. A session is all events sharing a session id, regardless of gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, when

from shoptrail.functions.clock import (
    MINUTE,
    period_start,
    shift_timestamp,
    utc_date,
    whole_seconds_between,
)
from shoptrail.functions.columns import any_row, first_by, last_by, stack_rows
from shoptrail.functions.events import (
    count_events,
    is_event_type,
    when_event_type,
    coalesce_unknown,
)
from shoptrail.operators import sequences
from shoptrail.operators.selection import (
    filter_by_event_type,
    filter_has_session,
    filter_has_user,
)
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import (
    ADD_TO_CART,
    CHECKOUT_START,
    PRODUCT_VIEW,
    PURCHASE,
    SESSION_END,
)

EVENT_ORDER = ("ts", "event_id")


def session_summary(history: DataFrame) -> DataFrame:
    """Return each session's first user, time range, event count and exit reason.

    ``pages_viewed`` counts all events before the last ``session_end`` and is null without one.
    Duration is computed from event timestamps rather than taken from the client-reported value.
    """
    events = history.select(
        "session_id", *EVENT_ORDER, "user_id", "event_type", "exit_reason"
    )
    numbered = SkewAwareWindow.of(events, ["session_id"], EVENT_ORDER).through(
        place=sequences.count()
    )
    return numbered.rows.groupBy("session_id").agg(
        min_by("user_id", "place").alias("user_id"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("event_count"),
        whole_seconds_between(F.min("ts"), F.max("ts")).alias("duration_seconds"),
        (F.max(when_event_type(SESSION_END, "place")) - 1).alias("pages_viewed"),
        coalesce_unknown(_last_exit_reason()).alias("exit_reason"),
    )


def session_outcomes(history: DataFrame) -> DataFrame:
    """Classify sessions by furthest funnel stage and compare that with the recorded exit reason.

    Events alone cannot distinguish ``browsing_only`` from ``no_items_added``, so the recorded
    reason is used for those cases.
    """
    outcome = (
        when(any_row(is_event_type(PURCHASE)), "purchase_completed")
        .when(any_row(is_event_type(CHECKOUT_START)), "checkout_abandoned")
        .when(any_row(is_event_type(ADD_TO_CART)), "cart_abandoned")
        .when(_last_exit_reason() == "browsing_only", "browsing_only")
        .otherwise("no_items_added")
    )
    return (
        history.groupBy("session_id")
        .agg(outcome.alias("outcome"), _last_exit_reason().alias("recorded_reason"))
        .withColumn("agrees", col("outcome") == col("recorded_reason"))
    )


def events_by_session_day(history: DataFrame) -> DataFrame:
    """Count sessions and events per day, attributing each event to its session's start date."""
    per_session = (
        history.groupBy("session_id", utc_date("ts").alias("day"))
        .count()
        .groupBy("session_id")
        .agg(
            F.min("day").alias("start_date"),
            F.sum("count").alias("events"),
            min_by("count", "day").alias("on_first_day"),
        )
    )
    return per_session.groupBy("start_date").agg(
        count("*").alias("sessions"),
        F.sum("events").alias("events"),
        F.sum(col("events") - col("on_first_day")).alias("carried_over"),
    )


def inactivity_visits(
    history: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Split each user's events into numbered visits at inactivity gaps longer than ``max_gap``.

    Such a gap cannot occur within a tumbling window of length ``max_gap``, so events are
    pre-aggregated per window and session, and only the resulting intervals are sorted.
    """
    intervals = (
        filter_has_user(history)
        .groupBy("user_id", "session_id", period_start("ts", max_gap).alias("period"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("events"),
            count_events(PURCHASE).alias("purchases"),
        )
    )
    is_same_visit = col("started_at") <= shift_timestamp("active_until", max_gap)
    numbered = (
        SkewAwareWindow.of(
            checkpoint_reliably(intervals), ["user_id"], ["started_at", "session_id"]
        )
        .before(active_until=sequences.max_aggregator("ended_at"))
        .through(visit_no=sequences.count(~is_same_visit.eqNullSafe(True)))
    )
    return numbered.rows.groupBy("user_id", "visit_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        count_distinct("session_id").alias("sessions"),
        F.sum("purchases").alias("purchases"),
    )


def crawler_sessions(
    history: DataFrame, threshold: int = 20, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Find sessions with at least ``threshold`` product views in any sliding ``window_duration``.

    Each view emits +1 at its timestamp and -1 when it leaves the window, so the sliding count is a
    running sum with no pairwise comparisons. Sessions with too few views are dropped before sorting.
    """
    views = filter_by_event_type(filter_has_session(history), PRODUCT_VIEW)
    view_counts = views.groupBy("session_id").agg(
        count("*").alias("views"), count_distinct("product_id").alias("products")
    )
    candidates = checkpoint_reliably(view_counts.filter(col("views") >= threshold))
    delta_rows = stack_rows(
        [("ts", lit(1)), (shift_timestamp("ts", window_duration), lit(-1))]
    )
    deltas = (
        salted_lookup_join(views, candidates, ["session_id"], "left_semi")
        .select("session_id", delta_rows.alias("at", "change"))
        .groupBy("session_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    sliding_counts = SkewAwareWindow.of(
        checkpoint_reliably(deltas), ["session_id"], ["at"]
    ).through(level=sequences.sum_aggregator("change"))
    return (
        sliding_counts.rows.filter(col("level") >= threshold)
        .groupBy("session_id")
        .agg(
            F.max("level").alias("peak_views"),
            first_by("at", -col("level"), "at").alias("peak_at"),
        )
        .join(candidates, "session_id")
    )


def _last_exit_reason() -> Column:
    return last_by("exit_reason", *EVENT_ORDER, where=is_event_type(SESSION_END))
