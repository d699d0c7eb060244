"""Predict a session's purchase probability as of its first product view."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log1p, struct, when

from shoptrail.functions.clock import timestamp_lit
from shoptrail.functions.columns import any_row, first_by, alias_columns
from shoptrail.functions.events import is_non_empty, is_event_type, when_event_type
from shoptrail.models.classifier import with_probability
from shoptrail.operators.deliveries import deduplicate_deliveries
from shoptrail.operators.selection import filter_not_null
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import PRODUCT_VIEW, PURCHASE, SEARCH, SESSION_START

_MAX_DWELL_SECONDS = 600


def predict_purchases(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on sessions whose first product view is before ``cutoff``, and score all later ones.

    Features are limited to what is known at the first view: user segment, device, referrer,
    whether the user searched, and dwell time on that page.
    """
    order_cols = ("ts", "delivery_id")
    view_cols = ("ts", "user_segment", "device", "time_on_page_seconds")
    events = deduplicate_deliveries(
        feed,
        ["session_id", "delivery_id", "event_type", "referrer", *view_cols],
        col("ts").isNotNull()
        & is_non_empty("session_id")
        & is_event_type(SESSION_START, SEARCH, PRODUCT_VIEW, PURCHASE),
    )
    first_events = events.groupBy("session_id").agg(
        first_by(
            struct(*view_cols), *order_cols, where=is_event_type(PRODUCT_VIEW)
        ).alias("view"),
        first_by(
            struct("ts", "referrer"), *order_cols, where=is_event_type(SESSION_START)
        ).alias("start"),
        F.min(when_event_type(SEARCH, "ts")).alias("searched_at"),
        any_row(is_event_type(PURCHASE)).alias("purchased"),
    )
    viewed_at = col("view.ts")
    dwell = col("view.time_on_page_seconds")
    clamped_dwell = least(greatest(dwell, lit(0)), lit(_MAX_DWELL_SECONDS))
    features = {
        "segment": col("view.user_segment"),
        "device": col("view.device"),
        "referrer": when(col("start.ts") <= viewed_at, col("start.referrer")),
        "searched": (col("searched_at") <= viewed_at).eqNullSafe(True),
        "dwell": log1p(clamped_dwell),
        "dwell_unknown": dwell.isNull(),
    }
    output_cols = ("session_id", viewed_at.alias("first_view_at"), "purchased")
    sessions = checkpoint_reliably(
        filter_not_null(first_events, "view").select(
            *output_cols, *alias_columns(features)
        )
    )
    is_past = col("first_view_at") < timestamp_lit(cutoff)
    return with_probability(
        sessions.filter(~is_past),
        sessions.filter(is_past),
        list(features),
        "purchased",
        "purchase_probability",
    ).drop(*features)
