"""User journey analytics: session paths, search conversion and referrer attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    substr,
    when,
)

from shoptrail.functions.arithmetic import (
    money_sum,
    coalesce_zero,
    percent,
    integer_divide,
)
from shoptrail.functions.clock import WEEK, shift_timestamp
from shoptrail.functions.columns import any_row, alias_columns
from shoptrail.functions.events import (
    is_non_empty,
    is_event_type,
    when_event_type,
    coalesce_unknown,
    revenue,
)
from shoptrail.functions.text import normalise_search_query
from shoptrail.operators import sequences
from shoptrail.operators.deliveries import deduplicate_deliveries
from shoptrail.operators.ranking import build_rank_order, get_top_n
from shoptrail.operators.selection import filter_not_null, filter_has_session
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.sessions import EVENT_ORDER
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, SEARCH, SESSION_START

# On timestamp ties, the lookback start sorts first and the purchase last, so bounds are inclusive.
_LOOK_BACK_OPENS, _TOUCH, _SALE = range(3)


def get_top_paths(
    history: DataFrame, n: int = 50, piece_length: int = 4096
) -> DataFrame:
    """Return the ``n`` most common event type sequences, collapsing consecutive duplicates.

    Paths are built in chunks of about ``piece_length`` characters. A multi-chunk path is
    concatenated only if it could reach the top ``n``: identical paths have the same length, so
    the number of sessions with that path length is an upper bound on its count. This avoids
    collecting a crawler's very long path in a single task only to discard it.
    """
    chunks = checkpoint_reliably(_build_path_chunks(history, piece_length))
    sessions = checkpoint_reliably(
        chunks.groupBy("session_id").agg(
            F.sum(length("text")).alias("length"),
            min_by("text", "place").alias("text"),
            money_sum("revenue").alias("revenue"),
        )
    )
    order_by = build_rank_order("sessions", "path")
    is_short = col("length") <= piece_length
    top_short_paths = checkpoint_reliably(
        _count_paths(sessions.filter(is_short)).orderBy(*order_by).limit(n)
    )
    min_sessions = top_short_paths.agg(
        when(count("*") < n, 1).otherwise(F.min("sessions"))
    ).scalar()

    long_sessions = sessions.filter(~is_short).drop("text")
    candidate_lengths = (
        long_sessions.groupBy("length").count().filter(col("count") >= min_sessions)
    )
    candidate_paths = (
        chunks.drop("revenue")
        .join(
            long_sessions.join(candidate_lengths, "length", "left_semi"), "session_id"
        )
        .groupBy("session_id", "revenue")
        .agg(_concat_path_chunks().alias("text"))
    )
    return get_top_n(
        top_short_paths.unionByName(_count_paths(candidate_paths)), order_by, n
    ).select(
        "rank",
        "path",
        "sessions",
        percent("sessions", sessions.agg(count("*")).scalar()).alias("share_pct"),
        "revenue",
    )


def _build_path_chunks(history: DataFrame, piece_length: int) -> DataFrame:
    """Build each session's path in numbered chunks. All steps, even the first, start with ``>``."""
    events = filter_has_session(history).select(
        "session_id", *EVENT_ORDER, "event_type", "total_amount"
    )
    is_new_step = ~col("event_type").eqNullSafe(col("previous_type"))
    step_text = when(is_new_step, concat(lit(">"), "event_type"))
    steps = (
        SkewAwareWindow.of(events, ["session_id"], EVENT_ORDER)
        .before(previous_type=sequences.last_aggregator("event_type"))
        .through(place=sequences.sum_aggregator(length(step_text)))
        .rows.withColumn("text", step_text)
    )
    chunk_index = integer_divide(col("place") - 1, piece_length).alias("piece")
    return (
        steps.groupBy("session_id", chunk_index)
        .agg(_concat_path_chunks().alias("text"), revenue().alias("revenue"))
        .withColumnRenamed("piece", "place")
    )


def _concat_path_chunks() -> Column:
    chunks = collect_list(when(col("text").isNotNull(), struct("place", "text")))
    return array_join(sort_array(chunks)["text"], "")


def _count_paths(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(substr("text", lit(2)).alias("path")).agg(
        count("*").alias("sessions"), money_sum("revenue").alias("revenue")
    )


def compute_search_conversion(feed: DataFrame) -> DataFrame:
    """Count searches per term: in total, with zero results, and followed by each funnel stage.

    Each event is attributed to the most recent preceding search in its session.
    """
    outcomes = {
        "with_view": PRODUCT_VIEW,
        "with_cart": ADD_TO_CART,
        "with_purchase": PURCHASE,
    }
    events = deduplicate_deliveries(
        feed,
        ["session_id", "ts", "delivery_id", "event_type", "query", "results_count"],
        col("ts").isNotNull()
        & is_non_empty("session_id")
        & is_event_type(SEARCH, *outcomes.values()),
    )
    with_search_id = SkewAwareWindow.of(
        checkpoint_reliably(events), ["session_id"], ["ts", "delivery_id"]
    ).through(
        search_id=sequences.last_aggregator(when_event_type(SEARCH, "delivery_id"))
    )
    flags = {
        "zero_results": any_row(when_event_type(SEARCH, "results_count") == 0),
        **{name: any_row(is_event_type(stage)) for name, stage in outcomes.items()},
    }
    searches = (
        filter_not_null(with_search_id.rows, "search_id")
        .groupBy("session_id", "search_id")
        .agg(
            normalise_search_query(F.max(when_event_type(SEARCH, "query"))).alias(
                "term"
            ),
            *alias_columns(flags),
        )
    )
    return (
        searches.filter(is_non_empty("term"))
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            *(count_if(name).alias(name) for name in flags),
        )
    )


def compute_referrer_attribution(
    feed: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Attribute purchase revenue to referrers using first-touch, last-touch and linear models.

    A purchase's touchpoints are the buyer's session starts within ``lookback``. Numbered per user
    in time order, they form a contiguous range, which avoids a range join: the purchase's share is
    added at the first touchpoint and subtracted after the last, and a running sum gives the
    revenue attributed to each touchpoint.
    """
    touchpoints, purchases = _get_touchpoints_and_purchases(feed, lookback)
    has_touchpoints = col("last_touch") >= col("first_touch")
    amount = col("amount")
    # Decimal shares cancel exactly when subtracted; floats would leave a rounding error.
    share = (amount / (col("last_touch") - col("first_touch") + 1)).cast(
        "decimal(27,18)"
    )

    def build_ledger_entries(touch_no: Column, **deltas: Column) -> DataFrame:
        return purchases.filter(has_touchpoints).select(
            "user_id", touch_no.alias("touch"), *alias_columns(deltas)
        )

    ledger = touchpoints
    for entries in (
        build_ledger_entries(
            col("first_touch"), first=amount, share=share, sales=lit(1)
        ),
        build_ledger_entries(col("last_touch"), last=amount),
        build_ledger_entries(col("last_touch") + 1, share=-share, sales=lit(-1)),
    ):
        ledger = ledger.unionByName(entries, allowMissingColumns=True)
    per_touchpoint = ledger.groupBy("user_id", "touch").agg(
        F.max("referrer").alias("referrer"),
        *(F.sum(name).alias(name) for name in ("first", "last", "share", "sales")),
    )
    attributed = (
        SkewAwareWindow.of(checkpoint_reliably(per_touchpoint), ["user_id"], ["touch"])
        .through(
            linear=sequences.sum_aggregator("share"),
            open_sales=sequences.sum_aggregator("sales"),
        )
        .rows.filter(col("open_sales") > 0)
        .select("referrer", "first", "last", "linear")
    )
    unattributed = purchases.filter(~has_touchpoints).select(
        lit("unattributed"), amount, amount, amount
    )
    return (
        attributed.union(unattributed)
        .groupBy("referrer")
        .agg(
            money_sum("first").alias("first_touch_revenue"),
            money_sum("last").alias("last_touch_revenue"),
            F.sum("linear").cast("double").alias("linear_revenue"),
        )
    )


def _get_touchpoints_and_purchases(
    feed: DataFrame, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return touchpoints numbered per user, and purchases with their touchpoint ranges."""
    events = deduplicate_deliveries(
        feed,
        ["user_id", "ts", "delivery_id", "event_type", "referrer", "total_amount"],
        col("ts").isNotNull()
        & is_non_empty("user_id")
        & is_event_type(SESSION_START, PURCHASE),
    )
    marker_kinds = when(
        is_event_type(PURCHASE), lit([_LOOK_BACK_OPENS, _SALE])
    ).otherwise(lit([_TOUCH]))
    is_touchpoint = col("kind") == _TOUCH
    is_lookback_start = col("kind") == _LOOK_BACK_OPENS
    markers = events.withColumn("kind", explode(marker_kinds)).withColumn(
        "ts",
        when(is_lookback_start, shift_timestamp("ts", -lookback)).otherwise(col("ts")),
    )
    window = SkewAwareWindow.of(
        checkpoint_reliably(markers), ["user_id"], ["ts", "kind", "delivery_id"]
    )
    numbered_markers = checkpoint_reliably(
        window.through(touch=sequences.count(is_touchpoint)).rows
    )
    touchpoints = numbered_markers.filter(is_touchpoint).select(
        "user_id", "touch", coalesce_unknown("referrer").alias("referrer")
    )
    purchases = (
        numbered_markers.filter(~is_touchpoint)
        .groupBy("user_id", "delivery_id")
        .agg(
            (F.min("touch") + 1).alias("first_touch"),
            F.max("touch").alias("last_touch"),
            coalesce_zero(F.max("total_amount")).alias("amount"),
        )
    )
    return touchpoints, purchases
