"""Shopper reports on activity, retention and customer value."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    lag,
    lead,
    least,
    lit,
    size,
    struct,
    when,
)

from shoptrail.functions.arithmetic import (
    money_sum,
    coalesce_zero,
    percent,
    safe_divide,
    integer_divide,
)
from shoptrail.functions.clock import MINUTE, utc_date, utc_week
from shoptrail.functions.columns import last_by, alias_columns, stack_rows
from shoptrail.functions.events import count_events, revenue
from shoptrail.operators import sequences
from shoptrail.operators.ranking import build_rank_order, get_top_n
from shoptrail.operators.selection import (
    filter_by_event_type,
    filter_recent,
    filter_through_date,
    filter_has_user,
)
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.sessions import EVENT_ORDER
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import PRODUCT_VIEW, PURCHASE, TOTAL

# Maps each profile column to its source column in the events.
PROFILE_ATTRIBUTES = {
    "name": "user_name",
    "user_segment": "user_segment",
    "device": "device",
    "city": "city",
    "country": "country",
}

_ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def get_top_spenders(history: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` (user id, name) pairs by purchase revenue."""
    user_revenue = (
        filter_by_event_type(history, PURCHASE)
        .groupBy("user_id", "user_name")
        .agg(F.sum("total_amount").cast(TOTAL).alias("revenue"))
    )
    return get_top_n(
        user_revenue, build_rank_order("revenue", "user_id", "user_name"), n
    )


def get_recently_active_users(
    history: DataFrame, as_of: datetime, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return users active in the ``lookback`` window ending at ``as_of``, with their last event."""
    return (
        filter_has_user(filter_recent(history, as_of, lookback))
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            count_events(PRODUCT_VIEW).alias("product_views"),
            F.max("ts").alias("last_ts"),
            last_by("event_type", *EVENT_ORDER).alias("last_event_type"),
            last_by("session_id", *EVENT_ORDER).alias("last_session_id"),
        )
    )


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by each user's first active week.

    Both windows run over weekly aggregates, so partition size is bounded by the number of weeks.
    """
    user_weeks = (
        filter_has_user(history)
        .groupBy("user_id", utc_week("ts").alias("week"))
        .agg(revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = integer_divide(datediff("week", "cohort_week"), 7).cast("int")
    cohorts = user_weeks.groupBy("cohort_week", week_no.alias("week_no")).agg(
        count("*").alias("active_users"), money_sum("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    return cohorts.withColumn(
        "cohort_users", first("active_users").over(cohort_window)
    ).select(
        "cohort_week",
        "week_no",
        "cohort_users",
        "active_users",
        percent("active_users", "cohort_users").alias("retention_pct"),
        "revenue",
        F.sum("revenue").over(cohort_window).cast(TOTAL).alias("cumulative_revenue"),
    )


def rolling_active_users(history: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1-, 7- and 30-day windows (DAU, WAU and MAU).

    Each active day emits +1, then -1 when it leaves the window or the user is next active,
    whichever comes first. The rolling distinct counts are running sums of these deltas over one
    row per date, which avoids exploding each user into thirty windows.
    """
    metric_date = col("metric_date")
    user_window = Window.partitionBy("user_id").orderBy(metric_date)
    intervals = (
        filter_has_user(history)
        .select("user_id", utc_date("ts").alias("metric_date"))
        .distinct()
        .select(
            metric_date,
            lead(metric_date).over(user_window).alias("next_date"),
            lag(metric_date).over(user_window).isNull().alias("is_new"),
        )
        .groupBy(metric_date, "next_date")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
    )
    deltas = [(metric_date, "new_users", col("new_users"))]
    for name, days in _ACTIVITY_WINDOW_DAYS.items():
        deltas.append((metric_date, name, col("users")))
        deltas.append(
            (least("next_date", date_add(metric_date, days)), name, -col("users"))
        )
    delta_rows = stack_rows((day, lit(name), delta) for day, name, delta in deltas)
    daily_deltas = (
        intervals.select(delta_rows.alias("metric_date", "counter", "change"))
        .groupBy(metric_date)
        .pivot("counter", ["new_users", *_ACTIVITY_WINDOW_DAYS])
        .sum("change")
    )
    rolling_counts = {
        name: F.sum(name).over(Window.orderBy(metric_date))
        for name in _ACTIVITY_WINDOW_DAYS
    }
    return (
        daily_deltas.withColumns(rolling_counts)
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", safe_divide("daily_users", "monthly_users"))
    )


def compute_rfm_scores(
    history: DataFrame, users: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each buyer on recency, frequency and spend (RFM) by the fraction of buyers below them.

    Ties get the same score. Only the distinct values of each metric are sorted, and only the
    resulting bucket thresholds are attached to the buyer rows.
    """
    buyers = checkpoint_reliably(
        filter_by_event_type(
            filter_has_user(filter_through_date(history, as_of)), PURCHASE
        )
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), utc_date(F.max("ts"))).alias("recency_days"),
            count("*").alias("purchases"),
            revenue().alias("revenue"),
        )
    )
    metrics = {
        "recency_score": (-col("recency_days")).cast(TOTAL),
        "frequency_score": col("purchases").cast(TOTAL),
        "spend_score": col("revenue"),
    }
    value_counts = (
        buyers.select(*alias_columns(metrics))
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = SkewAwareWindow.of(value_counts, ["score"], ["merit"]).before(
        worse=sequences.sum_aggregator("count")
    )
    bucket = 1 + integer_divide(
        coalesce_zero("worse") * num_buckets, buyers.agg(count("*")).scalar()
    )

    def build_thresholds(score: str) -> Column:
        metric_value = when(col("score") == score, col("merit"))
        return array(
            *(
                F.min(when(col("grade") > n, metric_value))
                for n in range(1, num_buckets)
            )
        )

    def count_thresholds_met(score: str) -> Column:
        return size(
            F.filter(col("bars")[score], lambda threshold: metrics[score] >= threshold)
        )

    bucketed = ranked.rows.withColumn("grade", bucket)
    thresholds = bucketed.agg(
        struct(*(build_thresholds(score).alias(score) for score in metrics))
    )
    return (
        buyers.join(users.select("user_id", "user_segment"), "user_id", "left")
        .withColumn("bars", checkpoint_reliably(thresholds).scalar())
        .withColumns({score: 1 + count_thresholds_met(score) for score in metrics})
        .select(
            "user_id", "user_segment", "recency_days", "purchases", "revenue", *metrics
        )
    )


def upsert_profiles(users: DataFrame, history: DataFrame) -> DataFrame:
    """Upsert user profiles from events, setting ``change`` to inserted, updated or kept.

    Each attribute takes its most recently ingested non-null value. Profiles are never deleted.
    """
    order_by = ("ingestion_timestamp", *EVENT_ORDER)
    latest_values = {
        name: last_by(source, *order_by, where=col(source).isNotNull())
        for name, source in PROFILE_ATTRIBUTES.items()
    }
    updates = (
        filter_has_user(history)
        .groupBy("user_id")
        .agg(struct(*alias_columns(latest_values)).alias("seen"))
    )
    merged_columns = {
        name: coalesce(col("seen")[name], name) for name in PROFILE_ATTRIBUTES
    }
    change_type = (
        when(col("has_profile").isNull(), "inserted")
        .when(
            struct(*alias_columns(merged_columns)) == struct(*PROFILE_ATTRIBUTES),
            "kept",
        )
        .otherwise("updated")
    )
    return (
        users.withColumn("has_profile", lit(True))
        .join(updates, "user_id", "full")
        .withColumns({"change": change_type, **merged_columns})
        .drop("has_profile", "seen")
    )
