"""Aggregations for the six marts. Counts and totals are never null; division by zero yields null."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode_outer,
    lit,
    struct,
    when,
)

from shoptrail.functions.arithmetic import (
    money_sum,
    rounded_percent,
    rounded_ratio,
    sum_or_zero,
)
from shoptrail.functions.clock import HOUR, SECOND, period_start, utc_date
from shoptrail.functions.columns import alias_columns
from shoptrail.functions.events import (
    count_events,
    is_event_type,
    when_event_type,
    revenue,
)
from shoptrail.operators.deliveries import (
    deduplicate_deliveries_selective,
    deduplicate_deliveries,
)
from shoptrail.operators.ranking import build_rank_order, get_top_n_per_group
from shoptrail.operators.selection import (
    filter_by_event_type,
    filter_through_date,
    filter_has_product,
)
from shoptrail.operators.sessions import EVENT_ORDER
from shoptrail.schemas import (
    ADD_TO_CART,
    CHECKOUT_START,
    PRODUCT_VIEW,
    PURCHASE,
    SESSION_END,
    SESSION_START,
)

_PRODUCT_EVENT_TYPES = (PRODUCT_VIEW, ADD_TO_CART, PURCHASE)
_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "product_category",
    "order_id",
    "items",
)


def clean_product_events(
    raw_events: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Return deduplicated, timestamped views, cart adds and purchases for the product marts."""
    is_valid = col("ts").isNotNull() & is_event_type(*_PRODUCT_EVENT_TYPES)
    columns = ["delivery_id", "ts", "event_type", "user_id", *_PRODUCT_COLUMNS]
    if predicate is None:
        return deduplicate_deliveries(raw_events, columns, is_valid)
    return deduplicate_deliveries_selective(raw_events, columns, is_valid & predicate)


def get_complete_events(raw_events: DataFrame) -> DataFrame:
    """Return deduplicated events with an id, timestamp, type, session and user, for all marts."""
    required_columns = ["event_id", "ts", "event_type", "session_id", "user_id"]
    is_complete = lit(True)
    for name in required_columns:
        is_complete &= col(name).isNotNull()
    payload_columns = ["total_amount", "session_duration_seconds", *_PRODUCT_COLUMNS]
    return deduplicate_deliveries(
        raw_events, required_columns + payload_columns, is_complete
    )


def compute_daily_user_metrics(events: DataFrame) -> DataFrame:
    """Compute activity, recorded session duration and revenue per day and user."""
    duration = when_event_type(SESSION_END, "session_duration_seconds")
    return events.groupBy(utc_date("ts").alias("metric_date"), "user_id").agg(
        count_distinct("session_id").alias("session_count"),
        count("*").alias("total_events"),
        count_events(PRODUCT_VIEW).alias("product_views"),
        count_events(ADD_TO_CART).alias("cart_adds"),
        count_events(PURCHASE).alias("purchases"),
        sum_or_zero(duration).alias("total_session_duration_seconds"),
        rounded_ratio(F.sum(duration), count(duration)).alias(
            "avg_session_duration_seconds"
        ),
        revenue().alias("total_revenue"),
        rounded_ratio(revenue(), count_events(PURCHASE)).alias("avg_order_value"),
    )


def compute_hourly_metrics(events: DataFrame) -> DataFrame:
    """Compute traffic, distinct users, sessions and revenue per hour."""
    return events.groupBy(period_start("ts", HOUR).alias("metric_timestamp")).agg(
        count("*").alias("total_events"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("session_id").alias("total_sessions"),
        count_events(PRODUCT_VIEW).alias("product_views"),
        count_events(ADD_TO_CART).alias("cart_adds"),
        count_events(PURCHASE).alias("purchases"),
        revenue().alias("total_revenue"),
        rounded_ratio(count("*"), lit(HOUR // SECOND)).alias("avg_events_per_second"),
    )


def compute_daily_conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute daily stage counts, conversion rates per session start, drop-off and revenue."""
    starts = count_events(SESSION_START)
    views = count_events(PRODUCT_VIEW)
    carts = count_events(ADD_TO_CART)
    checkouts = count_events(CHECKOUT_START)
    purchases = count_events(PURCHASE)
    metrics = {
        "total_sessions": starts,
        "product_views": views,
        "cart_adds": carts,
        "checkouts_started": checkouts,
        "purchases_completed": purchases,
        "view_rate": rounded_percent(views, starts),
        "cart_rate": rounded_percent(carts, starts),
        "checkout_rate": rounded_percent(checkouts, starts),
        "purchase_rate": rounded_percent(purchases, starts),
        "view_to_cart_drop": rounded_percent(views - carts, views),
        "cart_to_checkout_drop": rounded_percent(carts - checkouts, carts),
        "checkout_to_purchase_drop": rounded_percent(checkouts - purchases, checkouts),
        "total_revenue": revenue(),
        "avg_order_value": rounded_ratio(revenue(), purchases),
    }
    return events.groupBy(utc_date("ts").alias("metric_date")).agg(
        *alias_columns(metrics)
    )


def aggregate_user_lifetimes(events: DataFrame) -> DataFrame:
    """Build mergeable per-user aggregates: date range, sessions, purchases and first purchase."""
    purchase = when_event_type(PURCHASE, struct(*EVENT_ORDER, "total_amount"))
    return events.groupBy("user_id").agg(
        utc_date(F.min("ts")).alias("cohort_date"),
        utc_date(F.max("ts")).alias("last_session_date"),
        count_distinct("session_id").alias("total_sessions"),
        count_events(PURCHASE).alias("total_purchases"),
        revenue().alias("lifetime_revenue"),
        F.min(purchase).alias("first_purchase"),
    )


def flatten_first_purchase(lifetimes: DataFrame) -> DataFrame:
    """Flatten the ``first_purchase`` struct into date and amount columns."""
    return lifetimes.withColumns(
        {
            "first_purchase_date": utc_date("first_purchase.ts"),
            "first_purchase_amount": col("first_purchase.total_amount"),
        }
    ).drop("first_purchase")


def build_user_cohorts(
    events: DataFrame, as_of: date, active_days: int = 30
) -> DataFrame:
    """Return each user's cohort, first purchase, lifetime value and activity through ``as_of``."""
    return flatten_first_purchase(
        aggregate_user_lifetimes(filter_through_date(events, as_of))
    ).select(
        "user_id",
        "cohort_date",
        "first_purchase_date",
        "first_purchase_amount",
        "total_purchases",
        "lifetime_revenue",
        datediff(lit(as_of), "first_purchase_date").alias("days_since_first_purchase"),
        "total_sessions",
        "last_session_date",
        (datediff(lit(as_of), "last_session_date") <= active_days).alias("is_active"),
    )


def extract_product_interactions(events: DataFrame) -> DataFrame:
    """Return one row per view, cart add and purchase line item (``line``) with a product id."""
    is_purchase = is_event_type(PURCHASE)
    product_events = filter_by_event_type(events, *_PRODUCT_EVENT_TYPES)
    exploded = product_events.withColumn(
        "line", explode_outer(when_event_type(PURCHASE, "items"))
    )
    product_columns = {
        name: when(is_purchase, col("line")[name]).otherwise(col(name))
        for name in ("product_id", "product_name")
    }
    return filter_has_product(exploded.withColumns(product_columns))


def aggregate_daily_product_activity(events: DataFrame) -> DataFrame:
    """Aggregate views, cart adds and sales per day and product, as input to both product marts.

    Purchases reference products only in their line items, so sales are attributed through those.
    """
    is_purchase = is_event_type(PURCHASE)
    # Pre-aggregate by viewer or order id ("party") so both distinct counts become plain counts.
    distinct_key = coalesce(
        when_event_type(PRODUCT_VIEW, "user_id"), when_event_type(PURCHASE, "order_id")
    )
    metric_date = utc_date("ts").alias("metric_date")
    pre_aggregated = (
        extract_product_interactions(events)
        .groupBy(metric_date, "product_id", "event_type", distinct_key.alias("party"))
        .agg(
            F.max("product_name").alias("name"),
            F.max(when(~is_purchase, col("product_category"))).alias("category"),
            count("*").alias("touches"),
            F.sum("line.quantity").alias("units"),
            F.sum("line.subtotal").alias("revenue"),
        )
    )
    return pre_aggregated.groupBy("metric_date", "product_id").agg(
        F.max("name").alias("product_name"),
        F.max("category").alias("product_category"),
        count(when_event_type(PRODUCT_VIEW, "party")).alias("unique_viewers"),
        sum_or_zero(when_event_type(PRODUCT_VIEW, "touches")).alias("total_views"),
        sum_or_zero(when_event_type(ADD_TO_CART, "touches")).alias("cart_adds"),
        count(when_event_type(PURCHASE, "party")).alias("purchases"),
        sum_or_zero("units").alias("units_sold"),
        money_sum("revenue").alias("total_revenue"),
        F.max(when_event_type(PRODUCT_VIEW, "name")).alias("viewed_name"),
        F.max(when_event_type(PRODUCT_VIEW, "category")).alias("viewed_category"),
    )


def daily_product_metrics(daily_activity: DataFrame) -> DataFrame:
    """Add average price and conversion rates to ``aggregate_daily_product_activity`` output."""
    return daily_activity.drop("viewed_name", "viewed_category").withColumns(
        {
            "avg_price": rounded_ratio("total_revenue", "units_sold"),
            "view_to_cart_rate": rounded_percent("cart_adds", "total_views"),
            "cart_to_purchase_rate": rounded_percent("purchases", "cart_adds"),
            "overall_conversion_rate": rounded_percent("purchases", "total_views"),
        }
    )


def top_products_daily(daily_activity: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's ``n`` most viewed products from ``aggregate_daily_product_activity``.

    Product names and categories are taken from the view events.
    """
    viewed_products = daily_activity.filter(col("total_views") > 0).select(
        "metric_date",
        "product_id",
        col("viewed_name").alias("product_name"),
        col("viewed_category").alias("product_category"),
        col("total_views").alias("views"),
        "purchases",
        col("total_revenue").alias("revenue"),
    )
    return get_top_n_per_group(
        viewed_products, "metric_date", build_rank_order("views", "product_id"), n
    )
