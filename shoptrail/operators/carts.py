"""Cart contents, cart value and abandonment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from shoptrail.functions.arithmetic import money_sum, coalesce_zero, sum_or_zero
from shoptrail.functions.clock import MICROSECOND, MINUTE, period_start, shift_timestamp
from shoptrail.functions.columns import any_row, last_by
from shoptrail.functions.events import (
    count_events,
    is_non_empty,
    is_event_type,
    line_value,
    when_event_type,
    coalesce_unknown,
)
from shoptrail.operators import sequences
from shoptrail.operators.deliveries import deduplicate_deliveries_selective
from shoptrail.operators.ranking import percent_of_total
from shoptrail.operators.selection import filter_not_null, filter_by_event_type
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import (
    ADD_TO_CART,
    CHECKOUT_START,
    PURCHASE,
    REMOVE_FROM_CART,
    SESSION_END,
)

DEFAULT_ABANDONMENT_TIMEOUT = 30 * MINUTE


def cart_values(feed: DataFrame) -> DataFrame:
    """Compute each session's cart value from its add events, alongside the last reported value.

    Each add counts as a separate line item, and removals are not subtracted.
    """
    has_reported_value = col("cart_value").isNotNull()
    events = deduplicate_deliveries_selective(
        feed,
        [
            "session_id",
            "delivery_id",
            "event_type",
            "product_price",
            "quantity",
            "cart_value",
        ],
        col("session_id").isNotNull()
        & (is_event_type(ADD_TO_CART) | has_reported_value),
    )
    return (
        events.groupBy("session_id")
        .agg(
            count_events(ADD_TO_CART).alias("lines"),
            sum_or_zero(when_event_type(ADD_TO_CART, "quantity")).alias("units"),
            (count_events(ADD_TO_CART) - count(_added_value())).alias("unpriced_lines"),
            money_sum(_added_value()).alias("cart_value"),
            last_by("cart_value", "delivery_id", where=has_reported_value).alias(
                "reported_value"
            ),
        )
        .filter(col("lines") > 0)
    )


def abandoned_carts(
    feed: DataFrame, wait: timedelta = DEFAULT_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Return cart totals for sessions with no purchase within ``wait`` of their last cart add.

    Events are bucketed into tumbling windows of length ``wait``, so a timeout spans at most two
    windows. Each purchase is also replicated to the previous window, each window evaluates its
    last add, and the latest window with an add determines the session's result. This avoids
    joining adds to purchases.
    """
    events = deduplicate_deliveries_selective(
        feed,
        [
            "session_id",
            "ts",
            "delivery_id",
            "event_type",
            "user_id",
            "product_price",
            "quantity",
        ],
        col("ts").isNotNull()
        & col("session_id").isNotNull()
        & is_event_type(ADD_TO_CART, CHECKOUT_START, PURCHASE),
    )
    duration = max(wait, MICROSECOND)
    event_period = period_start("ts", duration)
    periods = when(
        is_event_type(PURCHASE),
        array(event_period, shift_timestamp(event_period, -duration)),
    ).otherwise(array(event_period))
    last_add_at = F.max(when_event_type(ADD_TO_CART, "ts"))
    purchased_at = when_event_type(PURCHASE, "ts")
    is_same_period = col("period") == event_period
    is_purchased = (F.max(when(is_same_period, purchased_at)) >= last_add_at) | (
        F.min(when(~is_same_period, purchased_at)) <= shift_timestamp(last_add_at, wait)
    )
    return (
        events.withColumn("period", explode(periods))
        .groupBy("session_id", "period")
        .agg(
            last_by(
                "user_id", "ts", "delivery_id", where=is_event_type(ADD_TO_CART)
            ).alias("user_id"),
            last_add_at.alias("last_add_at"),
            count_events(ADD_TO_CART).alias("lines"),
            money_sum(_added_value()).alias("cart_value"),
            any_row(is_event_type(CHECKOUT_START)).alias("checkout_started"),
            is_purchased.eqNullSafe(True).alias("is_bought"),
        )
        .groupBy("session_id")
        .agg(
            max_by("user_id", "last_add_at").alias("user_id"),
            F.max("last_add_at").alias("last_add_at"),
            F.sum("lines").alias("lines"),
            money_sum("cart_value").alias("cart_value"),
            bool_or("checkout_started").alias("checkout_started"),
            max_by("is_bought", "last_add_at").alias("is_bought"),
        )
        .filter((col("lines") > 0) & ~col("is_bought"))
        .drop("is_bought")
    )


def find_unpurchased_adds(
    events: DataFrame, time_col: str, wait: timedelta
) -> DataFrame:
    """Return cart adds with no same-session purchase in the following ``wait``, bounds inclusive.

    Sessions are scanned in reverse time order, so each add is compared only to the next purchase.
    """
    reverse_order = {
        "_age": -unix_micros(time_col),
        "_is_add": is_event_type(ADD_TO_CART),
    }
    window = SkewAwareWindow.of(
        events.withColumns(reverse_order), ["session_id"], list(reverse_order)
    )
    with_next_purchase = window.through(
        next_purchase=sequences.min_aggregator(when_event_type(PURCHASE, time_col))
    ).rows
    is_purchased = (col("next_purchase") <= shift_timestamp(time_col, wait)).eqNullSafe(
        True
    )
    return (
        filter_by_event_type(with_next_purchase, ADD_TO_CART)
        .filter(~is_purchased)
        .select(*events.columns)
    )


def checkout_losses(feed: DataFrame) -> DataFrame:
    """Aggregate checkout counts and cart value by shipping method and outcome.

    Only each session's last checkout is counted. The outcome is ``purchased`` if the session has a
    purchase, otherwise the abandonment stage of its last ``session_end``.
    """
    order_cols = ("ts", "delivery_id")
    events = deduplicate_deliveries_selective(
        feed,
        [
            "session_id",
            *order_cols,
            "event_type",
            "shipping_method",
            "cart_value",
            "abandonment_stage",
        ],
        is_non_empty("session_id")
        & is_event_type(CHECKOUT_START, PURCHASE, SESSION_END),
    )
    checkout = struct("shipping_method", "cart_value")
    exit_stage = coalesce_unknown(
        last_by("abandonment_stage", *order_cols, where=is_event_type(SESSION_END))
    )
    sessions = events.groupBy("session_id").agg(
        last_by(checkout, *order_cols, where=is_event_type(CHECKOUT_START)).alias(
            "checkout"
        ),
        when(any_row(is_event_type(PURCHASE)), "purchased")
        .otherwise(exit_stage)
        .alias("result"),
    )
    return (
        filter_not_null(sessions, "checkout")
        .groupBy(
            coalesce_unknown("checkout.shipping_method").alias("shipping_method"),
            "result",
        )
        .agg(
            count("*").alias("checkouts"),
            money_sum("checkout.cart_value").alias("cart_value"),
        )
        .withColumn("share_pct", percent_of_total("checkouts", "shipping_method"))
    )


def is_cart_change() -> Column:
    """Match events that modify a cart: purchases, and adds or removals with a positive quantity."""
    changes_quantity = (
        is_event_type(ADD_TO_CART, REMOVE_FROM_CART)
        & col("product_id").isNotNull()
        & (col("quantity") > 0)
    )
    return col("session_id").isNotNull() & (is_event_type(PURCHASE) | changes_quantity)


def apply_cart_changes(carts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the updated quantity and price of every line item in ``carts`` or ``changes``.

    Changes apply in ``delivery_id`` order. A removal never takes a quantity below 0 and a purchase
    empties the cart; emptied line items are returned with quantity 0. A running sum clamped at 0
    ends at the unclamped total minus the lowest negative prefix sum, if any, so changes do not
    have to be applied sequentially.
    """
    line_keys = ["session_id", "product_id"]
    purchases = filter_by_event_type(changes, PURCHASE).groupBy("session_id")
    # Treat existing cart items as adds with a null delivery id, which sorts first.
    updates = salted_lookup_join(
        filter_by_event_type(changes, ADD_TO_CART, REMOVE_FROM_CART)
        .withColumnRenamed("product_price", "price")
        .unionByName(
            carts.withColumn("event_type", lit(ADD_TO_CART)), allowMissingColumns=True
        ),
        purchases.agg(F.max("delivery_id").alias("emptied_at")),
        ["session_id"],
    )
    in_current_cart = col("emptied_at").isNull() | (
        col("delivery_id") > col("emptied_at")
    )
    sign = (
        when(in_current_cart & is_event_type(ADD_TO_CART), 1)
        .when(in_current_cart, -1)
        .otherwise(0)
    )
    deltas = updates.select(
        *line_keys, "delivery_id", "price", (sign * col("quantity")).alias("step")
    )
    running_totals = SkewAwareWindow.of(
        checkpoint_reliably(deltas), line_keys, ["delivery_id"]
    ).through(level=sequences.sum_aggregator("step"))
    return running_totals.rows.groupBy(*line_keys).agg(
        coalesce_zero(F.sum("step") - least(F.min("level"), lit(0))).alias("quantity"),
        last_by("price", "delivery_id", where=col("step") > 0).alias("price"),
    )


def _added_value() -> Column:
    return when_event_type(ADD_TO_CART, line_value("product_price", "quantity"))
