"""Order line items, order assembly, and pricing rules for tax and shipping."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.arithmetic import money_sum
from shoptrail.functions.events import is_event_type, line_value
from shoptrail.functions.text import order_number
from shoptrail.operators.deliveries import deduplicate_deliveries_selective
from shoptrail.operators.selection import filter_not_null, filter_by_event_type
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import ADD_TO_CART, CHECKOUT_START, PURCHASE, TOTAL


@dataclass(frozen=True)
class PricingRules:
    """Tax on the subtotal, and a flat shipping fee for orders below a threshold."""

    tax_rate: Decimal = Decimal("0.08")
    free_shipping_from: Decimal = Decimal("50.00")
    shipping_fee: Decimal = Decimal("10.00")

    def amounts(self, subtotal: Column) -> dict[str, Column]:
        """Return subtotal, tax, shipping and total to the cent; all null for a null subtotal."""
        tax = (subtotal * lit(self.tax_rate)).cast(TOTAL)
        fee_applies = subtotal < lit(self.free_shipping_from)
        shipping = (
            when(fee_applies, lit(self.shipping_fee)).when(~fee_applies, 0).cast(TOTAL)
        )
        total = (subtotal + tax + shipping).cast(TOTAL)
        return {
            "subtotal": subtotal,
            "tax": tax,
            "shipping": shipping,
            "total_amount": total,
        }


def order_lines(feed: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Explode purchases matching ``condition`` into unmodified line items, numbered from 1."""
    purchases = deduplicate_deliveries_selective(
        feed,
        ["event_id", "order_id", "user_id", "ts", "items"],
        is_event_type(PURCHASE) & condition,
    )
    return purchases.select("*", posexplode("items").alias("place", "line")).select(
        "event_id",
        (col("place") + 1).alias("line_no"),
        "order_id",
        "user_id",
        "ts",
        "line.product_id",
        "line.product_name",
        "line.price",
        "line.quantity",
        col("line.subtotal").alias("line_subtotal"),
    )


def assemble_orders(
    feed: DataFrame, pricing: PricingRules = PricingRules()
) -> DataFrame:
    """Build one priced order with nested line items for each session that reached checkout.

    Add-to-cart events without a price or quantity are dropped. Only carts that reached checkout
    are aggregated, and salting spreads a skewed session's join and partial aggregation over tasks.
    """
    is_line_item = (
        is_event_type(ADD_TO_CART) & line_value("product_price", "quantity").isNotNull()
    )
    product_columns = ["product_id", "product_name", "product_price", "quantity"]
    events = deduplicate_deliveries_selective(
        feed,
        ["session_id", "ts", "delivery_id", "event_type", *product_columns],
        col("session_id").isNotNull() & (is_line_item | is_event_type(CHECKOUT_START)),
    )
    line_item = struct(
        "product_id",
        "product_name",
        col("product_price").alias("price"),
        "quantity",
        line_value("product_price", "quantity").alias("subtotal"),
    )
    sortable_item = struct(
        col("ts").isNull(), "ts", "delivery_id", line_item.alias("line")
    )
    events = checkpoint_reliably(events)
    checkouts = (
        filter_by_event_type(events, CHECKOUT_START).select("session_id").distinct()
    )
    return (
        salted_lookup_join(
            filter_by_event_type(events, ADD_TO_CART),
            checkouts,
            ["session_id"],
            "left_semi",
        )
        .groupBy("session_id")
        .agg(
            order_number("session_id").alias("order_id"),
            sort_array(collect_list(sortable_item))["line"].alias("items"),
            money_sum(line_item["subtotal"]).alias("subtotal"),
        )
        .withColumns(pricing.amounts(col("subtotal")))
    )


def audit_prices(feed: DataFrame, pricing: PricingRules = PricingRules()) -> DataFrame:
    """Recompute each purchase's amounts from its line items and report the first mismatch.

    The verdict is ``unpriceable`` if line items are missing or incomplete. ``repeated_order``
    flags an order id already used by an earlier purchase.
    """
    expected = pricing.amounts(col("lines_total"))
    purchases = deduplicate_deliveries_selective(
        feed,
        ["event_id", "delivery_id", "order_id", "items", *expected],
        is_event_type(PURCHASE),
    )
    lines_total = aggregate(
        "items",
        lit(0).cast(TOTAL),
        lambda acc, item: (acc + line_value(item["price"], item["quantity"])).cast(
            TOTAL
        ),
    )
    verdict = when(col("lines_total").isNull(), "unpriceable")
    for name, amount in expected.items():
        verdict = verdict.when(~col(name).eqNullSafe(amount), name)
    audited = checkpoint_reliably(
        purchases.withColumn(
            "lines_total", when(array_size("items") > 0, lines_total)
        ).select(
            "delivery_id",
            "event_id",
            "order_id",
            "total_amount",
            expected["subtotal"].alias("expected_subtotal"),
            expected["tax"].alias("expected_tax"),
            expected["shipping"].alias("expected_shipping"),
            expected["total_amount"].alias("expected_total"),
            verdict.otherwise("ok").alias("verdict"),
        )
    )
    duplicate_order_ids = (
        filter_not_null(audited, "order_id")
        .groupBy("order_id")
        .agg(F.min("delivery_id").alias("first_use"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    is_duplicate = (col("delivery_id") > col("first_use")).eqNullSafe(True)
    return salted_lookup_join(audited, duplicate_order_ids, ["order_id"]).select(
        *audited.drop("delivery_id").columns, is_duplicate.alias("repeated_order")
    )
