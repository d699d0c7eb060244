"""Carts, orders, prices and stock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.clock import DAY, timestamp_lit
from shoptrail.operators import affinity, carts, orders, products
from shoptrail.plans.common import TODAY
from shoptrail.sources.datasets import read_feed, read_history, read_products


def cart_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's cart value from add-to-cart events, alongside the reported value."""
    return carts.cart_values(read_feed(spark, data_dir))


def abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    wait: timedelta = carts.DEFAULT_ABANDONMENT_TIMEOUT,
) -> DataFrame:
    """Find sessions with cart adds but no purchase before the timeout, and the abandoned value."""
    return carts.abandoned_carts(read_feed(spark, data_dir), wait)


def checkout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkout abandonment and lost revenue by shipping method."""
    return carts.checkout_losses(read_feed(spark, data_dir))


def assemble_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nested order with tax and shipping from each session cart that reached checkout."""
    return orders.assemble_orders(read_feed(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode purchases into one row per line item."""
    return orders.order_lines(read_feed(spark, data_dir))


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each purchase's amounts from its line items and report the first mismatch."""
    return orders.audit_prices(read_feed(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same order, with confidence and lift."""
    return affinity.bought_together(order_lines(spark, data_dir))


def category_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly revenue, share of the total and week-over-week change."""
    return products.compute_category_revenue(
        order_lines(spark, data_dir), read_products(spark, data_dir)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price periods from product view events."""
    return products.build_price_history(read_history(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Estimate each product's days of stock cover from the past week's sales rate."""
    in_week = col("ts").between(
        timestamp_lit(as_of - 6 * DAY), timestamp_lit(as_of + DAY)
    )
    lines = orders.order_lines(read_feed(spark, data_dir), in_week)
    return products.stock_cover(lines, read_products(spark, data_dir), as_of, days=7)
