"""Product reports: views, sales, price history and stock cover."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    unix_date,
    when,
)

from shoptrail.functions.arithmetic import (
    money_sum,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from shoptrail.functions.clock import DAY, utc_week
from shoptrail.functions.events import coalesce_unknown
from shoptrail.operators import sequences
from shoptrail.operators.ranking import build_rank_order, percent_of_total, get_top_n
from shoptrail.operators.selection import (
    filter_time_range,
    fill_defaults,
    filter_not_null,
    filter_by_event_type,
)
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.sessions import EVENT_ORDER
from shoptrail.operators.skew import join_dimension
from shoptrail.schemas import PRODUCT_VIEW, TOTAL


def top_viewed_names(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most viewed product names. Products sharing a name are counted together."""
    views = fill_defaults(filter_by_event_type(events, PRODUCT_VIEW))
    counts = views.groupBy("product_name").agg(count("*").alias("views"))
    return get_top_n(counts, build_rank_order("views", "product_name"), n)


def compute_category_revenue(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute weekly sales per catalogue category, with revenue share and week-over-week change."""
    weekly_sales = (
        join_dimension(
            filter_not_null(order_lines, "ts"),
            products.select("product_id", "category"),
            "product_id",
        )
        .groupBy(
            utc_week("ts").alias("week_start"),
            coalesce_unknown("category").alias("category"),
        )
        .agg(
            count_distinct("order_id").alias("orders"),
            sum_or_zero("quantity").alias("units"),
            money_sum("line_subtotal").alias("revenue"),
        )
    )
    category_window = Window.partitionBy("category").orderBy(unix_date("week_start"))
    previous_week_revenue = coalesce_zero(
        F.max("revenue").over(category_window.rangeBetween(-7, -7))
    )
    return weekly_sales.withColumns(
        {
            "share_pct": percent_of_total("revenue", "week_start"),
            "revenue_change": (col("revenue") - previous_week_revenue).cast(TOTAL),
        }
    )


def build_price_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product from the prices in its view events."""
    views = filter_not_null(
        filter_by_event_type(history, PRODUCT_VIEW), "product_id", "product_price"
    ).select("product_id", *EVENT_ORDER, col("product_price").alias("price"))
    is_price_change = ~col("price").eqNullSafe(col("previous_price"))
    views_with_period = (
        SkewAwareWindow.of(views, ["product_id"], EVENT_ORDER)
        .before(previous_price=sequences.last_aggregator("price"))
        .through(own_period=sequences.count(is_price_change))
    )
    # A period's first view also supplies the previous period's valid_to, avoiding a second sort.
    view_period = col("own_period")
    periods = when(
        is_price_change & (view_period > 1), array(view_period, view_period - 1)
    ).otherwise(array(view_period))
    is_in_period = col("period_no") == view_period
    return (
        views_with_period.rows.withColumn("period_no", explode(periods))
        .groupBy("product_id", "period_no")
        .agg(
            F.max(when(is_in_period, col("price"))).alias("price"),
            F.min("ts").alias("valid_from"),
            F.max(when(~is_in_period, col("ts"))).alias("valid_to"),
            count_if(is_in_period).alias("views"),
        )
    )


def stock_cover(
    order_lines: DataFrame, products: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Compute days of stock cover per product from sales in the last ``days`` through ``as_of``."""
    end = as_of + DAY
    units_sold = (
        filter_time_range(order_lines, end - days * DAY, end)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    cover_days = when(
        col("units") > 0, safe_divide(col("stock").cast("bigint") * days, "units")
    )
    return products.join(units_sold, "product_id", "left").select(
        "product_id",
        "stock",
        coalesce_zero("units").alias("units_sold"),
        cover_days.alias("cover_days"),
        (cover_days < days).eqNullSafe(True).alias("runs_out"),
    )
