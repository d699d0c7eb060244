"""Top-N ranking and percent-of-total helpers for aggregated data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

from shoptrail.functions.arithmetic import percent


def build_rank_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``measure`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tiebreakers)]


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. Tasks emit only their local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``. Spark prunes before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    other_columns = [name for name in df.columns if name != group_key]
    return df.select(group_key, rank.alias("rank"), *other_columns).filter(
        col("rank") <= n
    )


def percent_of_total(measure: str, *partition_by: str) -> Column:
    """Return each row's unrounded percentage of its partition total. For small reports only."""
    return percent(measure, F.sum(measure).over(Window.partitionBy(*partition_by)))
