"""Cumulative stream counts across multiple dimensions, computed in a single-pass aggregation."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct, when

from shoptrail.functions.columns import ColumnOrName, as_column, alias_columns
from shoptrail.operators.selection import filter_not_null
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import KeyedTable
from shoptrail.streaming.jobs import (
    StreamJob,
    is_first_occurrence,
    with_batch_timestamp,
)


def build_counts_job(
    events_df: DataFrame,
    dimensions: Mapping[str, Column],
    collapsed_dimensions: Collection[str],
    folder: StoragePath,
) -> StreamJob:
    """Build a job that counts decoded messages by each dimension separately, ignoring null values.

    The result has one row per dimension and value: the dimension name in ``kind``, the value in a
    column of that name, events, first_at, last_at, the summed amount and the number of priced
    events. List dimensions of unbounded cardinality, such as users or minutes, in
    ``collapsed_dimensions``. Their values stay in the state store, and each yields a single row:
    the aggregates of its most recent value, and its distinct count in ``distinct_values``.
    """
    # The first two fields never decrease, so the max of this struct is its latest version.
    aggregates = struct(
        F.max("broker_ts").alias("last_at"),
        count("*").alias("events"),
        F.min("broker_ts").alias("first_at"),
        F.sum("total_amount").alias("amount"),
        count("total_amount").alias("priced"),
    )
    counts_df = (
        with_batch_timestamp(
            events_df.select("broker_ts", "total_amount", *alias_columns(dimensions))
        )
        .groupingSets([[dim] for dim in dimensions], *dimensions)
        .agg(
            aggregates.alias("figures"),
            is_first_occurrence().cast("bigint").alias("distinct_values"),
        )
        .withColumn(
            "kind", coalesce(*(when(isnotnull(dim), dim) for dim in dimensions))
        )
    )
    updates_df = filter_not_null(counts_df, "kind").drop(*collapsed_dimensions)
    keys = ["kind", *(dim for dim in dimensions if dim not in collapsed_dimensions)]
    table = KeyedTable(folder / "tallies", updates_df.schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = batch_df.unionByName(table.read(before=batch_id))
        merged_df = versions_df.groupBy(*keys).agg(
            F.max("figures").alias("figures"),
            F.sum("distinct_values").alias("distinct_values"),
        )
        table.replace(merged_df, batch_id)

    def read_result() -> DataFrame:
        return table.read().select(*keys, "distinct_values", "figures.*")

    return StreamJob(folder, updates_df, "update", write_batch, read_result)


def filter_by_dimension(counts_df: DataFrame, dimension: str) -> DataFrame:
    """Return the counts for the given dimension."""
    return counts_df.filter(col("kind") == dimension)


def when_dimension(dimension: str, value: ColumnOrName) -> Column:
    """Return ``value`` for rows of the given dimension, and null otherwise."""
    return when(col("kind") == dimension, as_column(value))
