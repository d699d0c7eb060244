"""Skew-aware running aggregations over each key's ordered rows.

A window partitioned by session or user sends all rows of a key to one task, and a guest account
or a crawler can make up a third of a table. ``SkewAwareWindow`` splits these hot keys into
contiguous slices, evaluates the window within each slice, and merges in a one-row aggregate of the
preceding slices. The results match those of a regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from shoptrail.functions.columns import ColumnOrName, as_column, last_by, alias_columns
from shoptrail.operators.skew import KeyCounts, find_hot_keys
from shoptrail.runtime import checkpoint_reliably, get_parallelism, get_partition_count

# Slices are hash-partitioned, so several small ones per task balance better than one large one.
_SLICES_PER_TASK = 2
_SAMPLES_PER_SLICE = 100
_SLICE = "_slice"
_UNSPLIT_SLICE_ID = -1


@dataclass(frozen=True)
class Aggregator:
    """An associative aggregation over a column. Ignores nulls and returns null for empty input."""

    value: Column
    over_rows: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    needs_order: bool = False

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the equivalent ``groupBy`` aggregate, which does not rely on input row order."""
        if self.needs_order:
            return last_by(self.value, *order_by, where=self.value.isNotNull())
        return self.over_rows(self.value)


def sum_aggregator(value: ColumnOrName) -> Aggregator:
    """Return an aggregator for the sum."""
    return Aggregator(
        as_column(value), F.sum, lambda left, right: coalesce(left + right, right, left)
    )


def count(condition: Column | bool = True) -> Aggregator:
    """Return an aggregator that counts rows matching ``condition``."""
    return sum_aggregator(when(lit(condition), 1).otherwise(0))


def max_aggregator(value: ColumnOrName) -> Aggregator:
    """Return an aggregator for the maximum value."""
    return Aggregator(as_column(value), F.max, greatest)


def min_aggregator(value: ColumnOrName) -> Aggregator:
    """Return an aggregator for the minimum value."""
    return Aggregator(as_column(value), F.min, least)


def last_aggregator(value: ColumnOrName) -> Aggregator:
    """Return an aggregator for the last non-null value."""
    return Aggregator(
        as_column(value),
        lambda column: last(column, ignorenulls=True),
        lambda left, right: coalesce(right, left),
        needs_order=True,
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order``. Chained calls share one shuffle.

    ``order`` must break ties between any two rows of a key whose relative position matters.
    """

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    few_slices: bool = False
    spread_over: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size_bytes: int = 0,
        key_counts: KeyCounts | None = None,
    ) -> Self:
        """Create a window that splits hot keys into even slices and leaves other keys unsplit.

        ``df`` is read more than once, so call ``checkpoint_reliably`` first if it is expensive to
        compute. Pass ``size_bytes`` to sort larger inputs in more partitions, not larger ones.

        For low-cardinality keys ordered by a single numeric column, pass ``key_counts`` to assign
        slices without shuffling or checkpointing the input.
        """
        num_partitions = get_partition_count(df.sparkSession, size_bytes)
        spread_over = (
            num_partitions
            if num_partitions > get_parallelism(df.sparkSession)
            else None
        )
        is_hot = find_hot_keys(df, keys, num_partitions, key_counts)
        if is_hot is None:
            return cls(df, keys, order_by, spread_over=spread_over)
        num_slices = _SLICES_PER_TASK * num_partitions
        if key_counts is not None:
            (order_column,) = order_by
            boundaries = _sample_range_boundaries(
                df.select(order_column), num_slices, sum(key_counts.values())
            )
            sliced = _assign_slices(df, order_column, boundaries, is_hot)
        else:
            hot_rows = (
                df.filter(is_hot)
                .repartitionByRange(num_slices, *keys, *order_by)
                .withColumn(_SLICE, spark_partition_id())
            )
            unsplit_rows = df.filter(~is_hot).withColumn(_SLICE, lit(_UNSPLIT_SLICE_ID))
            sliced = unsplit_rows.unionByName(checkpoint_reliably(hot_rows))
        return cls(sliced, keys, order_by, few_slices=True, spread_over=spread_over)

    @classmethod
    def in_periods(cls, df: DataFrame, time_column: str, period: Column) -> Self:
        """Create a window over one time series, sliced by a coarser period of bounded row count."""
        return cls(df.withColumn(_SLICE, period), (), (time_column,))

    @property
    def rows(self) -> DataFrame:
        """The input rows with all aggregate columns added so far."""
        return self.sliced_rows.drop(_SLICE)

    def before(self, **aggregators: Aggregator) -> Self:
        """Add one running aggregate column per aggregator, excluding the current row."""
        return self._scan(aggregators, last_row=-1)

    def through(self, **aggregators: Aggregator) -> Self:
        """Add one running aggregate column per aggregator, including the current row."""
        return self._scan(aggregators, last_row=Window.currentRow)

    def _scan(self, aggregators: Mapping[str, Aggregator], last_row: int) -> Self:
        is_sliced = _SLICE in self.sliced_rows.columns
        partition_by = [*self.keys, _SLICE] if is_sliced else self.keys
        window = _build_running_window(partition_by, self.order, last_row)
        df = self.sliced_rows
        if self.spread_over:
            df = df.repartition(self.spread_over, *partition_by)
        windowed = df.withColumns(
            {
                name: agg.over_rows(agg.value).over(window)
                for name, agg in aggregators.items()
            }
        )
        if is_sliced:
            join_condition = [
                col(name).eqNullSafe(col("_into")[name]) for name in partition_by
            ]
            merged_columns = {
                name: agg.merge(col("_carried")[name], col(name))
                for name, agg in aggregators.items()
            }
            windowed = windowed.join(self._carried(aggregators), join_condition, "left")
            windowed = windowed.withColumns(merged_columns).drop("_into", "_carried")
        return replace(self, sliced_rows=windowed, spread_over=None)

    def _carried(self, aggregators: Mapping[str, Aggregator]) -> DataFrame:
        """For each slice, compute the aggregates over all preceding slices of the same key."""
        df = self.sliced_rows
        if self.few_slices:
            df = df.filter(col(_SLICE) != _UNSPLIT_SLICE_ID)
        slice_aggregates = df.groupBy(*self.keys, _SLICE).agg(
            *alias_columns(
                {name: agg.summary(self.order) for name, agg in aggregators.items()}
            )
        )
        preceding_window = _build_running_window(self.keys, [_SLICE], -1)
        values = {
            name: agg.over_rows(col(name)).over(preceding_window)
            for name, agg in aggregators.items()
        }
        prefix_aggregates = slice_aggregates.select(
            struct(*self.keys, _SLICE).alias("_into"),
            struct(*alias_columns(values)).alias("_carried"),
        )
        # Safe to broadcast: the shuffle partition count bounds the number of hot keys and slices.
        return (
            broadcast(checkpoint_reliably(prefix_aggregates))
            if self.few_slices
            else prefix_aggregates
        )


def _sample_range_boundaries(
    df: DataFrame, num_slices: int, row_count: int
) -> list[float]:
    """Return sorted boundaries that split a numeric column about evenly, even if it has gaps.

    Boundaries are estimated from a sample, which affects load balancing but never the results.
    """
    sample = df.sample(min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count), seed=1)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        set(sample.approxQuantile(df.columns[0], probabilities, 0.1 / num_slices))
    ) or [0.0]


def _assign_slices(
    df: DataFrame, order_column: str, boundaries: list[float], is_hot: Column
) -> DataFrame:
    """Bucket hot-key rows into slices by ``order_column``. Nulls come first, as in a sort."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_column,
        outputCol=_SLICE,
    )
    slice_id = coalesce(col(_SLICE).cast("int"), lit(0))
    return bucketizer.transform(df).withColumn(
        _SLICE, when(is_hot, slice_id).otherwise(_UNSPLIT_SLICE_ID)
    )


def _build_running_window(
    partition_by: Sequence[str], order_by: Sequence[str], last_row: int
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, last_row)
