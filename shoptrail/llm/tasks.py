"""Helpers for running NumPy and Arrow code on bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.ragged import slice_by_weight

BatchIterator = Iterator[pa.RecordBatch]
ArrayIterator = Iterator[pa.Array]
Columns = Sequence[pa.Array | np.ndarray | list]

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 1024 * 1024
# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 512 * 1024
_ROW_BYTES = 64
_STRIPES = 256


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: BatchIterator) -> BatchIterator:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The keys must keep group sizes bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[ArrayIterator], ArrayIterator],
    return_type: str,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. It must yield one array per input array."""
    _limit_arrow_batch_size(spark)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(arrays)

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it at every reference.
    return arrow_udf(run, return_type).asNondeterministic()(column)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> BatchIterator:
    """Split batches into smaller ones by the byte size of ``text``, keeping each row intact."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[chunk]
            for chunk in slice_by_weight(lengths + _ROW_BYTES, _CHUNK_BYTES)
        )


def sum_over_tasks(
    df: DataFrame, accumulate: Callable[[BatchIterator, np.ndarray], None], size: int
) -> np.ndarray:
    """Sum per-task vectors, each updated in place by ``accumulate`` from that task's batches.

    Vectors are reduced by stripe on the executors, so the driver only collects ``size`` values.
    """

    def compute_partial_sums(batches: BatchIterator) -> Iterator[Columns]:
        vector = np.zeros(size)
        accumulate(batches, vector)
        if vector.any():
            yield np.arange(_STRIPES), [
                part.tobytes() for part in np.array_split(vector, _STRIPES)
            ]

    def merge_partial_sums(batches: BatchIterator) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for stripe, part in zip(*batch.to_pydict().values()):
                sums[stripe] = sums.get(stripe, 0) + np.frombuffer(part)
        yield list(sums), [part.tobytes() for part in sums.values()]

    schema = "stripe long, part binary"
    merged_df = map_batches(
        map_batches(df, compute_partial_sums, schema).repartition("stripe"),
        merge_partial_sums,
        schema,
    )
    total = np.zeros(size)
    stripes = np.array_split(total, _STRIPES)
    for stripe, part in merged_df.collect():
        stripes[stripe] += np.frombuffer(part)
    return total


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures it."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
