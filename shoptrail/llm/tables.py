"""Helpers for reading corpus tables and materialising intermediate results."""

import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from shoptrail.runtime import new_scratch_path, session_settings
from shoptrail.sources.datasets import get_table_path
from shoptrail.sources.storage import StoragePath

# A table's shuffle files are never read again once it is written, so they can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` for each id, and all rows with a null id."""
    keyed_df = df.filter(col(id_col).isNotNull()).select(
        id_col, struct(*order_cols).alias("content"), struct("*").alias("row")
    )
    if keyed_df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return df
    deduplicated_df = (
        keyed_df.groupBy(id_col)
        .agg(max_by("row", "content").alias("row"))
        .select("row.*")
    )
    return materialise(
        deduplicated_df.union(df.filter(col(id_col).isNull())), "distinct-ids"
    )


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, where it survives executor loss, and read it back."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


class Workspace:
    """A shared scratch directory for one operator's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = StoragePath(spark, new_scratch_path(spark, label))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``. The result is readable until the workspace is closed."""
        return _write_and_read(df, (self._folder / uuid.uuid4().hex).path)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
