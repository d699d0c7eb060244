"""Parquet output tables with idempotent writes."""

import json
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    from_json,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from shoptrail.functions.clock import utc_date
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import BOOLEAN, DATE, LONG, concat_schemas, record
from shoptrail.sources.storage import StoragePath

_SUCCESS_MARKER = "_SUCCESS"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    null_columns = (
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def create_small_df(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from a few report rows without starting a Python worker."""
    parsed = from_json(lit(json.dumps(rows)), ArrayType(schema))
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(*(col(column.name).cast(column.dataType) for column in schema))


def is_complete(folder: StoragePath) -> bool:
    """Return whether the directory has the success marker written by ``write_once``."""
    return (folder / _SUCCESS_MARKER).exists()


def write_once(
    df: DataFrame, target: StoragePath, *partition_by: str, file_format: str = "parquet"
) -> bool:
    """Write to ``target`` unless it is already complete. Return whether this call wrote it."""
    if is_complete(target):
        return False
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.option("partitionOverwriteMode", "static").mode("overwrite")
    writer.partitionBy(*partition_by).save(target.path, file_format)
    return True


def _write_batch(df: DataFrame, target: StoragePath) -> bool:
    """Write a micro-batch once. A replay is still evaluated so that the stream's state commits."""
    is_first_attempt = write_once(df, target)
    if not is_first_attempt:
        df.write.format("noop").mode("overwrite").save()
    return is_first_attempt


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with optional date partitioning and catalog registration.

    ``dated_by`` names either a date column, used as the partition column, or a timestamp column,
    whose UTC date is used only for the directory layout.
    """

    place: StoragePath
    schema: StructType
    sorted_by: Sequence[str]
    dated_by: str | None = None
    catalog_name: str | None = None

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first write."""
        spark = self.place.spark
        if not self.place.exists():
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .parquet(self.place.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure that they are not already in the table."""
        self._save(df, "append")

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the entire table.

        Set ``clustered`` to skip the shuffle when the input is already clustered by date and sort
        order, for example when it is read from a stored table.
        """
        self._save(df, "overwrite", clustered, partitionOverwriteMode="static")

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        self._save(df, "overwrite", partitionOverwriteMode="dynamic")

    def replace_dates_in_files(
        self, df: DataFrame, files_per_date: Mapping[str, int]
    ) -> None:
        """Like ``replace_dates``, but cap the file count per date. Requires a date column."""
        file_counts = create_map(
            *(lit(part) for item in files_per_date.items() for part in item)
        )
        bucket = pmod(
            xxhash64(*self.sorted_by), file_counts[col(self.dated_by).cast("string")]
        )
        repartitioned_df = conform_to_schema(df, self.schema).repartition(
            sum(files_per_date.values()), self.dated_by, bucket
        )
        writer = repartitioned_df.sortWithinPartitions(
            self.dated_by, *self.sorted_by
        ).write
        writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        writer.parquet(self.place.path, "overwrite", self.dated_by)
        self._refresh_catalog()

    def register(self) -> None:
        """Create the catalog table if it does not exist, and refresh it to pick up stored data."""
        spark = self.place.spark
        layout_clause = "OPTIONS (recursiveFileLookup true)"
        if self._is_partitioned:
            layout_clause = f"PARTITIONED BY ({self.dated_by})"
        columns_ddl = ", ".join(
            f"`{c.name}` {c.dataType.simpleString()}" for c in self.schema
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({columns_ddl}) "
            f"USING parquet {layout_clause} LOCATION {{path}}",
            path=self.place.make_folder().absolute(),
        )
        self._refresh_catalog()

    @property
    def _is_partitioned(self) -> bool:
        return self.dated_by is not None and self.schema[self.dated_by].dataType == DATE

    def _save(
        self, df: DataFrame, mode: str, clustered: bool = False, **options: str
    ) -> None:
        df = conform_to_schema(df, self.schema)
        partition_cols = []
        if self._is_partitioned:
            partition_cols = [self.dated_by]
        elif self.dated_by:
            df = df.withColumn("utc_date", utc_date(self.dated_by))
            partition_cols = ["utc_date"]
        sort_cols = [*partition_cols, *self.sorted_by]
        if not clustered:
            # Range partitioning splits large dates evenly across tasks and gives small ones one file.
            df = df.repartitionByRange(*sort_cols)
        writer = df.sortWithinPartitions(*sort_cols).write
        writer.options(**options).parquet(self.place.path, mode, partition_cols)
        self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        catalog = self.place.spark.catalog
        if self.catalog_name and catalog.tableExists(self.catalog_name):
            if self._is_partitioned:
                self.place.spark.sql(
                    f"REPAIR TABLE {self.catalog_name} SYNC PARTITIONS"
                )
            catalog.refreshTable(self.catalog_name)


class BatchSink(Protocol):
    """An append-only sink for micro-batches."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    def read(self) -> DataFrame:
        """Read the stored rows."""


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one directory per micro-batch. Replayed batches are ignored."""

    place: StoragePath
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        _write_batch(df.select(*self.schema.names), self.place / f"batch_id={batch_id}")

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the stored batches with the given ids."""
        if not batch_ids:
            return create_empty_df(self.place.spark, self.schema)
        paths = ((self.place / f"batch_id={batch_id}").path for batch_id in batch_ids)
        return self.place.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id less than ``before``."""
        spark = self.place.spark
        if not self.place.exists():
            return create_empty_df(spark, self.schema)
        schema = concat_schemas(self.schema, record(batch_id=LONG))
        df = spark.read.schema(schema).parquet(self.place.path)
        return (df if before is None else df.filter(col("batch_id") < before)).drop(
            "batch_id"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, versioned by a number such as the batch id.

    Parquet cannot update in place, so each version stores only the changed rows and readers take
    the latest row per key. Every ``compact_after`` versions a full snapshot is written instead,
    which bounds read amplification. Replayed versions are ignored, and a writer can read the
    table as it was before its own version, so a retry computes the same changes.
    """

    place: StoragePath
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 20
    _written_here: deque[StoragePath] = field(
        default_factory=deque, init=False, repr=False
    )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally ``before`` a version or filtered to the keys in ``among``."""
        spark = self.place.spark
        version_dirs = self._live_steps(before)
        if not version_dirs:
            return create_empty_df(spark, self.schema)
        storage_schema = concat_schemas(
            self.schema, record(_step=LONG, deleted=BOOLEAN)
        )
        df = spark.read.schema(storage_schema).parquet(
            *((self.place / name).path for name in version_dirs)
        )
        if among is not None:
            df = df.join(among.distinct(), among.columns, "left_semi")
        if len(version_dirs) > 1:
            latest_row = max_by(struct(*storage_schema.names), "_step").alias("row")
            df = df.groupBy(*self.keys).agg(latest_row).select("row.*")
        return df.filter(~col("deleted")).select(*self.schema.names)

    def last_step(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        version_dirs = self._live_steps(None)
        return _parse_step_number(version_dirs[0]) if version_dirs else None

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or update rows by key, and delete those whose ``deleted`` column is true."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        if len(self._live_steps(version)) < self.compact_after:
            self._write(df, version, "changes")
            return
        df = checkpoint_reliably(df)
        existing_df = self.read(before=version).alias("old")
        changes_df = df.alias("new")
        join_condition = [
            col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys
        ]
        upserts_df = df.filter(~col("deleted")).select(*self.schema.names)
        self.replace(
            existing_df.join(changes_df, join_condition, "left_anti").unionByName(
                upserts_df
            ),
            version,
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents with a full snapshot."""
        self._write(df.withColumn("deleted", lit(False)), version, "whole")

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add increments, one row per key, to the stored values of all non-key columns."""
        if self._live_steps(version):
            increments_df = checkpoint_reliably(increments_df)
            existing_df = self.read(version, among=increments_df.select(*self.keys))
            sums = (
                F.sum(name).alias(name)
                for name in self.schema.names
                if name not in self.keys
            )
            increments_df = (
                existing_df.unionByName(increments_df).groupBy(*self.keys).agg(*sums)
            )
        self.upsert(increments_df, version)

    def _live_steps(self, before: int | None) -> list[str]:
        """List committed version directories, newest first, back to the latest full snapshot."""
        version_dirs = []
        for name in reversed(self.place.names()):
            is_earlier = before is None or _parse_step_number(name) < before
            if is_earlier and is_complete(self.place / name):
                version_dirs.append(name)
                if name.endswith("whole"):
                    break
        return version_dirs

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        output_df = conform_to_schema(
            df, concat_schemas(self.schema.toNullable(), record(deleted=BOOLEAN))
        )
        target = self.place / f"{version:020d}-{kind}"
        if _write_batch(output_df.withColumn("_step", lit(version).cast(LONG)), target):
            self._written_here.append(target)
        # Two snapshots have superseded the oldest version, so even slow readers no longer need it.
        while len(self._written_here) > 2 * self.compact_after + 1:
            self._written_here.popleft().remove()


@dataclass(frozen=True)
class PeriodIndexedLog:
    """A ``BatchLog`` with an index from each ``period`` value to the batches that contain it.

    A micro-batch reads only the few earlier batches that share its periods, regardless of log
    size, and a row that is weeks late can still be merged with all related rows.
    """

    place: StoragePath
    schema: StructType
    period: str

    @cached_property
    def _log(self) -> BatchLog:
        return BatchLog(self.place / "rows", self.schema)

    @cached_property
    def _index(self) -> KeyedTable:
        schema = concat_schemas([self.schema[self.period]], record(batch=LONG))
        return KeyedTable(self.place / "index", schema, schema.names)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and index one micro-batch, and return its rows read back from storage."""
        self._log.append(df, batch_id)
        stored_df = self._log.read_batches(batch_id)
        index_df = (
            stored_df.select(self.period).distinct().withColumn("batch", lit(batch_id))
        )
        self._index.upsert(index_df, batch_id)
        return stored_df

    def read(self, before: int | None, periods_df: DataFrame) -> DataFrame:
        """Read all rows of the earlier batches that contain any of the given periods."""
        index_df = self._index.read(before, among=periods_df.select(self.period))
        return self._log.read_batches(*index_df.agg(collect_set("batch")).first()[0])


def _parse_step_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
