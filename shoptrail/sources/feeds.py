"""Streaming sources over stored tables: incremental file ingestion and ordered replay."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from shoptrail.runtime import get_parallelism, get_partition_count
from shoptrail.sources.storage import Journal, StoragePath
from shoptrail.sources.tables import is_complete, write_once

Result = TypeVar("Result")

FEED_ORDER = ("arrived_at", "delivery_id")
BROKER_ORDER = ("broker_ts", "topic", "msg_partition", "msg_offset")

BATCH_BYTES_SETTING = "spark.shoptrail.batchBytes"
_BYTES_PER_TASK = 128 * 1024 * 1024
_MIN_RANGE_BYTES = 512 * 1024
# Approximate ratio of in-memory size to Parquet size on disk.
_DECOMPRESSION_FACTOR = 10


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, defaulting to one full split per task."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING, str(get_parallelism(spark) * _BYTES_PER_TASK)
        )
    )


def to_glob_pattern(source: StoragePath) -> str:
    """Return a glob matching only this path, since file streams need a glob to read a single file.

    Existing globs are returned unchanged. Spark treats a glob with no matches as an empty stream,
    so a missing literal path raises ``FileNotFoundError`` here.
    """
    if re.search(r"[*?\[\]{}\\]", source.path):
        return source.path
    if not source.exists():
        raise FileNotFoundError(f"There is nothing at {source.path}")
    parent, slash, name = source.path.rstrip("/").rpartition("/")
    return parent + slash + "{" + name.replace(",", "\\,") + "}"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that overrides ``maxFileAge`` so old files are not skipped."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(folder: StoragePath, schema: StructType) -> DataFrame:
    """Stream incoming Parquet files, oldest first, in size-bounded micro-batches."""
    reader = create_file_stream_reader(folder.spark).option(
        "maxBytesPerTrigger", get_batch_bytes(folder.spark)
    )
    return reader.schema(schema).parquet(to_glob_pattern(folder))


@dataclass(frozen=True)
class TableReplay:
    """Replays an append-only table as a stream of bounded micro-batches ordered by ``order``.

    Each run range-partitions new files into batches under ``staging`` and releases them to the
    stream one at a time. Ordering does not depend on table size or file timestamps, and settings
    may change between runs. Files added later are replayed after all earlier ones.
    """

    table: StoragePath
    schema: StructType
    order: Sequence[str]
    staging: StoragePath
    batch_limit: int | None = None

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame, which receives rows as ``run`` releases batches."""
        released_folder = (self.staging / "released").make_folder()
        reader = create_file_stream_reader(self.table.spark).schema(self.schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            released_folder.path
        )

    def run(self, drain: Callable[[], Result]) -> Result:
        """Call ``drain`` after releasing each batch and return its last result.

        ``drain`` must run every job on the stream until all available data is processed.
        """
        pending_batches = self.stage()
        released_folder = self.staging / "released"
        if not pending_batches or released_folder.names():
            result = drain()
        for name, batch in pending_batches.items():
            batch.move_to(released_folder / name)
            result = drain()
        return result

    def tasks(self) -> int:
        """Return the task count needed to bound each task's share of the largest batch."""
        released_folder = self.staging / "released"
        batches = [
            *self.stage().values(),
            *(released_folder / name for name in released_folder.names()),
        ]
        largest_batch_bytes = max((batch.size() for batch in batches), default=0)
        return get_partition_count(
            self.table.spark, largest_batch_bytes * _DECOMPRESSION_FACTOR
        )

    def stage(self) -> dict[str, StoragePath]:
        """Partition new files into batches and return all batches not yet released.

        ``run`` calls this automatically; call it earlier to overlap staging with other work.
        """
        if not self.table.exists():
            raise FileNotFoundError(f"There is nothing at {self.table.path}")
        journal = Journal(self.staging / "loads")
        file_sizes = self.table.files()
        loads = journal.notes()
        for load in loads:
            for file, size in load["files"].items():
                if file_sizes.pop(file, size) != size:
                    raise ValueError(
                        f"{file} has changed since it was replayed; add new files"
                    )
        if file_sizes:
            max_batch_bytes = self.batch_limit or get_batch_bytes(self.table.spark)
            loads.append(
                {
                    "files": file_sizes,
                    "batches": math.ceil(sum(file_sizes.values()) / max_batch_bytes)
                    or 1,
                }
            )
            journal.append(loads[-1])

        pending_batches = {}
        for load_index, load in enumerate(loads):
            folder = self.staging / "staged" / str(load_index)
            if not is_complete(folder):
                self._cut(load["files"], load["batches"], folder)
            for name in folder.names():
                pending_batches[name.replace("range=", f"{load_index}-")] = (
                    folder / name
                )
        return pending_batches

    def _cut(
        self, file_sizes: dict[str, int], num_batches: int, folder: StoragePath
    ) -> None:
        reader = self.table.spark.read.schema(self.schema)
        if self.table.absolute() not in file_sizes:
            reader = reader.option("basePath", self.table.path)
        batch_bytes = math.ceil(sum(file_sizes.values()) / num_batches)
        max_partitions = math.ceil(batch_bytes / _MIN_RANGE_BYTES) or 1
        partitions_per_batch = min(
            max_partitions,
            get_partition_count(self.table.spark, batch_bytes * _DECOMPRESSION_FACTOR),
        )
        # Break ties by input split so rows with equal sort keys do not skew a range partition.
        df = reader.parquet(*file_sizes).withColumn("split", spark_partition_id())
        partitioned_df = df.repartitionByRange(
            num_batches * partitions_per_batch, *self.order, "split"
        )
        batch_id = format_string(
            "%08d", floor(spark_partition_id() / partitions_per_batch)
        )
        write_once(
            partitioned_df.select(*self.schema.names, batch_id.alias("range")),
            folder,
            "range",
        )
