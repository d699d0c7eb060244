"""Compact the small files that frequent loads create in the history table's date partitions."""

import math
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shoptrail.functions.columns import first_by
from shoptrail.schemas import LONG, TEXT, record
from shoptrail.sources.storage import Journal, StoragePath
from shoptrail.sources.tables import ParquetTable, create_small_df, write_once

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_REPORT_SCHEMA = record(
    event_date=TEXT, files_before=LONG, bytes_before=LONG, files_after=LONG
)


def compact_partitions(
    history: ParquetTable, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Rewrite each partition that has more files than its size requires, leaving rows unchanged.

    Returns ``files_before``, ``bytes_before`` and ``files_after`` per ``event_date``. Spark cannot
    replace a partition's files atomically, so the rows are first staged next to the table. After a
    failure, the next run recovers from the staged copy. Must not run concurrently with a load.
    """
    staging_dir = StoragePath(history.place.spark, f"{history.place.path}_compaction")
    journal = Journal(staging_dir / "journal")
    sizes_before = _get_file_sizes_by_partition(history)

    def read_partitions(file_counts: dict[str, int]) -> DataFrame:
        return history.read().filter(
            col("event_date").cast("string").isin(*file_counts)
        )

    def rewrite_partitions(df: DataFrame, file_counts: dict[str, int]) -> None:
        staging_id = uuid.uuid4().hex
        write_once(df, staging_dir / staging_id)
        journal.append({"copy": staging_id, "files": file_counts})
        history.replace_dates_in_files(
            _read(history, staging_dir / staging_id), file_counts
        )
        journal.append({})
        (staging_dir / staging_id).remove()

    if pending := journal.last():
        combined_df = _read(history, staging_dir / pending["copy"]).union(
            read_partitions(pending["files"])
        )
        earliest_row = first_by(
            struct(*combined_df.columns), "ingestion_timestamp"
        ).alias("row")
        rewrite_partitions(
            combined_df.groupBy("event_id").agg(earliest_row).select("row.*"),
            pending["files"],
        )

    current_sizes = _get_file_sizes_by_partition(history) if pending else sizes_before
    target_counts = {
        day: math.ceil(sum(sizes) / target_file_bytes)
        for day, sizes in current_sizes.items()
    }
    if to_compact := {
        day: count
        for day, count in target_counts.items()
        if count < len(current_sizes[day])
    }:
        rewrite_partitions(read_partitions(to_compact), to_compact)

    report_rows = [
        dict(
            zip(
                _REPORT_SCHEMA.names,
                (day, len(sizes_before[day]), sum(sizes_before[day]), len(sizes)),
            )
        )
        for day, sizes in _get_file_sizes_by_partition(history).items()
    ]
    report_df = create_small_df(history.place.spark, _REPORT_SCHEMA, report_rows)
    return report_df.withColumn("event_date", col("event_date").cast("date"))


def _get_file_sizes_by_partition(history: ParquetTable) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for file_path, size in history.place.files().items():
        sizes[file_path.split("/")[-2].partition("=")[2]].append(size)
    return sizes


def _read(history: ParquetTable, staged_copy: StoragePath) -> DataFrame:
    return staged_copy.spark.read.schema(history.schema).parquet(staged_copy.path)
