"""Records streaming query progress in a table, per batch and topic partition."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shoptrail.runtime import session_settings
from shoptrail.schemas import (
    DOUBLE,
    INT,
    LONG,
    MESSAGE,
    TEXT,
    TIMESTAMP,
    TOPIC_PARTITIONS,
    record,
)
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog, create_small_df
from shoptrail.sources.topics import OffsetRanges
from shoptrail.streaming.jobs import TRACK_STATE_ROWS_SETTING, StreamJob, running

Offsets = dict[tuple[str, int], int | None]

_POSITIONS = "positions"
_PROGRESS_SCHEMA = record(
    stream=TEXT,
    batch_no=LONG,
    started_at=TIMESTAMP,
    duration_ms=LONG,
    input_rows=LONG,
    input_rows_per_second=DOUBLE,
    processed_rows_per_second=DOUBLE,
    state_rows=LONG,
    state_bytes=LONG,
    late_rows_dropped=LONG,
    topic=TEXT,
    msg_partition=INT,
    consumed_offset=LONG,
    first_offset=LONG,
    latest_offset=LONG,
)


class StoredLogOffsetRanges:
    """Tracks each partition's offset range in a Parquet message log, reading each file once."""

    def __init__(self, log_path: StoragePath) -> None:
        self._log = log_path
        self._read: set[str] = set()
        self._extents: OffsetRanges = {}

    def __call__(self) -> OffsetRanges:
        if new_files := self._log.files().keys() - self._read:
            messages_df = self._log.spark.read.schema(MESSAGE).parquet(*new_files)
            offset_bounds = F.min("msg_offset"), F.max("msg_offset")
            for *key, min_offset, max_offset in (
                messages_df.groupBy("topic", "msg_partition")
                .agg(*offset_bounds)
                .collect()
            ):
                previous_min, previous_max = self._extents.get(
                    tuple(key), (min_offset, max_offset)
                )
                self._extents[tuple(key)] = min(previous_min, min_offset), max(
                    previous_max, max_offset
                )
            self._read |= new_files
        return self._extents


class ProgressMonitor:
    """Persists Spark's recent progress reports for each query to a table.

    Reports for Kafka sources already include the consumed and latest offsets. For a file-based
    log, provide ``get_offset_ranges`` and pass each consumer's messages through ``watch``.
    """

    def __init__(
        self, folder: StoragePath, get_offset_ranges: Callable[[], OffsetRanges] = dict
    ) -> None:
        self._table = BatchLog(folder, _PROGRESS_SCHEMA)
        self._writes = len(folder.names())
        self._extents = get_offset_ranges
        self._recorded: dict[str, int] = {}

    def watch(self, messages_df: DataFrame) -> DataFrame:
        """Return the stream with observed metrics for each batch's maximum offset per partition."""
        declared_partitions = {
            (topic, n)
            for topic, num_partitions in TOPIC_PARTITIONS.items()
            for n in range(num_partitions)
        }
        max_offsets = []
        for topic, partition in sorted(declared_partitions | set(self._extents())):
            in_partition = (col("topic") == topic) & (col("msg_partition") == partition)
            max_offsets.append(
                F.max(when(in_partition, col("msg_offset"))).alias(
                    f"{topic}/{partition}"
                )
            )
        return messages_df.observe(_POSITIONS, *max_offsets)

    @contextmanager
    def running(
        self, jobs: Iterable[StreamJob], trigger_interval: timedelta | None = None
    ) -> Iterator[list[StreamingQuery]]:
        """Run jobs with state row tracking enabled, and record their final batches on exit."""
        state_row_tracking = session_settings(
            self._table.place.spark, {TRACK_STATE_ROWS_SETTING: "true"}
        )
        with state_row_tracking, running(jobs, trigger_interval) as queries:
            yield queries
        self.record(queries)

    def record(self, queries: Iterable[StreamingQuery]) -> None:
        """Store progress for the batches completed since the last call.

        Spark retains only the latest 100 progress reports per query.
        """
        reports = [report for query in queries for report in self._new_reports(query)]
        if not reports:
            return
        offset_ranges = self._extents()
        rows = [
            row
            for report in reports
            for row in flatten_progress_report(report, offset_ranges)
        ]
        self._table.append(
            create_small_df(self._table.place.spark, _PROGRESS_SCHEMA, rows),
            self._writes,
        )
        self._writes += 1

    def read(self) -> DataFrame:
        """Return one row per stream, batch and topic partition, with consumer ``lag`` in offsets.

        If nothing has been consumed yet, lag is measured from the partition's first offset.
        """
        last_consumed_offset = coalesce("consumed_offset", col("first_offset") - 1)
        partition_keys = ("stream", "topic", "msg_partition")
        cumulative_window = Window.partitionBy(*partition_keys).orderBy("batch_no")
        return (
            self._table.read()
            .dropDuplicates([*partition_keys, "batch_no"])
            .withColumn(
                "consumed_offset", F.max("consumed_offset").over(cumulative_window)
            )
            .withColumn("lag", zeroifnull(col("latest_offset") - last_consumed_offset))
        )

    def _new_reports(self, query: StreamingQuery) -> Iterator[dict]:
        for progress in query.recentProgress:
            report = json.loads(progress.json)
            has_run = "addBatch" in report["durationMs"]
            if has_run and report["batchId"] > self._recorded.get(query.id, -1):
                self._recorded[query.id] = report["batchId"]
                yield report


def flatten_progress_report(
    report: dict, offset_ranges: OffsetRanges
) -> Iterator[dict]:
    """Flatten a Spark progress report to one row per topic partition, or one row if it has none."""
    operators = report["stateOperators"]
    batch_metrics = {
        "stream": (report["name"] or report["id"]).rpartition("/")[2],
        "batch_no": report["batchId"],
        "started_at": report["timestamp"],
        "duration_ms": report["durationMs"]["triggerExecution"],
        "input_rows": report["numInputRows"],
        "input_rows_per_second": report.get("inputRowsPerSecond"),
        "processed_rows_per_second": report.get("processedRowsPerSecond"),
        "state_rows": sum(operator["numRowsTotal"] for operator in operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in operators),
        "late_rows_dropped": sum(
            operator["numRowsDroppedByWatermark"] for operator in operators
        ),
    }
    consumed_offsets = {}
    for name, offset in report.get("observedMetrics", {}).get(_POSITIONS, {}).items():
        topic, _, partition = name.rpartition("/")
        consumed_offsets[topic, int(partition)] = offset
    consumed_offsets |= _parse_kafka_offsets(report, "endOffset")
    latest_offsets = _parse_kafka_offsets(report, "latestOffset")
    if not consumed_offsets:
        yield batch_metrics
    for (topic, partition), offset in consumed_offsets.items():
        first_offset, last_offset = offset_ranges.get((topic, partition), (None, None))
        yield batch_metrics | {
            "topic": topic,
            "msg_partition": partition,
            "consumed_offset": offset,
            "first_offset": first_offset,
            "latest_offset": latest_offsets.get((topic, partition), last_offset),
        }


def _parse_kafka_offsets(report: dict, offset_field: str) -> Offsets:
    return {
        (topic, int(partition)): offset
        for source in report["sources"]
        if source["description"].startswith("Kafka")
        for topic, partitions in (source.get(offset_field) or {}).items()
        for partition, offset in partitions.items()
    }
