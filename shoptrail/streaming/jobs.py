"""Lifecycle management and shared helpers for streaming jobs."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.functions.clock import HOUR, SECOND, interval_text
from shoptrail.runtime import (
    WIDE_ROW_TUNING,
    checkpoint_reliably,
    get_parallelism,
    session_settings,
)
from shoptrail.sources.storage import StoragePath

BatchWriter = Callable[[DataFrame, int], None]

# How far a row may lag the latest arrival before it is treated as late. Keep this short when output
# waits for the watermark. When output is updated immediately, a long delay only costs extra state.
CLOSING_WATERMARK_DELAY = 10 * SECOND
UPDATING_WATERMARK_DELAY = 2 * HOUR

# Tracking the state row count adds a read to every write, so only monitored jobs enable it.
TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

_POLL_SECONDS = 0.05
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and output readers.

    The checkpoint and outputs are stored under ``folder``, so rebuilding the same job with the same
    directory resumes it. A stateful stream commits its state as its rows are read, so
    ``write_batch`` must read every row exactly once; ``with_materialized_batch`` ensures this.

    Jobs whose written rows are final have two side outputs: ``settled`` is the result as if the
    stream ended now and no row had been late, and ``late_arrivals`` contains the late rows.

    ``tasks`` raises the number of shuffle and state partitions above the session's, since adaptive
    query execution does not size them. A checkpoint keeps its original partition count.
    """

    folder: StoragePath
    stream: DataFrame
    output_mode: str
    write_batch: BatchWriter
    result: Callable[[], DataFrame]
    side_outputs: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    tasks: int = 0

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        writer = self.stream.writeStream.foreachBatch(self._write_adaptively)
        return _start_query(writer, self.folder, self.output_mode, every, self.tasks)

    def followed_by(self, publish: Callable[[DataFrame], None]) -> Self:
        """Return a copy of the job that passes its result to ``publish`` after every batch."""

        def write_and_publish(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id)
            publish(self.result())

        return replace(self, write_batch=write_and_publish)

    def drain(self, every: timedelta | None = None) -> DataFrame:
        """Process the backlog and return the result. With ``every``, run until stopped."""
        run_jobs_concurrently([self], every)
        return self.result()

    def _write_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, even for the batch queries inside foreachBatch.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.write_batch(batch_df, batch_id)


@contextmanager
def running(
    jobs: Iterable[StreamJob], every: timedelta | None = None
) -> Iterator[list[StreamingQuery]]:
    """Start all jobs, and stop them when the context exits for any reason."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(every))
            stack.callback(queries[-1].stop)
        yield queries


def await_all(
    queries: Sequence[StreamingQuery], patience: timedelta = timedelta.max
) -> bool:
    """Wait for all queries to terminate. Return False if the ``patience`` timeout expires first.

    Query failures are raised immediately. Polling happens in Python because Ctrl-C cannot cleanly
    interrupt a blocking JVM call.
    """
    deadline = time.monotonic() + patience.total_seconds()
    while True:
        terminated = [query for query in queries if not query.isActive]
        for query in terminated:
            query.awaitTermination()
        if len(terminated) == len(queries) or time.monotonic() >= deadline:
            return len(terminated) == len(queries)
        time.sleep(_POLL_SECONDS)


def run_jobs_concurrently(
    jobs: Iterable[StreamJob], every: timedelta | None = None
) -> None:
    """Run jobs concurrently until the backlog is processed or, with ``every``, until interrupted."""
    with running(jobs, every) as queries:
        await_all(queries)


def start_console_stream(
    stream_df: DataFrame,
    folder: StoragePath,
    output_mode: str = "update",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that prints each micro-batch to the console without truncation."""
    writer = stream_df.writeStream.format("console").option("truncate", "false")
    return _start_query(writer, folder, output_mode, every)


def with_arrival_watermark(
    feed: DataFrame, delay: timedelta, timestamp_col: str = "arrived_at"
) -> DataFrame:
    """Add a watermark that lags the latest arrival time by ``delay``.

    Spark would push downstream filters below the watermark, so in a job that reads only purchases
    the watermark would stall between them. ``observe`` blocks this predicate pushdown.
    """
    watermarked_df = feed.withWatermark(timestamp_col, interval_text(delay))
    return watermarked_df.observe("arrivals", count("*").alias("rows"))


def with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    """Add ``batch_stamp``, the micro-batch timestamp, which is stable across retries."""
    return stream_df.withColumn("batch_stamp", unix_micros(current_timestamp()))


def is_first_occurrence() -> Column:
    """Return an aggregate expression that is true if no earlier batch contained the key.

    Use it in update mode on the output of ``with_batch_timestamp``. It acts like ``dropDuplicates``
    with partial aggregation, so hot keys are combined before the shuffle.
    """
    return F.min("batch_stamp") == F.max("batch_stamp")


def with_materialized_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` to materialize each micro-batch first and skip empty ones."""

    def write_materialized(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = checkpoint_reliably(batch_df)
        if not materialized_df.isEmpty():
            write_batch(materialized_df, batch_id)

    return write_materialized


def _start_query(
    writer: DataStreamWriter,
    folder: StoragePath,
    output_mode: str,
    every: timedelta | None,
    num_partitions: int = 0,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": interval_text(every)}
    )
    with session_settings(
        folder.spark, _build_query_settings(folder, output_mode, num_partitions)
    ):
        return writer.trigger(**trigger).start(
            outputMode=output_mode,
            queryName=folder.path,
            checkpointLocation=(folder / "checkpoint").path,
        )


def _build_query_settings(
    folder: StoragePath, output_mode: str, num_partitions: int
) -> dict[str, str]:
    """Build the config that a query captures at startup. Session values override tuning defaults."""
    spark = folder.spark
    defaults = {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        TRACK_STATE_ROWS_SETTING: "false",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        **WIDE_ROW_TUNING,
    }
    if folder.is_mounted():
        # Without Hadoop's native library, the default manager forks several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    overrides = {}
    if num_partitions > get_parallelism(spark):
        overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
        # Each state partition has an off-heap write buffer, so keep it small when there are many.
        defaults["spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"] = "8"
    return {
        **{
            name: spark.conf.get(name, None) or value
            for name, value in defaults.items()
        },
        **overrides,
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
        # Only append mode can emit output in a no-data micro-batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            output_mode == "append"
        ).lower(),
    }
