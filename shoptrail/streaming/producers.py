"""Producer jobs that publish to the four topics from a live feed of typed events or from files."""

import logging
import uuid
from functools import partial
from time import monotonic, sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, count_if, lit, octet_length, when

from shoptrail.functions.arithmetic import sum_or_zero
from shoptrail.operators.wire import (
    ROUTING_COLUMNS,
    decode_events,
    encode_event_json,
    route_events,
)
from shoptrail.runtime import new_scratch_path, run_concurrently
from shoptrail.schemas import LINE, LONG, TEXT, concat_schemas, record
from shoptrail.sources.event_files import batch_files_by_size, read_lines, stream_files
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog, create_small_df, write_once
from shoptrail.sources.topics import Sent, TopicTransport
from shoptrail.streaming.jobs import StreamJob

log = logging.getLogger(__name__)

_SEND_STATS_SCHEMA = record(sent=LONG, failed=LONG, bytes_sent=LONG)
_SECONDS_PER_BURST = 5
_UNLIMITED_LINES = 2**62
_FAILED = -1


def build_publish_job(
    events_df: DataFrame, transport: TopicTransport, folder: StoragePath
) -> StreamJob:
    """Build a job that publishes each row as a JSON event and reports message and byte counts."""
    messages_df = route_events(events_df).select(
        "topic",
        "msg_key",
        encode_event_json().cast("binary").alias("msg_value"),
        col("delivery_id").alias("sequence"),
    )
    stats_log = BatchLog(folder / "receipts", _SEND_STATS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            totals = transport.send(batch_df, _make_batch_name(folder, batch_id))
            stats_log.append(_receipt(batch_df, lit(True), totals), batch_id)
        finally:
            batch_df.unpersist()

    return StreamJob(
        folder,
        messages_df,
        "append",
        write_batch,
        lambda: _summarize_send_stats(stats_log),
    )


def build_replay_job(
    path: str,
    transport: TopicTransport,
    folder: StoragePath,
    lines_per_second: int | None = None,
) -> StreamJob:
    """Build a job that replays JSON Lines files verbatim, in order, at up to ``lines_per_second``.

    Lines that are not JSON objects go to the ``failed_lines`` side output. The result counts
    messages sent, lines failed and bytes sent. A message's sequence is its line number across all
    files. Files that arrive together are processed in name order, in size-limited chunks.
    """
    spark = folder.spark
    stats_log = BatchLog(folder / "receipts", _SEND_STATS_SCHEMA)
    failed_lines = BatchLog(
        folder / "failed_lines", concat_schemas(LINE, record(reject_reason=TEXT))
    )
    chunk_counts: list[int] = []
    sent_files: set[str] = set()

    def send_chunk(
        files: list[str], chunk_id: int, lines_per_burst: int, staging_path: StoragePath
    ) -> None:
        previous_stats = _summarize_send_stats(stats_log, before=chunk_id).first()
        lines_processed = previous_stats.sent + previous_stats.failed
        # Partition by burst so that each line is written once and each burst reads only its own lines.
        burst_col = call_function(
            "div", col("line_id") - lines_processed - 1, lit(lines_per_burst)
        )
        lines_df = _route_lines(read_lines(spark, files, after=lines_processed))
        lines_df = lines_df.withColumn(
            "burst", when(col("decoded"), burst_col).otherwise(_FAILED)
        )
        write_once(lines_df, staging_path, "burst")
        lines_df = spark.read.schema(lines_df.schema).parquet(staging_path.path)
        write_failed_lines = partial(
            failed_lines.append, lines_df.filter(col("burst") == _FAILED), chunk_id
        )
        write_stats = partial(
            stats_log.append, _receipt(lines_df, col("decoded")), chunk_id
        )
        run_concurrently(spark, [write_failed_lines, write_stats])
        sent, failed, bytes_sent = stats_log.read_batches(chunk_id).first()

        messages_df = lines_df.withColumnRenamed("line_id", "sequence")
        for burst_id, line_offset in enumerate(
            range(0, sent + failed, lines_per_burst)
        ):
            start_time = monotonic()
            line_count = min(lines_per_burst, sent + failed - line_offset)
            batch_name = _make_batch_name(folder, lines_processed + line_offset + 1)
            transport.send(messages_df.filter(col("burst") == burst_id), batch_name)
            if lines_per_second:
                sleep(
                    max(0.0, start_time + line_count / lines_per_second - monotonic())
                )
        log.info("Sent %d messages, %d bytes; %d failed", sent, bytes_sent, failed)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A retry must split the batch exactly as the first attempt did, even if settings have changed.
        for previous_batch_id in range(len(chunk_counts), batch_id):
            chunks = (folder / "plans" / str(previous_batch_id)).read_note()["portions"]
            chunk_counts.append(len(chunks))
            sent_files.update(*chunks)
        plan = {
            "portions": batch_files_by_size(batch_df, sent_files),
            "burst_lines": (lines_per_second or 0) * _SECONDS_PER_BURST
            or _UNLIMITED_LINES,
        }
        plan = (folder / "plans" / str(batch_id)).write_note(plan)
        for chunk_id, files in enumerate(plan["portions"], start=sum(chunk_counts)):
            staging_path = StoragePath(spark, new_scratch_path(spark, "bursts"))
            try:
                send_chunk(files, chunk_id, plan["burst_lines"], staging_path)
            finally:
                staging_path.remove()

    stream_df = stream_files(spark, path)
    side_outputs = {"failed_lines": failed_lines.read}
    return StreamJob(
        folder,
        stream_df,
        "append",
        write_batch,
        lambda: _summarize_send_stats(stats_log),
        side_outputs,
    )


def _route_lines(lines: DataFrame) -> DataFrame:
    """Convert lines to routed messages, keeping undecodable lines as text with a reject reason."""
    is_decoded = col("decoded")
    return route_events(decode_events(lines, "line", ROUTING_COLUMNS)).select(
        "line_id",
        "file_name",
        "decoded",
        "topic",
        "msg_key",
        when(is_decoded, col("line").cast("binary")).alias("msg_value"),
        when(~is_decoded, col("line")).alias("line"),
        when(~is_decoded, "undecodable").alias("reject_reason"),
    )


def _receipt(
    messages: DataFrame, is_sent: Column, totals: Sent | None = None
) -> DataFrame:
    """Return one row with the sent, failed and byte counts.

    If ``totals`` is given, all messages are treated as sent and ``messages`` is not scanned.
    """
    if totals is not None:
        stats = {"sent": totals.messages, "failed": 0, "bytes_sent": totals.value_bytes}
        return create_small_df(messages.sparkSession, _SEND_STATS_SCHEMA, [stats])
    return messages.agg(
        count_if(is_sent).alias("sent"),
        count_if(~is_sent).alias("failed"),
        sum_or_zero(octet_length("msg_value")).alias("bytes_sent"),
    )


def _summarize_send_stats(stats_log: BatchLog, before: int | None = None) -> DataFrame:
    return stats_log.read(before).agg(
        *(sum_or_zero(name).alias(name) for name in _SEND_STATS_SCHEMA.names)
    )


def _make_batch_name(folder: StoragePath, sequence_number: int) -> str:
    """Return a batch name that is stable across retries and unique to this producer.

    A new producer created later at the same path also gets different names.
    """
    producer_id_path = folder / "producer_id"
    if not producer_id_path.names():
        (producer_id_path / uuid.uuid4().hex).make_folder()
    return f"{producer_id_path.names()[0]}-{sequence_number}"
