"""JSON Lines event files: one serialized event per line, ordered by file name and line number."""

import re
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from shoptrail.operators import sequences
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.wire import decode_events, encode_event_json
from shoptrail.runtime import (
    WIDE_ROW_TUNING,
    broadcast_if_small,
    checkpoint_reliably,
    get_parallelism,
    session_settings,
)
from shoptrail.schemas import EVENT
from shoptrail.sources.feeds import (
    to_glob_pattern,
    get_batch_bytes,
    create_file_stream_reader,
)
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import write_once

_BOM = "\N{BYTE ORDER MARK}"
_ROW_IDS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, path: str | list[str], after: int = 0) -> DataFrame:
    """Read all lines, including blank and malformed ones, as line_id, file_name and line.

    Line IDs start at ``after + 1``.
    """
    return _assign_line_ids(_with_file_metadata(spark.read.text(path)), after)


def read_events(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = EVENT.names,
    verbatim: bool = False,
) -> DataFrame:
    """Parse each line that contains a JSON object into a typed event.

    With ``verbatim``, return a row for every line, including the raw text (``value``), the untyped
    fields (``wire``) and whether parsing succeeded (``decoded``).
    """
    lines = decode_events(spark.read.text(path), "value", columns, keep_wire=verbatim)
    return lines if verbatim else lines.filter("decoded").select(*columns)


def stream_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of incoming files without reading their contents."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = create_file_stream_reader(spark).load(
        to_glob_pattern(StoragePath(spark, path)), "binaryFile", schema
    )
    return files.select("path", "length")


def batch_files_by_size(
    files: DataFrame, seen_paths: Container[str]
) -> list[list[str]]:
    """Group a ``stream_files`` micro-batch into batches of at most ``spark.shoptrail.batchBytes``.

    Paths are glob-escaped and sorted by file name, and an oversized file gets its own batch. Spark
    relists the whole folder when a name contains glob characters, so duplicates and the
    ``seen_paths`` from earlier batches are skipped.
    """
    sizes = {
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path): size
        for path, size in files.collect()
    }
    batches = []
    max_batch_bytes = get_batch_bytes(files.sparkSession)
    remaining_bytes = -1
    for path in sorted(sizes, key=lambda path: path.split("/")[::-1]):
        if path in seen_paths:
            continue
        if sizes[path] > remaining_bytes:
            batches.append([])
            remaining_bytes = max_batch_bytes
        batches[-1].append(path)
        remaining_bytes -= sizes[path]
    return batches


def export_events(events: DataFrame, location: str) -> str:
    """Write events to ``<location>/events``, overwriting any previous export.

    Returns the output path. All values round-trip unchanged through ``read_events``.
    """
    folder = StoragePath(events.sparkSession, location) / "events"
    with session_settings(events.sparkSession, WIDE_ROW_TUNING):
        events.select(encode_event_json()).write.mode("overwrite").text(folder.path)
    return folder.path


def restore_files(archive: DataFrame, folder: StoragePath) -> str:
    """Write archived lines to text files in ``line_id`` order and return the output path."""
    partitioned_df = archive.repartitionByRange(
        get_parallelism(folder.spark), "line_id"
    )
    is_first = (monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0).alias(
        "is_first"
    )
    lines = partitioned_df.sortWithinPartitions("line_id").select("line", is_first)
    # Readers strip one leading BOM per file, so prepend another to preserve the first line's own.
    bom_prefix = when(col("is_first") & col("line").startswith(_BOM), _BOM)
    write_once(
        lines.select(concat_ws("", bom_prefix, "line")), folder, file_format="text"
    )
    return folder.path


def restore_archive_metadata(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Restore the archive's line_id and file_name on rows read from ``restore_files`` output."""
    metadata_df = archive.select("line_id", "file_name", lit(1).alias("archive"))
    window = SkewAwareWindow.of(metadata_df, ["archive"], ["line_id"])
    numbered_df = window.through(line_no=sequences.count()).rows.drop("archive")
    restored_df = df.drop("file_name").withColumnRenamed("line_id", "line_no")
    # Force a sort-merge join: both sides grow with the archive, and compressed text can look
    # small enough to broadcast.
    return numbered_df.hint("merge").join(restored_df, "line_no").drop("line_no")


def _assign_line_ids(lines: DataFrame, after: int) -> DataFrame:
    """Number freshly scanned lines from ``after + 1``, ordered by file name and position.

    Large files are split into blocks read by separate tasks. A line's ID is its position in its
    block plus the line count of all preceding blocks, so the text is never sorted or shuffled.
    """
    block_keys = ["file_name", "file_path", "block_start"]
    scanned_df = checkpoint_reliably(
        lines.withColumn("scan_no", monotonically_increasing_id())
    )
    last_line_id = F.sum(count("*")).over(Window.orderBy(*block_keys)) + after
    offsets_df = checkpoint_reliably(
        scanned_df.groupBy(*block_keys).agg(
            (last_line_id - F.max("scan_no")).alias("shift")
        )
    )
    return scanned_df.join(broadcast_if_small(offsets_df), block_keys).select(
        (col("scan_no") + col("shift")).alias("line_id"), "file_name", "line"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("value").alias("line"),
        "_metadata.file_name",
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block_start"),
    )
