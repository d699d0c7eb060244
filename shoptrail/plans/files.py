"""Jobs that ingest JSON Lines event files.

The files are archived in the data directory's ``event_lines`` table, so plans restore them first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.operators.wire import decode_events
from shoptrail.plans.common import write_reports, resolve_output_folder
from shoptrail.sources import event_files
from shoptrail.sources.datasets import read_archive, read_history, read_messages
from shoptrail.sources.topics import FolderTransport, open_topics
from shoptrail.streaming import loading, producers
from shoptrail.streaming.service import LiveService
from shoptrail.warehouse.catalog import Warehouse
from shoptrail.warehouse.history import import_history
from shoptrail.warehouse.views import build_daily_report


def replay_files_to_topics(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    lines_per_second: int | None = None,
) -> DataFrame:
    """Replay the files into the four topics and return each line's message or failure status."""
    output_dir = resolve_output_folder(spark, location, "replay")
    archive = read_archive(spark, data_dir)
    files = event_files.restore_files(archive, output_dir / "files")
    topics = FolderTransport(output_dir / "topics")
    job = producers.build_replay_job(
        files, topics, output_dir / "replay", lines_per_second
    )
    write_reports(output_dir, lines=job.drain())
    sent = decode_events(topics.read(), "msg_value", ["event_id"]).select(
        col("sequence").alias("line_id"),
        lit("sent").alias("status"),
        "topic",
        col("msg_key").cast("string"),
        "event_id",
        col("msg_value").cast("string"),
    )
    failed = job.side_outputs["failed_lines"]().select(
        "line_id", lit("failed").alias("status")
    )
    line_statuses = sent.unionByName(failed, allowMissingColumns=True)
    return event_files.restore_archive_metadata(line_statuses, archive).select(
        *sent.columns
    )


def backfill_history_from_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the files into a copy of the history table and report line counts per file."""
    output_dir = resolve_output_folder(spark, location, "backfill")
    history = Warehouse(spark, output_dir.path).history
    import_history(history, read_history(spark, data_dir))
    archive = read_archive(spark, data_dir)
    lines = event_files.read_lines(
        spark, event_files.restore_files(archive, output_dir / "files")
    )
    report = loading.backfill(
        event_files.restore_archive_metadata(lines, archive),
        history,
        output_dir / "backfill",
    )
    return report.withColumnRenamed("received", "lines")


def files_to_daily_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the files through the topics into an empty history table and build the daily report."""
    output_dir = resolve_output_folder(spark, location, "files-to-report")
    history = Warehouse(spark, output_dir.path).history
    files = event_files.restore_files(
        read_archive(spark, data_dir), output_dir / "files"
    )
    loading.load_files(
        files, FolderTransport(output_dir / "topics"), history, output_dir
    )
    return build_daily_report(history.read())


def run_all_jobs_live(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    topics: str | None = None,
    lines_per_second: int | None = None,
) -> DataFrame:
    """Run the producer, live totals, loader and dashboard concurrently and report on each job.

    The stored messages form a backlog that the loader consumes and the live totals skip. ``topics``
    is a ``kafka://`` address or a directory, and defaults to a subdirectory of the output location.
    """
    output_dir = resolve_output_folder(spark, location, "all-jobs")
    history = Warehouse(spark, output_dir.path).history
    import_history(history, read_history(spark, data_dir))
    broker = open_topics(spark, topics or (output_dir / "topics").path)
    backlog = read_messages(spark, data_dir).withColumnRenamed("msg_offset", "sequence")
    broker.send(backlog, "backlog")
    files = event_files.restore_files(
        read_archive(spark, data_dir), output_dir / "files"
    )
    service = LiveService(files, broker, history, output_dir, lines_per_second)
    service.run()
    return service.report()
