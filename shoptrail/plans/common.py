"""Shared plan helpers: default dates, output directories, streaming inputs and reports."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.runtime import new_scratch_path, run_concurrently
from shoptrail.schemas import DELIVERY, MESSAGE, project_schema
from shoptrail.sources import feeds
from shoptrail.sources.datasets import TABLES, get_table_path
from shoptrail.sources.storage import StoragePath

log = logging.getLogger("shoptrail")

# Default reporting date and its day and week boundaries.
TODAY = date(2025, 4, 13)
START_OF_TODAY = datetime(2025, 4, 13)
END_OF_TODAY = datetime(2025, 4, 14)
START_OF_WEEK = datetime(2025, 4, 7)

_MAX_LOGGED_ROWS = 100


def resolve_output_folder(
    spark: SparkSession, location: str | None, purpose: str
) -> StoragePath:
    """Return ``location`` if given, otherwise a new scratch directory shared by all executors."""
    return StoragePath(spark, location or new_scratch_path(spark, purpose))


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a stored table in file order, for jobs that do not depend on row order."""
    return feeds.read_parquet_stream(
        StoragePath(spark, get_table_path(data_dir, table_name)), TABLES[table_name]
    )


def replay_feed(
    data_dir: str,
    output_dir: StoragePath,
    columns: Sequence[str] = DELIVERY.names,
    order_by: Sequence[str] = feeds.FEED_ORDER,
) -> feeds.TableReplay:
    """Create a replay of the selected columns of the stored feed, in arrival order by default."""
    table_path = StoragePath(output_dir.spark, get_table_path(data_dir, "shop_events"))
    return feeds.TableReplay(
        table_path,
        project_schema(DELIVERY, *columns, *order_by),
        order_by,
        output_dir / "input",
    )


def replay_messages(
    data_dir: str, output_dir: StoragePath, batch_bytes: int | None = None
) -> feeds.TableReplay:
    """Create a replay of the stored topic messages in the order the broker received them."""
    table_path = StoragePath(
        output_dir.spark, get_table_path(data_dir, "topic_messages")
    )
    return feeds.TableReplay(
        table_path, MESSAGE, feeds.BROKER_ORDER, output_dir / "input", batch_bytes
    )


def write_reports(output_dir: StoragePath, **reports: DataFrame) -> None:
    """Write each report as JSON under the ``reports`` subdirectory and log its first rows."""

    def write_report(name: str, report: DataFrame) -> None:
        path = (output_dir / "reports" / name).path
        report.write.json(path, mode="overwrite")
        if log.isEnabledFor(logging.INFO):
            for (line,) in output_dir.spark.read.text(path).take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, line)

    run_concurrently(
        output_dir.spark, [partial(write_report, *report) for report in reports.items()]
    )
