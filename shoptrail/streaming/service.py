"""End-to-end streaming service: producer, live totals, history loader, monitor and dashboard."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.functions.clock import SECOND
from shoptrail.operators import dashboard
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import ParquetTable
from shoptrail.sources.topics import FolderTransport, TopicTransport
from shoptrail.streaming.jobs import await_all
from shoptrail.streaming.live import LiveTotals
from shoptrail.streaming.loading import load_job
from shoptrail.streaming.monitor import ProgressMonitor
from shoptrail.streaming.producers import build_replay_job
from shoptrail.streaming.snapshot import Snapshot

log = logging.getLogger(__name__)


def _log_reading(reading: DataFrame) -> None:
    log.info("Dashboard: %s", reading.first().asDict())


class LiveService:
    """Replays event files to topics while two streaming consumers read from them.

    The loader starts at the earliest offset so the history table is complete. The live totals job
    starts at the latest offset so the dashboard shows current traffic rather than a backlog.
    """

    def __init__(
        self,
        files: str,
        transport: TopicTransport,
        history: ParquetTable,
        folder: StoragePath,
        lines_per_second: int | None = None,
    ) -> None:
        get_extents = (
            transport.extents if isinstance(transport, FolderTransport) else dict
        )
        self.monitor = ProgressMonitor(folder / "progress", get_extents)
        self.snapshot = Snapshot(folder / "snapshot")
        self.producer = build_replay_job(
            files, transport, folder / "replay", lines_per_second
        )
        self.loader = load_job(
            self.monitor.watch(transport.subscribe()), history, folder / "load"
        )
        live_stream = self.monitor.watch(
            transport.subscribe(newcomer=folder / "totals")
        )
        self.totals = LiveTotals(live_stream, self.snapshot, folder / "totals")

    def run(
        self,
        poll_interval: timedelta = 2 * SECOND,
        show: Callable[[DataFrame], None] = _log_reading,
    ) -> None:
        """Run until all files are replayed and both consumers have caught up.

        Dashboard metrics are passed to ``show`` on each poll. If any job fails, all jobs stop.
        """
        with self.monitor.running(
            [self.loader, self.totals.job], poll_interval
        ) as consumers:
            # A broker resolves the latest offset in a consumer's first batch, so run that batch
            # before starting the producer.
            consumers[-1].processAllAvailable()
            with self.monitor.running([self.producer]) as (producer,):
                while not await_all([producer], poll_interval):
                    await_all(consumers, patience=timedelta(0))
                    self.monitor.record([producer, *consumers])
                    show(self.reading())
            for consumer in consumers:
                consumer.processAllAvailable()
        self.totals.publish()
        show(self.reading())

    def reading(self) -> DataFrame:
        """Return the dashboard's current headline metrics."""
        return dashboard.get_headline_metrics(
            dashboard.get_values_as_of(self.snapshot.read(), datetime.now(UTC))
        )

    def report(self) -> DataFrame:
        """Return each component's metrics so far as (job, measure, value) rows."""
        metrics_by_job = {
            "producer": self.producer.result(),
            "loader": self.loader.result().drop("topic"),
            "history": self.loader.side_outputs["table_stats"]().drop(
                "first_event", "last_event"
            ),
            "live_totals": self.totals.intake_report(),
            "dashboard": self.reading().select("active_users", "overall_conversion"),
        }

        def unpivot_metrics(job: str, metrics_df: DataFrame) -> DataFrame:
            value_cols = [col(name).cast("double") for name in metrics_df.columns]
            return metrics_df.withColumn("job", lit(job)).unpivot(
                "job", value_cols, "measure", "value"
            )

        long_df = reduce(
            DataFrame.union, (unpivot_metrics(*item) for item in metrics_by_job.items())
        )
        return long_df.groupBy("job", "measure").agg(F.sum("value").alias("value"))
