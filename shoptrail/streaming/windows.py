"""Sums and exact distinct counts per time window, for batch and streaming DataFrames.

Spark does not support ``count_distinct`` on streams, and collecting a set per window would put all
of its users into one row. Instead, one small row is kept per window and id, and those are counted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from shoptrail.functions.clock import MICROSECOND, interval_text, shift_timestamp
from shoptrail.functions.columns import alias_columns, stack_rows
from shoptrail.operators.selection import filter_not_null
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog, BatchSink, KeyedTable, PeriodIndexedLog
from shoptrail.streaming.jobs import (
    CLOSING_WATERMARK_DELAY,
    UPDATING_WATERMARK_DELAY,
    StreamJob,
    with_materialized_batch,
    is_first_occurrence,
    with_arrival_watermark,
    with_batch_timestamp,
)
from shoptrail.streaming.lateness import WatermarkTracker

_SUMS_COUNTER = ""
_COUNTER_KEY_COLUMNS = ["window", "counter", "member"]


@dataclass(frozen=True)
class WindowMetric:
    """Definition of a windowed aggregation.

    For rows matching ``where``, ``sums`` are summed and the unique non-null values of ``distinct``
    are counted. ``report`` transforms window_start and those totals into the output rows.
    """

    length: timedelta
    sums: Mapping[str, Column]
    distinct: Mapping[str, Column] = field(default_factory=dict)
    slide: timedelta | None = None
    where: Column | None = None
    report: Callable[[DataFrame], DataFrame] = lambda totals_df: totals_df

    def tally(self, events_df: DataFrame, clock: str) -> DataFrame:
        """Pre-aggregate to one row per window and id, plus one per window and micro-batch for sums."""
        if self.where is not None:
            events_df = events_df.filter(self.where)
        window = F.window(
            clock, *map(interval_text, (self.length, self.slide or self.length))
        )
        members = {_SUMS_COUNTER: col("batch_stamp").cast("string"), **self.distinct}
        unpivoted = stack_rows((lit(name), member) for name, member in members.items())
        entries_df = with_batch_timestamp(events_df.select("*", window)).select(
            "window",
            "batch_stamp",
            *alias_columns(self.sums),
            unpivoted.alias("counter", "member"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in self.sums)
        grouped = filter_not_null(entries_df, "member").groupBy(*_COUNTER_KEY_COLUMNS)
        return grouped.agg(*sum_exprs, is_first_occurrence().alias("is_new"))

    def per_window(self, partials_df: DataFrame) -> DataFrame:
        """Roll up the partial aggregates from ``tally`` into one row of totals per window_start."""
        counter = col("counter")
        totals_df = partials_df.groupBy("window").agg(
            *(count_if(counter == name).alias(name) for name in self.distinct),
            *(
                F.sum(when(counter == _SUMS_COUNTER, col(name))).alias(name)
                for name in self.sums
            ),
        )
        return totals_df.select(
            col("window.start").alias("window_start"), *totals_df.columns[1:]
        )


def compute_window_metric(
    events_df: DataFrame, metric: WindowMetric, clock: str = "arrived_at"
) -> DataFrame:
    """Compute the metric over a batch DataFrame, or over a watermarked stream in append mode."""
    return metric.report(metric.per_window(metric.tally(events_df, clock)))


class WindowTotals:
    """Persisted per-window totals that stay exact however late rows arrive.

    The ids already counted for each window are stored in the job's directory rather than in Spark's
    state store, so old windows add no overhead until a late row arrives for them.
    """

    def __init__(
        self, feed: DataFrame, metric: WindowMetric, folder: StoragePath, clock: str
    ) -> None:
        self._metric, self._clock = metric, clock
        partials_df = metric.tally(feed, clock).drop("is_new")
        self._tallies = PeriodIndexedLog(
            folder / "tallies", partials_df.schema, "window"
        )
        self._totals = KeyedTable(
            folder / "windows", metric.per_window(partials_df).schema, ["window_start"]
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the totals and return the window_start of each affected window."""
        partials_df = self._metric.tally(batch_df, self._clock).drop("is_new")
        increments_df = partials_df
        if self._metric.distinct:
            partials_df = self._tallies.append(partials_df, batch_id)
            seen_ids_df = self._tallies.read(batch_id, partials_df).filter(
                col("counter") != _SUMS_COUNTER
            )
            increments_df = partials_df.join(
                seen_ids_df, _COUNTER_KEY_COLUMNS, "left_anti"
            )
        self._totals.add(self._metric.per_window(increments_df), batch_id)
        return partials_df.select(col("window.start").alias("window_start"))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the metric's output rows, optionally restricted to the windows in ``among``."""
        return self._metric.report(self._totals.read(among=among))


def updating_job(
    feed: DataFrame,
    metric: WindowMetric,
    folder: StoragePath,
    clock: str = "arrived_at",
) -> StreamJob:
    """Build a job that incrementally updates a table of all windows, including open ones."""
    totals = WindowTotals(feed, metric, folder, clock)
    return StreamJob(folder, feed, "append", totals.add, totals.read)


def history_job(
    feed: DataFrame, metric: WindowMetric, folder: StoragePath, keys: Sequence[str] = ()
) -> StreamJob:
    """Build a job that upserts the metric's output rows by window_start and ``keys``."""
    totals = WindowTotals(feed, metric, folder, "arrived_at")
    history = KeyedTable(
        folder / "history", totals.read().schema, ["window_start", *keys]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_materialized_batch(history.upsert)(
            totals.read(among=totals.add(batch_df, batch_id)), batch_id
        )

    return StreamJob(folder, feed, "append", write_batch, history.read)


def closing_job(
    feed: DataFrame,
    metric: WindowMetric,
    folder: StoragePath,
    clock: str = "arrived_at",
    delay: timedelta = CLOSING_WATERMARK_DELAY,
    sink: BatchSink | None = None,
) -> StreamJob:
    """Build a job that writes each window once, when it closes, by default under ``folder``."""
    totals = WindowTotals(feed, metric, folder, clock)
    tracker = WatermarkTracker(feed, folder, delay, clock)
    sink = sink or BatchLog(folder / "output", totals.read().schema)
    inclusive_end = shift_timestamp("window_start", metric.length - MICROSECOND)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(batch_df, batch_id)
        watermark = tracker.advance(batch_df, batch_id)
        is_newly_closed = watermark.is_closed(inclusive_end) & ~watermark.was_closed(
            inclusive_end
        )
        with_materialized_batch(sink.append)(
            totals.read().filter(is_newly_closed), batch_id
        )

    return StreamJob(
        folder,
        feed,
        "append",
        write_batch,
        sink.read,
        tracker.side_outputs(totals.read),
    )


def build_latest_window_job(
    feed: DataFrame,
    metric: WindowMetric,
    folder: StoragePath,
    clock: str = "arrived_at",
    delay: timedelta = UPDATING_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that keeps only the latest window's totals, with ids in watermarked Spark state.

    A row behind the watermark cannot belong to the latest window, so it is safe to drop.
    Each state row is new in exactly one batch, in which it is added to the totals.
    """
    increments_df = metric.tally(
        with_arrival_watermark(feed, delay, clock), clock
    ).filter("is_new")
    schema = metric.per_window(increments_df).schema
    table = KeyedTable(folder / "windows", schema, ["window_start"])
    sum_exprs = [F.sum(name).alias(name) for name in schema.names[1:]]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = metric.per_window(batch_df).union(table.read(before=batch_id))
        totals_df = combined_df.groupBy("window_start").agg(*sum_exprs)
        table.replace(totals_df.orderBy(desc("window_start")).limit(1), batch_id)

    return StreamJob(
        folder,
        increments_df,
        "update",
        write_batch,
        lambda: metric.report(table.read()),
    )
