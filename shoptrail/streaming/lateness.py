"""Watermark tracking for jobs whose output rows are final once written.

Spark's built-in watermark also finalizes results, but drops late data. This watermark only
determines which results can be written, and stores late rows in a side table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from shoptrail.functions.clock import to_micros
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog

SideOutputs = dict[str, Callable[[], DataFrame]]

# Initial watermark in epoch microseconds, earlier than any real timestamp.
_MIN_WATERMARK_MICROS = -(2**62)


@dataclass(frozen=True)
class WatermarkBounds:
    """The watermark before and after a batch, in epoch microseconds."""

    before: int
    after: int
    has_late_rows: bool

    def was_closed(self, timestamp: Column) -> Column:
        """Return whether the timestamp was already behind the watermark before this batch."""
        return unix_micros(timestamp) < self.before

    def is_closed(self, timestamp: Column) -> Column:
        """Return whether the timestamp is behind the watermark after this batch."""
        return unix_micros(timestamp) < self.after


class WatermarkTracker:
    """Tracks a watermark ``delay`` behind the maximum value of a stream's ``clock`` column."""

    def __init__(
        self,
        stream: DataFrame,
        folder: StoragePath,
        delay: timedelta,
        clock: str = "arrived_at",
    ) -> None:
        self.late = BatchLog(folder / "late_arrivals", stream.schema)
        self._marks = folder / "clock"
        self._delay = to_micros(delay)
        self._clock = col(clock)

    def advance(self, batch_df: DataFrame, batch_id: int) -> WatermarkBounds:
        """Advance the watermark and store any late rows. Must be called for every batch."""
        previous_watermark = (
            (self._marks / str(batch_id - 1)).read_note()["closed"]
            if batch_id
            else _MIN_WATERMARK_MICROS
        )
        time_micros = unix_micros(self._clock)
        max_micros, late_count = batch_df.agg(
            F.max(time_micros), count_if(time_micros < previous_watermark)
        ).first()
        new_watermark = (
            previous_watermark
            if max_micros is None
            else max(previous_watermark, max_micros - self._delay)
        )
        bounds = WatermarkBounds(previous_watermark, new_watermark, late_count > 0)
        if late_count:
            self.late.append(batch_df.filter(bounds.was_closed(self._clock)), batch_id)
        (self._marks / str(batch_id)).write_note({"closed": new_watermark})
        return bounds

    def has_late_rows(self) -> bool:
        """Return whether any batch so far has contained late rows."""
        return self.late.place.exists()

    def side_outputs(self, read_settled: Callable[[], DataFrame]) -> SideOutputs:
        """Return the readers for the ``settled`` and ``late_arrivals`` side outputs."""
        return {"settled": read_settled, "late_arrivals": self.late.read}
