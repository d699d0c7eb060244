"""Event-time windows that close based on arrival time.

Device clocks can be off by years. With a standard event-time watermark, one future-dated event
would make all subsequent events late. Here, a row's lateness is decided by its own arrival time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shoptrail.functions.arithmetic import coalesce_zero
from shoptrail.functions.clock import MINUTE, SECOND, period_start, shift_timestamp
from shoptrail.functions.events import purchase_amount
from shoptrail.schemas import TOTAL
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog
from shoptrail.streaming.jobs import StreamJob
from shoptrail.streaming.windows import WindowMetric, WindowTotals


def event_time_job(
    feed: DataFrame,
    folder: StoragePath,
    length: timedelta = MINUTE,
    grace: timedelta = 10 * SECOND,
) -> StreamJob:
    """Build a job that aggregates events, users and revenue per ``ts`` window.

    Rows that arrive more than ``grace`` after their window ends are only counted as late, and are
    written in full to the ``late_events`` side output. Results do not depend on processing order.
    """
    is_late = col("arrived_at") > shift_timestamp(
        period_start("ts", length), length + grace
    )
    sum_columns = {
        "on_time_events": (~is_late).cast("int"),
        "late_events": is_late.cast("int"),
        "revenue": when(~is_late, purchase_amount()),
    }

    def build_report(totals_df: DataFrame) -> DataFrame:
        count_columns = ("on_time_events", "late_events", "active_users")
        revenue = coalesce_zero("revenue").cast(TOTAL).alias("revenue")
        return totals_df.select("window_start", *count_columns, revenue)

    distinct_columns = {"active_users": when(~is_late, col("user_id"))}
    window_totals = WindowTotals(
        feed,
        WindowMetric(length, sum_columns, distinct_columns, report=build_report),
        folder,
        "ts",
    )
    late_events_log = BatchLog(folder / "late_events", feed.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_events_log.append(batch_df.filter(is_late), batch_id)
        window_totals.add(batch_df, batch_id)

    return StreamJob(
        folder,
        feed,
        "append",
        write_batch,
        window_totals.read,
        {"late_events": late_events_log.read},
    )
