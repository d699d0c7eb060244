"""Session-level streaming jobs: session summaries, open carts and cart abandonment alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    struct,
)

from shoptrail.functions.clock import (
    MINUTE,
    period_start,
    shift_timestamp,
    whole_seconds_between,
)
from shoptrail.functions.events import line_value, when_event_type, coalesce_unknown
from shoptrail.operators import carts
from shoptrail.operators.selection import filter_not_null, filter_by_event_type
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.runtime import checkpoint_reliably
from shoptrail.schemas import (
    ADD_TO_CART,
    LONG,
    MONEY,
    PURCHASE,
    SESSION_END,
    TEXT,
    record,
)
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import BatchLog, KeyedTable, PeriodIndexedLog
from shoptrail.streaming.jobs import (
    CLOSING_WATERMARK_DELAY,
    StreamJob,
    with_batch_timestamp,
)
from shoptrail.streaming.lateness import WatermarkTracker

_CART_LINE_SCHEMA = record(session_id=TEXT, product_id=TEXT, quantity=LONG, price=MONEY)

# Aggregate function applied to each column when merging session intervals.
_INTERVAL_AGGREGATES = {
    "first_arrival": F.min,
    "last_arrival": F.max,
    "opening": F.min,
    "ending": F.max,
    "event_count": F.sum,
    "first_ts": F.min,
    "last_ts": F.max,
}


def summaries_job(
    feed: DataFrame,
    folder: StoragePath,
    quiet: timedelta = 30 * MINUTE,
    delay: timedelta = CLOSING_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that summarizes each session interval after an inactivity gap of ``quiet``.

    A ``session_end`` does not close the interval, since events are often delivered after it. Late
    rows for an interval that is already written produce a separate summary; the ``settled`` side
    output merges the two.
    """
    schema = _merge_adjacent_intervals(_to_intervals(feed), quiet).schema
    watermark = WatermarkTracker(feed, folder, delay)
    open_intervals = KeyedTable(
        folder / "open", schema, ["session_id", "first_arrival"]
    )
    closed_intervals = BatchLog(folder / "closed", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_closed = watermark.advance(batch_df, batch_id).is_closed(
            shift_timestamp("last_arrival", quiet)
        )
        # Rows in one period are always within the inactivity gap, so pre-aggregate them before the
        # shuffle to limit skew from hot sessions such as crawlers.
        period = period_start("first_arrival", max(quiet, timedelta.resolution))
        partial_intervals_df = _aggregate_intervals(
            _to_intervals(batch_df).withColumn("part", period)
        )
        intervals_df = checkpoint_reliably(
            _merge_adjacent_intervals(
                partial_intervals_df.union(open_intervals.read(before=batch_id)), quiet
            )
        )
        closed_intervals.append(intervals_df.filter(is_closed), batch_id)
        open_intervals.replace(intervals_df.filter(~is_closed), batch_id)

    def read_settled() -> DataFrame:
        intervals_df = closed_intervals.read().union(open_intervals.read())
        return _summarize_intervals(
            _merge_adjacent_intervals(intervals_df, quiet)
            if watermark.has_late_rows()
            else intervals_df
        )

    side_outputs = watermark.side_outputs(read_settled)
    return StreamJob(
        folder,
        feed,
        "append",
        write_batch,
        lambda: _summarize_intervals(closed_intervals.read()),
        side_outputs,
    )


def cart_alerts_job(
    feed: DataFrame,
    folder: StoragePath,
    wait: timedelta = carts.DEFAULT_ABANDONMENT_TIMEOUT,
    delay: timedelta = CLOSING_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that alerts on each cart add with no purchase in its session within ``wait``.

    A stream-stream join would pair every add in a busy session with every purchase in it. Instead,
    pending adds are kept in a state table covering one ``wait`` of traffic, and each batch resolves
    those it can. Adds of any age are checked against the stored purchases. A late purchase cannot
    retract a written alert, but removes it from the ``settled`` side output.
    """
    period_duration = max(wait, MINUTE)
    due_at = shift_timestamp("arrived_at", wait)

    def select_cart_events(df: DataFrame) -> DataFrame:
        return filter_not_null(
            filter_by_event_type(df, ADD_TO_CART, PURCHASE), "session_id"
        ).select(
            *(
                "delivery_id",
                "arrived_at",
                "event_type",
                "session_id",
                "user_id",
                "product_id",
            ),
            line_value("product_price", "quantity").alias("line_value"),
            period_start("arrived_at", period_duration).alias("period"),
        )

    def to_alerts(adds_df: DataFrame) -> DataFrame:
        id_columns = ("delivery_id", "session_id", "user_id", "product_id")
        return adds_df.select(*id_columns, due_at.alias("due_at"), "line_value")

    schema = select_cart_events(feed).schema
    watermark = WatermarkTracker(feed, folder, delay)
    event_log = PeriodIndexedLog(folder / "seen", schema, "period")
    pending_adds = KeyedTable(folder / "waiting", schema, ["delivery_id"])
    alert_log = BatchLog(folder / "alerts", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_due = watermark.advance(batch_df, batch_id).is_closed(due_at)
        incoming_df = event_log.append(
            select_cart_events(batch_df).distinct(), batch_id
        )
        lookup_periods = explode(
            array("period", shift_timestamp("period", period_duration))
        )
        previous_events_df = event_log.read(
            batch_id, incoming_df.withColumn("period", lookup_periods)
        )
        new_events_df = incoming_df.join(previous_events_df, "delivery_id", "left_anti")
        cart_events_df = checkpoint_reliably(
            new_events_df.union(pending_adds.read(before=batch_id)).union(
                filter_by_event_type(previous_events_df, PURCHASE)
            )
        )
        unpurchased_df = checkpoint_reliably(
            carts.find_unpurchased_adds(cart_events_df, "arrived_at", wait)
        )
        alert_log.append(unpurchased_df.filter(is_due), batch_id)
        pending_adds.replace(unpurchased_df.filter(~is_due), batch_id)

    def read_settled() -> DataFrame:
        adds_df = alert_log.read().union(pending_adds.read())
        if watermark.has_late_rows():
            cart_events_df = adds_df.union(
                filter_by_event_type(
                    select_cart_events(watermark.late.read()), PURCHASE
                )
            )
            adds_df = carts.find_unpurchased_adds(cart_events_df, "arrived_at", wait)
        return to_alerts(adds_df)

    side_outputs = watermark.side_outputs(read_settled)
    return StreamJob(
        folder,
        feed,
        "append",
        write_batch,
        lambda: to_alerts(alert_log.read()),
        side_outputs,
    )


def open_carts_job(feed: DataFrame, folder: StoragePath) -> StreamJob:
    """Build a job that maintains current cart contents, applying changes in ``delivery_id`` order.

    Only an event's first delivery is applied, however late a duplicate arrives, so the job keeps
    a small deduplication state for every event ID. Cart changes bypass that state and are appended
    to a change log. If deliveries arrive out of order, the affected carts are rebuilt from the log.
    """
    fields = (
        "delivery_id",
        "session_id",
        "event_type",
        "product_id",
        "quantity",
        "product_price",
    )
    events_df = filter_not_null(feed, "event_id")
    batch_ts = col("batch_stamp")
    # True if this batch contains an earlier delivery of a previously seen event.
    supersedes_previous = (min_by(batch_ts, "delivery_id") == F.max(batch_ts)) & (
        F.min(batch_ts) < F.max(batch_ts)
    )
    duplicates_df = (
        with_batch_timestamp(events_df)
        .groupBy("event_id")
        .agg(F.min("delivery_id"), supersedes_previous, count("*"))
        .toDF("event_id", "first_id", "overrules", "deliveries")
        .filter(col("deliveries") > 1)
        .drop("deliveries")
    )
    changes_df = events_df.filter(carts.is_cart_change()).select("event_id", *fields)
    stream_df = duplicates_df.unionByName(changes_df, allowMissingColumns=True)
    change_log = BatchLog(folder / "changes", stream_df.schema)
    cart_table = KeyedTable(
        folder / "carts", _CART_LINE_SCHEMA, ["session_id", "product_id"]
    )
    high_water_mark_path = folder / "applied"

    def find_sessions_to_rebuild(
        entries_df: DataFrame, new_changes_df: DataFrame, batch_id: int
    ) -> DataFrame | None:
        """Return sessions whose applied changes this batch precedes or invalidates, or None.

        Also stores the ``delivery_id`` high-water mark for this batch.
        """
        last_applied_id = (
            (high_water_mark_path / str(batch_id - 1)).read_note()["until"]
            if batch_id
            else None
        )
        last_applied_id = lit(last_applied_id).cast(LONG)
        (high_water_mark,) = new_changes_df.agg(
            greatest(F.max("delivery_id"), last_applied_id)
        ).first()
        (high_water_mark_path / str(batch_id)).write_note({"until": high_water_mark})
        out_of_order_df = new_changes_df.filter(
            col("delivery_id") <= last_applied_id
        ).select("event_id")
        affected_events_df = out_of_order_df.union(
            entries_df.filter("overrules").select("event_id")
        )
        if not batch_id or affected_events_df.isEmpty():
            return None
        return checkpoint_reliably(
            change_log.read()
            .join(affected_events_df, "event_id")
            .select("session_id")
            .dropna()
            .distinct()
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.append(batch_df, batch_id)
        entries_df = change_log.read_batches(batch_id)
        new_changes_df = checkpoint_reliably(_deduplicate_changes(entries_df))
        sessions_df = find_sessions_to_rebuild(entries_df, new_changes_df, batch_id)
        if sessions_df is not None:
            # A synthetic purchase that sorts first empties these carts before their history is replayed.
            reset_columns = {"event_type": lit(PURCHASE), "delivery_id": lit(-(2**63))}
            replay_df = salted_lookup_join(
                _deduplicate_changes(change_log.read()),
                sessions_df,
                ["session_id"],
                "left_semi",
            )
            replay_df = replay_df.unionByName(
                sessions_df.withColumns(reset_columns), allowMissingColumns=True
            )
            new_changes_df = checkpoint_reliably(
                new_changes_df.unionByName(replay_df).distinct()
            )
        affected_carts_df = cart_table.read(
            before=batch_id, among=new_changes_df.select("session_id")
        )
        cart_lines_df = carts.apply_cart_changes(affected_carts_df, new_changes_df)
        cart_table.upsert(
            cart_lines_df.withColumn("deleted", col("quantity") == 0), batch_id
        )

    def read_open_carts() -> DataFrame:
        return cart_table.read().withColumn(
            "line_value", line_value("price", "quantity")
        )

    return StreamJob(folder, stream_df, "update", write_batch, read_open_carts)


def _deduplicate_changes(entries_df: DataFrame) -> DataFrame:
    """Return distinct logged changes, excluding known redeliveries of an event."""
    first_deliveries_df = filter_not_null(entries_df, "first_id").select(
        col("event_id").alias("repeated_id"), "first_id"
    )
    is_duplicate = expr("event_id = repeated_id AND delivery_id > first_id")
    changes_df = (
        filter_not_null(entries_df, "delivery_id")
        .drop("first_id", "overrules")
        .distinct()
    )
    return changes_df.join(first_deliveries_df, is_duplicate, "left_anti")


def _to_intervals(events_df: DataFrame) -> DataFrame:
    """Convert each event with a session ID to a single-event interval."""
    interval_columns = {
        "first_arrival": col("arrived_at"),
        "last_arrival": col("arrived_at"),
        "opening": struct("delivery_id", "user_id"),
        "ending": when_event_type(SESSION_END, struct("delivery_id", "reason")),
        "event_count": lit(1),
        "first_ts": col("ts"),
        "last_ts": col("ts"),
    }
    return (
        filter_not_null(events_df, "session_id")
        .withColumns(interval_columns)
        .select("session_id", *interval_columns)
    )


def _merge_adjacent_intervals(intervals_df: DataFrame, quiet: timedelta) -> DataFrame:
    """Merge intervals of the same session that are at most ``quiet`` apart."""
    arrival_window = Window.partitionBy("session_id").orderBy("first_arrival")
    previous_end = F.max("last_arrival").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens", col("first_arrival") > shift_timestamp(previous_end, quiet)
    )
    return _aggregate_intervals(
        flagged_df.withColumn("part", count_if("opens").over(arrival_window))
    )


def _aggregate_intervals(intervals_df: DataFrame) -> DataFrame:
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _INTERVAL_AGGREGATES.items()
    )
    return intervals_df.groupBy("session_id", "part").agg(*agg_exprs).drop("part")


def _summarize_intervals(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.select(
        *(
            "session_id",
            "first_arrival",
            "last_arrival",
            "opening.user_id",
            "event_count",
        ),
        whole_seconds_between("first_ts", "last_ts").alias("duration_seconds"),
        coalesce_unknown("ending.reason").alias("exit_reason"),
    )
