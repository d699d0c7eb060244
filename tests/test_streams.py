"""Tests for the output, emission timing and crash recovery of file-source streaming jobs."""

from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal as D
from functools import partial

import pytest

from shoptrail.commands import FEED_JOBS
from shoptrail.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from shoptrail.plans import sql
from shoptrail.runtime import session_settings
from shoptrail.schemas import DELIVERY
from shoptrail.sources import feeds
from shoptrail.sources.datasets import read_users
from shoptrail.sources.storage import StoragePath
from shoptrail.streaming import metrics, trends, windows
from shoptrail.streaming.jobs import (
    TRACK_STATE_ROWS_SETTING,
    StreamJob,
    run_jobs_concurrently,
)
from tests.building import NOON, delivery, read_rows, write_parquet_file
from tests.comparison import assert_tables_equal, run_sql, to_sorted_tuples
from tests.failures import crash_after_writing

pytestmark = pytest.mark.usefixtures("few_partitions")


class StreamingJobHarness:
    """Writes deliveries to a source directory, rebuilding and restarting the job for each run."""

    def __init__(
        self, folder: StoragePath, job_factory: Callable[..., StreamJob]
    ) -> None:
        self.files = folder / "feed"
        self._state = folder / "job"
        self._build = job_factory

    def land(self, *rows: dict) -> StreamJob:
        write_parquet_file(
            (self.files / f"{len(self.files.names())}.parquet").path, DELIVERY, rows
        )
        return self._build(feeds.read_parquet_stream(self.files, DELIVERY), self._state)

    def after(self, *rows: dict, show: tuple[str, ...] = ()) -> list[tuple]:
        return to_sorted_tuples(self.land(*rows).drain(), *show)


def make_delivery_after(
    delivery_id: int, event_type: str, offset: timedelta, **fields
) -> dict:
    return delivery(delivery_id, event_type, NOON + offset, **fields)


@pytest.fixture
def jobs(spark, awkward_dir):
    load_users = partial(read_users, spark, awkward_dir)
    return FEED_JOBS | {
        "metric_rows": lambda feed_df, job_dir: windows.closing_job(
            feed_df, metrics.metric_rows(), job_dir
        ),
        "segments": lambda feed_df, job_dir: trends.build_segment_revenue_job(
            feed_df, load_users, job_dir
        ),
    }


@pytest.mark.parametrize(
    ("job", "plan"),
    [
        ("sliding_activity", "stream_sliding_activity"),
        ("metric_rows", "stream_metric_history"),
        ("trending_products", "stream_trending_products"),
        ("segments", "stream_segment_revenue"),
        ("event_time", "stream_event_time_windows"),
        ("dedup", "stream_dedup_events"),
        ("session_summaries", "stream_session_summaries"),
        ("cart_alerts", "stream_abandoned_cart_alerts"),
        ("open_carts", "stream_open_carts"),
    ],
)
def test_output_matches_reference_sql_after_crash_and_restarts(
    folder, awkward_dir, jobs, job, plan
):
    sort_keys = ["delivery_id"] if job == "open_carts" else feeds.FEED_ORDER
    rows = sorted(
        read_rows(awkward_dir, "shop_events"),
        key=lambda row: [row[key] for key in sort_keys],
    )
    harness = StreamingJobHarness(folder, jobs[job])
    harness.land(*rows[:251]).drain()
    crash_after_writing(harness.land(*rows[251:577]))
    final_job = harness.land(*rows[577:])
    final_job.drain()
    actual_df = final_job.side_outputs.get("settled", final_job.result)()
    expected = run_sql(sql.load(plan), awkward_dir)
    assert_tables_equal(actual_df.select(*expected.column_names), expected)


def test_open_window_updates_and_counts_distinct_users(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["active_users"])
    assert harness.after(delivery(1, "search")) == [(NOON, 1, 1)]
    other_user_rows = delivery(3, "search", user_id="u2"), delivery(
        4, "search", user_id=None
    )
    assert harness.after(delivery(2, "search"), *other_user_rows) == [(NOON, 2, 4)]


def test_volume_alarm_is_emitted_only_after_window_closes(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["volume_alarms"])
    assert (
        harness.after(
            delivery(1, "search"), make_delivery_after(2, "search", 59 * SECOND)
        )
        == []
    )
    assert harness.after(make_delivery_after(3, "search", 2 * MINUTE)) == [
        (NOON, 2, 1, "low")
    ]


def test_late_arrival_is_reported_and_counted_without_new_alarm(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["volume_alarms"])
    harness.after(delivery(1, "search"), make_delivery_after(2, "search", DAY))
    job = harness.land(delivery(3, "search", user_id="u2"))
    assert to_sorted_tuples(job.drain()) == [(NOON, 1, 1, "low")]
    assert to_sorted_tuples(job.side_outputs["late_arrivals"](), "delivery_id") == [
        (3,)
    ]
    assert to_sorted_tuples(job.side_outputs["settled"]()) == [
        (NOON, 2, 2, "low"),
        (NOON + DAY, 1, 1, "low"),
    ]


def test_non_view_events_advance_trending_products_watermark(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["trending_products"])
    rows = delivery(1, "product_view", product_id="p1"), make_delivery_after(
        2, "search", HOUR
    )
    assert (
        harness.after(*rows, show=("rank", "product_id", "view_count"))
        == [(1, "p1", 1)] * 5
    )


def test_gap_of_exactly_thirty_minutes_does_not_close_session(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["session_summaries"])
    columns = ("event_count", "exit_reason")
    assert harness.after(delivery(1, "session_end", reason="browsing_only")) == []
    rows = [
        make_delivery_after(2, "search", 30 * MINUTE),
        make_delivery_after(3, "search", HOUR + MICROSECOND),
    ]
    rows.append(make_delivery_after(4, "search", DAY, session_id=None))
    assert harness.after(*rows, show=columns) == [(1, "unknown"), (2, "browsing_only")]


def test_purchase_at_deadline_suppresses_cart_alert(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["cart_alerts"])
    columns = ("session_id", "due_at")
    cart_adds = delivery(1, "add_to_cart"), delivery(2, "add_to_cart", session_id="s2")
    assert (
        harness.after(*cart_adds, make_delivery_after(3, "search", 30 * MINUTE)) == []
    )
    rows = make_delivery_after(4, "purchase", 30 * MINUTE), make_delivery_after(
        5, "search", HOUR
    )
    assert harness.after(*rows, show=columns) == [("s2", NOON + 30 * MINUTE)]


def test_cart_lines_are_inserted_updated_and_deleted(folder):
    def make_cart_event(
        delivery_id: int, event_type: str, quantity: int, price: str = "2"
    ) -> dict:
        fields = {"product_id": "p1", "quantity": quantity, "product_price": D(price)}
        return delivery(delivery_id, event_type, **fields)

    harness = StreamingJobHarness(folder, FEED_JOBS["open_carts"])
    assert harness.after(make_cart_event(1, "add_to_cart", 2)) == [
        ("s1", "p1", 2, 2, 4)
    ]
    rows = make_cart_event(2, "remove_from_cart", 5), make_cart_event(
        3, "add_to_cart", 1, price="3"
    )
    assert harness.after(*rows) == [("s1", "p1", 1, 3, 3)]
    duplicate = make_cart_event(5, "add_to_cart", 2) | {"event_id": "e001"}
    assert harness.after(delivery(4, "purchase"), duplicate) == []


def test_earlier_delivery_with_different_event_type_retracts_cart_add(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["open_carts"])
    cart_add = delivery(5, "add_to_cart", product_id="p1", quantity=1)
    assert harness.after(cart_add, show=("quantity",)) == [(1,)]
    assert harness.after(cart_add, show=("quantity",)) == [(1,)]
    assert harness.after(delivery(1, "search", event_id=cart_add["event_id"])) == []


def test_far_future_timestamp_does_not_mark_other_events_late(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["event_time"])
    harness.after(delivery(1, "search", ts=NOON + 400 * DAY))
    job = harness.land(
        make_delivery_after(2, "search", 70 * SECOND, ts=NOON),
        make_delivery_after(3, "search", 71 * SECOND, ts=NOON),
    )
    assert to_sorted_tuples(job.drain())[0] == (NOON, 1, 1, 1, 0)
    assert to_sorted_tuples(job.side_outputs["late_events"](), "delivery_id") == [(3,)]


def test_duplicate_extends_dedup_ttl_and_expired_state_is_evicted(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["dedup"])
    offsets = [0 * DAY, 7 * DAY, 14 * DAY, 21 * DAY + MICROSECOND]
    duplicates = [
        make_delivery_after(n, "search", offset, event_id="e")
        for n, offset in enumerate(offsets)
    ]
    assert harness.after(*duplicates, show=("delivery_id",)) == [(0,), (3,)]
    harness.after(make_delivery_after(8, "search", 60 * DAY))
    with session_settings(folder.spark, {TRACK_STATE_ROWS_SETTING: "true"}):
        query = harness.land(make_delivery_after(9, "search", 60 * DAY)).start()
    query.awaitTermination()
    # State holds two time buckets for each of the last two event IDs; the first ID was evicted.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4


def test_event_older_than_state_retention_is_emitted_exactly_once(folder):
    harness = StreamingJobHarness(folder, FEED_JOBS["dedup"])
    columns = ("delivery_id",)
    for delivery_id in (1, 2, 3):
        harness.after(
            make_delivery_after(delivery_id, "search", (delivery_id - 1) * 60 * DAY)
        )
    late_rows = [delivery(4, "search")] * 2 + [delivery(5, "search", event_id="e001")]
    assert harness.after(*late_rows, show=columns) == [(1,), (2,), (3,), (4,)]


def test_job_failure_stops_concurrent_jobs(spark, folder):
    healthy_job = StreamingJobHarness(folder, FEED_JOBS["revenue"]).land(
        delivery(1, "purchase")
    )
    feed_df = feeds.read_parquet_stream(folder / "feed", DELIVERY)
    failing_job = StreamJob(
        folder / "failing", feed_df, "append", lambda *_: 1 / 0, healthy_job.result
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_jobs_concurrently([failing_job, healthy_job], every=SECOND)
    assert spark.streams.active == []
