"""Tests for the live consumers, metrics snapshot, dashboard and stream monitor."""

import json
from datetime import UTC, datetime
from decimal import Decimal as D
from pathlib import Path
from unittest.mock import Mock, call

import pytest
from pyspark.sql.functions import now, unix_millis

from shoptrail.functions.clock import MINUTE, SECOND
from shoptrail.operators import dashboard
from shoptrail.plans import files, serving
from shoptrail.runtime import session_settings
from shoptrail.schemas import MESSAGE
from shoptrail.sources import feeds
from shoptrail.sources.redis_mirror import RedisMirror
from shoptrail.streaming.live import LiveTotals, LiveWindows
from shoptrail.streaming.monitor import StoredLogOffsetRanges, flatten_progress_report
from shoptrail.streaming.snapshot import Snapshot
from tests import five_sessions
from tests.building import (
    NOON,
    delivery,
    message,
    wire_text,
    write_parquet_file,
    write_data_dir,
)
from tests.comparison import to_sorted_tuples
from tests.failures import crash_after_writing

pytestmark = pytest.mark.usefixtures("few_partitions")


def land(folder, file_name: str, messages: list[dict]):
    write_parquet_file((folder / "log" / file_name).path, MESSAGE, messages)
    return feeds.read_parquet_stream(folder / "log", MESSAGE)


def parse_snapshot(snapshot: Snapshot) -> dict:
    entries = to_sorted_tuples(
        snapshot.read(), "metric_key", "metric_value", "ttl_seconds"
    )
    return {
        key.removeprefix("realtime:"): (json.loads(value), ttl)
        for key, value, ttl in entries
    }


def test_live_totals_recover_from_crash_and_update_dashboard(folder):
    snapshot = Snapshot(folder / "snapshot")
    messages = five_sessions.make_tables()["topic_messages"]
    LiveTotals(land(folder, "1", messages[:8]), snapshot, folder).run()
    assert parse_snapshot(snapshot)["revenue_last_minute"] == (58.6, 60)

    crash_after_writing(
        LiveTotals(land(folder, "2", messages[8:]), snapshot, folder).job
    )
    totals = LiveTotals(land(folder, "3", [message(99, "{")]), snapshot, folder)
    totals.run()
    metrics = parse_snapshot(snapshot)
    assert metrics["active_users"] == (3, 300)
    assert metrics["revenue_last_minute"] == (0, 60)
    assert metrics["top_products"][0][0] == {"name": "Lamp", "count": 4}
    assert metrics["event_types"][0]["product_view"] == 11
    assert to_sorted_tuples(totals.intake_report()) == [(30, 1)]

    def read_dashboard_after(delay) -> list[tuple]:
        headline_df = dashboard.get_headline_metrics(
            dashboard.get_values_as_of(snapshot.read(), datetime.now(UTC) + delay)
        )
        return to_sorted_tuples(
            headline_df, "active_users", "top_product", "overall_conversion"
        )

    assert read_dashboard_after(SECOND) == [(3, "Lamp", 20)]
    assert read_dashboard_after(2 * MINUTE) == [(3, "Lamp", 0)]
    assert read_dashboard_after(6 * MINUTE) == [(0, None, 0)]


def test_older_window_does_not_overwrite_metrics_or_refresh_ttl(folder):
    def make_purchase_message(offset: int, ts: datetime, amount: int) -> dict:
        event = delivery(
            offset, "purchase", user_id=f"u{offset}", total_amount=D(amount)
        )
        return message(offset, wire_text(event), ts)

    snapshot = Snapshot(folder / "snapshot")
    LiveWindows(
        land(
            folder,
            "1",
            [make_purchase_message(1, NOON, 10), make_purchase_message(2, NOON, 5)],
        ),
        snapshot,
        folder,
    ).run()
    first_writes = to_sorted_tuples(snapshot.read())
    consumer = LiveWindows(
        land(folder, "2", [make_purchase_message(3, NOON - MINUTE, 99)]),
        snapshot,
        folder,
    )
    consumer.run()
    assert parse_snapshot(snapshot) == {
        "active_users": (2, 300),
        "revenue_last_minute": (15, 300),
        "avg_order_value": (7.5, 300),
        "top_products": ([], None),
        "events_per_second": (0.2, 300),
    }
    assert to_sorted_tuples(snapshot.read()) == first_writes
    assert to_sorted_tuples(consumer.type_counts()) == [("purchase", 3)]


def test_published_keys_are_mirrored_to_redis_in_one_transaction(spark, folder):
    client = Mock()
    snapshot = Snapshot(folder, RedisMirror(client))
    writer = snapshot.writer("test")
    writer.publish(spark.sql("SELECT 7 AS active_users"), now(), {"active_users": 300})
    ((written_ms,),) = to_sorted_tuples(
        snapshot.read().select(unix_millis("metric_time"))
    )
    assert client.pipeline.return_value.mock_calls == [
        call.set("realtime:active_users", "7", pxat=written_ms + 300_000),
        call.execute(),
    ]


def test_dashboard_panels_show_latest_refresh(spark, tmp_path):
    metrics = {
        "top_products": [
            {"name": f"n{rank}", "count": 20 - rank} for rank in range(1, 13)
        ],
        "event_types": {"session_start": 1, "product_view": 2, "add_to_cart": 1},
    }
    ttl_fields = {"metric_time": NOON, "ttl_seconds": 5}
    writes = [
        ttl_fields
        | {
            "write_id": i,
            "metric_key": f"realtime:{key}",
            "metric_value": json.dumps(value),
        }
        for i, (key, value) in enumerate(metrics.items())
    ]
    refresh_schedule = {
        "first": NOON - SECOND,
        "last": NOON + 5 * SECOND,
        "interval": 4 * SECOND,
    }
    data_dir = write_data_dir(tmp_path, metric_writes=writes)
    readings_df = serving.dashboard_readings(spark, data_dir, **refresh_schedule)
    assert to_sorted_tuples(readings_df, "top_product") == [("n1",), (None,)]
    assert to_sorted_tuples(spark.table("dashboard_top_products"))[-1] == (
        10,
        "n10",
        10,
    )
    assert to_sorted_tuples(spark.table("dashboard_event_types"))[0] == (
        "add_to_cart",
        "Add To Cart",
        1,
        25,
    )
    assert to_sorted_tuples(spark.table("dashboard_funnel"))[2] == (
        3,
        "Add to Cart",
        1,
        100,
        50,
        50,
    )


def test_monitor_reports_input_rows_state_and_lag(spark, five_sessions_dir):
    progress_df = serving.stream_progress_monitor(spark, five_sessions_dir)
    assert progress_df.filter("lag IS NULL").isEmpty()
    progress_df = progress_df.filter("latest_offset IS NOT NULL")
    columns = (
        "stream",
        "topic",
        "input_rows",
        "late_rows_dropped",
        "consumed_offset",
        "lag",
    )
    assert to_sorted_tuples(progress_df.filter("state_rows > 0"), *columns) == [
        ("sales", "page_views", 30, 0, 30, 0),
        ("users", "page_views", 30, 0, 30, 0),
    ]


def test_unconsumed_partition_lag_equals_message_count(spark, tmp_path):
    messages = [message(offset, "{}") for offset in range(5)]
    messages += [
        message(offset, "{}", NOON + MINUTE, topic="sessions")
        for offset in range(40, 45)
    ]
    data_dir = write_data_dir(tmp_path, topic_messages=messages)
    batch_bytes = (tmp_path / "topic_messages.parquet").stat().st_size // 2 + 1
    with session_settings(spark, {feeds.BATCH_BYTES_SETTING: str(batch_bytes)}):
        progress_df = serving.stream_progress_monitor(spark, data_dir)
    partition_df = progress_df.filter(
        "stream = 'sales' AND topic = 'sessions' AND msg_partition = 0"
    )
    assert to_sorted_tuples(partition_df, "batch_no", "consumed_offset", "lag") == [
        (0, None, 5),
        (1, 44, 0),
    ]


def test_monitor_reads_each_log_file_once(folder):
    offset_ranges = StoredLogOffsetRanges(folder / "log")
    land(folder, "1", [message(3, "{}")])
    assert offset_ranges() == {("page_views", 0): (3, 3)}
    # Corrupt the file so that reading it again would fail.
    Path(folder.path, "log", "1").write_text("x")
    write_parquet_file((folder / "log" / "2").path, MESSAGE, [message(9, "{}")])
    assert offset_ranges() == {("page_views", 0): (3, 9)}


def test_throughput_metric_expires_only_if_ttl_ends_before_next_write(spark, tmp_path):
    messages = [message(n, "{}", NOON + n * SECOND) for n in (0, 9, 300, 610)] + [
        message(1, "{")
    ]
    timeline_df = serving.publish_window_throughput(
        spark, write_data_dir(tmp_path, topic_messages=messages)
    )
    assert to_sorted_tuples(timeline_df, "shown_until", "metric_value", "lapses") == [
        (NOON + 310 * SECOND, 0.2, False),
        (NOON + 610 * SECOND, 0.1, True),
        (NOON + 920 * SECOND, 0.1, True),
    ]


def test_monitor_reads_offsets_from_kafka_source_progress():
    source = {"description": "KafkaV2[Subscribe]", "endOffset": {"sessions": {"1": 40}}}
    report = {
        "name": "jobs/load",
        "batchId": 3,
        "timestamp": "2025-04-13T12:00:00.000Z",
        "durationMs": {"triggerExecution": 5},
        "numInputRows": 10,
        "stateOperators": [],
        "sources": [source | {"latestOffset": {"sessions": {"1": 55}}}],
    }
    (row,) = flatten_progress_report(report, {})
    assert (row["topic"], row["consumed_offset"], row["latest_offset"]) == (
        "sessions",
        40,
        55,
    )


def test_loader_consumes_backlog_while_concurrent_live_totals_skip_it(spark, tmp_path):
    tables = five_sessions.make_tables()
    data_dir = write_data_dir(
        tmp_path,
        raw_events=tables["raw_events"][:3],
        topic_messages=tables["topic_messages"][:14],
        event_lines=tables["event_lines"][9:],
    )
    report = {
        row[:2]: row[2]
        for row in to_sorted_tuples(files.run_all_jobs_live(spark, data_dir))
    }
    assert report["producer", "sent"] == report["live_totals", "total_events"] == 21
    assert (report["loader", "received"], report["loader", "inserted"]) == (35, 27)
    assert (report["history", "total_events"], report["dashboard", "active_users"]) == (
        30,
        3,
    )
    assert spark.streams.active == []
