"""Tests for ingestion from event files via topics to the history table, including crash recovery."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, length, lit, regexp_extract
from shoptrail.operators.wire import messages_to_feed
from shoptrail.runtime import TASK_BYTES_SETTING, session_settings
from shoptrail.schemas import DELIVERY, HISTORY, LINE, MESSAGE
from shoptrail.sources import event_files, feeds, topics
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.topics import RECEIVED_MESSAGE, FolderTransport, KafkaTransport
from shoptrail.streaming import producers, sessions
from shoptrail.streaming.jobs import StreamJob
from tests import five_sessions
from tests.building import (
    delivery,
    make_dataframe,
    message,
    wire_text,
    write_parquet_file,
)
from tests.comparison import assert_tables_equal, to_records, to_sorted_tuples
from tests.costs import costs
from tests.failures import crash_after_writing

pytestmark = pytest.mark.usefixtures("few_partitions")

EVENT_LINES = [wire_text(row) for row in five_sessions.make_deliveries()]


def write_lines(folder, file_name: str, lines: list[str]) -> str:
    input_dir = Path(folder.path, "files")
    input_dir.mkdir(exist_ok=True)
    (input_dir / file_name).write_text("".join(f"{line}\n" for line in lines))
    return str(input_dir)


def test_lines_are_numbered_in_order_across_files_and_splits(spark, folder):
    lines = [f"line {i}" if i % 7 else "" for i in range(300)]
    write_lines(folder, "b.jsonl", lines[200:])
    path = write_lines(folder, "a.jsonl", lines[:200])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = event_files.read_lines(spark, path)
    assert to_sorted_tuples(lines_df, "line_id", "line") == list(
        enumerate(lines, start=1)
    )


def test_replay_resumes_without_data_loss_or_duplicates(folder):
    broker = FolderTransport(folder / "topics")
    # The last two lines are intentionally malformed.
    path = write_lines(folder, "1.jsonl", [*EVENT_LINES[:20], "", '{"cut": '])
    crash_after_writing(producers.build_replay_job(path, broker, folder / "job"))
    write_lines(folder, "2.jsonl", EVENT_LINES[20:])
    job = producers.build_replay_job(path, broker, folder / "job")
    assert to_sorted_tuples(job.drain()) == [(30, 2, len("".join(EVENT_LINES)))]
    assert to_sorted_tuples(job.side_outputs["failed_lines"](), "line_id") == [
        (21,),
        (22,),
    ]
    assert [
        body.decode()
        for _, body in to_sorted_tuples(broker.read(), "position", "msg_value")
    ] == EVENT_LINES
    assert dict(to_sorted_tuples(broker.read().groupBy("topic").count())) == {
        "page_views": 14,
        "cart_events": 5,
        "purchases": 1,
        "sessions": 10,
    }


def test_producer_id_is_stable_across_equivalent_job_paths(folder):
    broker = FolderTransport(folder / "topics")
    path = write_lines(folder, "a,b.jsonl", EVENT_LINES)
    crash_after_writing(
        producers.build_replay_job(f"{path}/a,b.jsonl", broker, folder / "job")
    )
    producers.build_replay_job(f"{path}/a,b.jsonl", broker, folder / "./job").drain()
    assert broker.read().count() == 30


def test_replay_respects_rate_limit(folder, monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(producers, "sleep", sleep_durations.append)
    broker = FolderTransport(folder / "topics")
    start_time = time.monotonic()
    producers.build_replay_job(
        write_lines(folder, "1.jsonl", EVENT_LINES), broker, folder / "job", 2
    ).drain()
    assert len(sleep_durations) == len(broker.place.names()) == 3
    assert (
        sum(sleep_durations)
        < 15
        <= sum(sleep_durations) + time.monotonic() - start_time
    )
    assert broker.read().count() == 30


def test_each_replay_burst_scans_only_its_own_lines(folder, monkeypatch):
    def fake_send(_, messages, name) -> None:
        input_files = [
            row[0] for row in messages.select(input_file_name()).distinct().collect()
        ]
        rows_scanned.append(folder.spark.read.parquet(*input_files).count())

    rows_scanned = []
    monkeypatch.setattr(producers, "sleep", lambda seconds: None)
    monkeypatch.setattr(FolderTransport, "send", fake_send)
    path = write_lines(folder, "1.jsonl", EVENT_LINES)
    producers.build_replay_job(
        path, FolderTransport(folder / "topics"), folder / "job", 1
    ).drain()
    assert rows_scanned == [5] * 6


def test_replay_uses_bounded_batches_in_name_order_regardless_of_mtime(spark, folder):
    for i in range(3):
        path = write_lines(folder, f"{i} [x].jsonl", EVENT_LINES[10 * i :][:10])
        os.utime(Path(path, f"{i} [x].jsonl"), (1e9, 1e9 - i * 1e7))
    broker = FolderTransport(folder / "topics")
    with session_settings(spark, {feeds.BATCH_BYTES_SETTING: "100"}):
        producers.build_replay_job(path, broker, folder / "job").drain()
    assert len(broker.place.names()) == 3
    assert [
        body.decode()
        for _, body in to_sorted_tuples(broker.read(), "position", "msg_value")
    ] == EVENT_LINES


def test_byte_order_mark_is_preserved_across_file_splits(spark, folder):
    line = "\N{BYTE ORDER MARK}{}"
    archive_df = make_dataframe(
        spark, LINE, [{"line_id": i, "file_name": "a", "line": line} for i in range(8)]
    )
    lines_df = event_files.read_lines(
        spark, event_files.restore_files(archive_df, folder / "files")
    )
    assert to_sorted_tuples(lines_df, "line") == [(line,)] * 8


def test_consumer_receives_messages_exactly_once_across_producer_retry(
    folder, monkeypatch
):
    broker = FolderTransport(folder / "topics")
    path = write_lines(folder, "1", EVENT_LINES[:10])
    batch_counts = []
    producer = producers.build_replay_job(path, broker, folder / "job")
    consumer = StreamJob(
        folder,
        broker.subscribe(),
        "append",
        lambda df, _: batch_counts.append(df.count()),
        list,
    )
    original_move_to = StoragePath.move_to

    def fail_on_batch_commit(source: StoragePath, target: StoragePath) -> None:
        if "batch=" in target.path:
            raise OSError("made-up crash")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(StoragePath, "move_to", fail_on_batch_commit)
        producer.drain()
    for job in (consumer, producer, consumer):
        job.drain()
    assert batch_counts == [10]


def test_second_producer_continues_from_log_end_offsets(folder):
    broker = FolderTransport(folder / "topics")
    cart_event = delivery(2, "add_to_cart", product_id="p1", quantity=1)
    runs = [
        [delivery(1, "search"), cart_event],
        [delivery(3, "purchase"), delivery(4, "search")],
    ]
    for i, events in enumerate(runs):
        path = write_lines(folder, str(i), list(map(wire_text, events)))
        producers.build_replay_job(f"{path}/{i}", broker, folder / f"job{i}").drain()
    assert to_sorted_tuples(broker.read(), "position", "topic", "msg_offset") == [
        (1, "page_views", 0),
        (2, "cart_events", 0),
        (3, "purchases", 0),
        (4, "page_views", 1),
    ]
    assert (
        sessions.open_carts_job(messages_to_feed(broker.subscribe()), folder / "carts")
        .drain()
        .isEmpty()
    )


def test_publish_resumes_without_data_loss_or_duplicates(folder):
    broker = FolderTransport(folder / "topics")
    feed_dir = folder / "feed"
    write_parquet_file((feed_dir / "1").path, DELIVERY, five_sessions.make_deliveries())
    job = producers.build_publish_job(
        feeds.read_parquet_stream(feed_dir, DELIVERY), broker, folder / "job"
    )
    crash_after_writing(job)
    expected_df = broker.read().agg(F.count("*"), lit(0), F.sum(length("msg_value")))
    assert to_sorted_tuples(job.drain()) == to_sorted_tuples(expected_df)
    assert broker.read().count() == 30


@pytest.mark.parametrize("key", ["string(id % 1000)", "'guest'"])
def test_large_batch_gets_sequential_offsets_across_small_tasks(spark, folder, key):
    broker = FolderTransport(folder / "topics")
    count = 60_000
    messages_df = spark.range(count).selectExpr(
        "if(id % 100 = 0, 'purchases', 'page_views') AS topic",
        f"binary({key}) AS msg_key",
        "binary(if(id % 100 = 0, null, repeat('x', 200))) AS msg_value",
        "id AS sequence",
    )
    with session_settings(spark, {TASK_BYTES_SETTING: "500000"}):
        broker.send(messages_df, "large")
    log_df = broker.read()
    assert_tables_equal(log_df.select(messages_df.columns), messages_df)
    row_number = F.row_number().over(
        Window.partitionBy("topic", "msg_partition").orderBy("sequence")
    )
    assert_tables_equal(
        log_df, log_df.withColumn("msg_offset", row_number.cast("long") - 1)
    )
    task_id = regexp_extract(input_file_name(), r"part-(\d+)", 1).alias("task")
    assert max(
        to_sorted_tuples(log_df.select(task_id).groupBy("task").count(), "count")
    ) < (count / 5,)


def assert_offsets_sequential(log_df) -> None:
    """Assert that each partition's offsets are contiguous from 0 and ordered by sequence."""
    window = Window.partitionBy("topic", "msg_partition").orderBy(
        "sequence", "msg_offset"
    )
    assert_tables_equal(
        log_df,
        log_df.withColumn("msg_offset", F.row_number().over(window).cast("long") - 1),
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_publish_shuffles_each_message_once_and_reuses_counts(spark, folder):
    broker = FolderTransport(folder / "topics")
    feed_dir = folder / "feed"
    users = ["guest", None, "", "u1"]
    rows = [delivery(i, "search", user_id=users[i % 4]) for i in range(500)]
    rows += [*rows[:98], delivery(500, "purchase"), {"delivery_id": 501}]
    write_parquet_file((feed_dir / "1").path, DELIVERY, rows)
    job = producers.build_publish_job(
        feeds.read_parquet_stream(feed_dir, DELIVERY), broker, folder / "job"
    )
    with costs(spark) as publish_metrics:
        job.drain()
    assert 600 <= publish_metrics["rows_shuffled"] < 700
    # One scan of the feed, four of the cached messages (count, split, number, write), one of the receipt.
    assert publish_metrics["scans"] <= 6
    write_parquet_file((feed_dir / "2").path, DELIVERY, [])
    report = to_sorted_tuples(job.drain())
    assert report == to_sorted_tuples(
        broker.read().agg(lit(600), lit(0), F.sum(length("msg_value")))
    )
    assert to_sorted_tuples(broker.read(), "sequence") == sorted(
        (row["delivery_id"],) for row in rows
    )
    assert_offsets_sequential(broker.read())


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    "sequence",
    [
        "if(id % 7 = 0, null, id div 3 - 100)",
        "if(id % 2 = 0, id, 4000000000000000000 - id)",
        "bigint(5)",
    ],
    ids=["nulls and repeats", "gaps and more digits than a double has", "all equal"],
)
def test_offsets_are_sequential_for_edge_case_sequence_values(spark, folder, sequence):
    broker = FolderTransport(folder / "topics")
    messages_df = spark.range(2000).selectExpr(
        "if(id % 50 = 0, 'purchases', 'page_views') AS topic",
        "binary(string(id % 9)) AS msg_key",
        "binary(string(id)) AS msg_value",
        f"{sequence} AS sequence",
    )
    broker.send(messages_df, "odd")
    assert_tables_equal(broker.read().select(messages_df.columns), messages_df)
    assert_offsets_sequential(broker.read())


def test_kafka_record_round_trip_preserves_per_key_order_and_sequence(spark):
    keys = [b"a", None, b"b"] * 10
    rows = [
        message(0, f"m{i}", msg_key=key, sequence=99 - i) for i, key in enumerate(keys)
    ]
    messages_df = make_dataframe(spark, RECEIVED_MESSAGE, rows)
    produced_df = topics.to_kafka_records(messages_df)
    key_a_values = [
        row["value"] for row in to_records(produced_df) if row["key"] == b"a"
    ]
    assert key_a_values == [f"m{i}".encode() for i in range(27, -1, -3)]

    consumed_df = produced_df.selectExpr(
        "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    broker_columns = ("broker_ts", "position")
    assert_tables_equal(
        topics.from_kafka_records(consumed_df).drop(*broker_columns),
        messages_df.drop(*broker_columns),
    )


def test_open_topics_selects_kafka_or_folder_transport_by_address(spark, folder):
    assert topics.open_topics(spark, folder.path) == FolderTransport(folder)
    broker = topics.open_topics(spark, "kafka://one:9092,two:9092")
    assert broker == KafkaTransport(spark, "one:9092,two:9092")
    assert broker.consumer_options(1000, None)["maxOffsetsPerTrigger"] == "1000"
    assert "maxOffsetsPerTrigger" in broker.consumer_options(None, None)
    assert broker.consumer_options(None, None)["startingOffsets"] == "earliest"
    assert broker.consumer_options(None, folder)["startingOffsets"] == "latest"
