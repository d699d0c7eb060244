"""Tests for checkpoint and scratch locations, broadcast thresholds and table replay."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, unix_micros

from shoptrail import runtime
from shoptrail.functions.clock import SECOND
from shoptrail.plans.common import replay_feed
from shoptrail.plans.streams import stream_dedup_events
from shoptrail.schemas import DELIVERY
from shoptrail.sources.feeds import BATCH_BYTES_SETTING
from shoptrail.streaming.jobs import StreamJob
from tests.building import NOON, delivery, read_rows, write_parquet_file
from tests.comparison import to_sorted_tuples


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get(runtime.SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = runtime.checkpoint_reliably(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert Path(runtime.new_scratch_path(spark, "test")).is_relative_to(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(session)


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    narrow_df = spark.range(3)
    wide_df = spark.range(1).selectExpr("repeat('x', 100) AS name")
    with runtime.session_settings(spark, {runtime.BROADCAST_BYTES_SETTING: "100"}):
        assert runtime.broadcast_if_small(narrow_df) is not narrow_df
        assert runtime.broadcast_if_small(wide_df) is wide_df


def test_session_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "1", BATCH_BYTES_SETTING: "1"}
    with pytest.raises(KeyError), runtime.session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


@pytest.mark.usefixtures("few_partitions")
def test_replay_batches_are_bounded_and_ordered(spark, awkward_dir, folder):
    replay = replay_feed(awkward_dir, folder, columns=[])
    batches = []

    def collect_batch(batch_df, _) -> None:
        batches.append(
            sorted(batch_df.select(unix_micros("arrived_at"), "delivery_id").collect())
        )

    with runtime.session_settings(
        spark, {BATCH_BYTES_SETTING: str(replay.table.size() // 4)}
    ):
        replay.run(
            StreamJob(
                folder, replay.stream(), "append", collect_batch, lambda: None
            ).drain
        )
    rows = [row for batch in batches for row in batch]
    assert rows == sorted(rows)
    assert len(rows) == len(read_rows(awkward_dir, "shop_events"))
    assert max(map(len, batches)) < len(rows) / 3


@pytest.mark.usefixtures("few_partitions")
def test_large_replay_scales_partitions_and_small_replay_reuses_state(spark, tmp_path):
    def write_deliveries(delivery_ids: range) -> int:
        file = tmp_path / "shop_events.parquet" / f"{delivery_ids.start}.parquet"
        rows = (
            delivery(n, "search", NOON + n * SECOND, event_id=f"e{n % num_events}")
            for n in delivery_ids
        )
        write_parquet_file(file, DELIVERY, rows)
        return file.stat().st_size

    def run_dedup_and_summarize() -> list[tuple]:
        events_df = stream_dedup_events(spark, str(tmp_path), str(job_dir))
        return to_sorted_tuples(
            events_df.agg(count("*"), count_distinct("event_id"), F.max("delivery_id"))
        )

    num_events, job_dir = 100_000, tmp_path / "job"
    file_size = write_deliveries(range(num_events + 100))
    with runtime.session_settings(
        spark, {runtime.TASK_BYTES_SETTING: str(2 * file_size)}
    ):
        assert run_dedup_and_summarize() == [(num_events, num_events, num_events - 1)]
    assert len(list(job_dir.glob("input/released/*/*.parquet"))) == 5
    assert len(list(job_dir.glob("checkpoint/state/0/[0-9]*"))) > 2
    write_deliveries(range(num_events + 100, num_events + 200))
    assert run_dedup_and_summarize() == [(num_events, num_events, num_events - 1)]
