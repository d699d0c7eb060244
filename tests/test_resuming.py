"""Tests that a plan resumed from the same location after new files arrive matches a fresh run."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans import sql
from shoptrail.plans.catalog import PLANS
from shoptrail.runtime import session_settings
from shoptrail.sources.datasets import TABLES, get_table_path
from shoptrail.sources.feeds import BATCH_BYTES_SETTING, BROKER_ORDER, FEED_ORDER
from shoptrail.streaming.jobs import StreamJob
from tests.building import read_rows, write_parquet_file
from tests.comparison import assert_tables_equal, run_sql

pytestmark = pytest.mark.usefixtures("few_partitions")

SORT_KEYS_BY_TABLE = {"shop_events": FEED_ORDER, "topic_messages": BROKER_ORDER}


def mark_exhaustive(*names: str) -> list:
    return [pytest.param(name, marks=pytest.mark.exhaustive) for name in names]


class IncrementalDataDir:
    """Loads the feed and message log in three chunks and runs plans in a persistent job location."""

    def __init__(self, spark, source_dir: str, folder: Path) -> None:
        self._spark = spark
        self._source = source_dir
        self._folder = folder
        history_rows = read_rows(source_dir, "raw_events")
        write_parquet_file(
            get_table_path(folder, "raw_events"), TABLES["raw_events"], history_rows
        )

    def land(self, chunk_index: int, file_name: str = "") -> None:
        for table_name, sort_keys in SORT_KEYS_BY_TABLE.items():
            rows = sorted(
                read_rows(self._source, table_name),
                key=lambda row: [row[key] for key in sort_keys],
            )
            chunk = rows[
                len(rows) * chunk_index // 3 : len(rows) * (chunk_index + 1) // 3
            ]
            file = Path(
                get_table_path(self._folder, table_name),
                file_name or f"{chunk_index}.parquet",
            )
            write_parquet_file(file, TABLES[table_name], chunk)

    def run(self, plan: str):
        return PLANS[plan](
            self._spark, str(self._folder), location=str(self._folder / "job")
        )

    def assert_complete(self, plan: str) -> None:
        actual_df = self.run(plan).drop("ingestion_timestamp")
        assert_tables_equal(
            actual_df, run_sql(sql.load(plan), self._source).select(actual_df.columns)
        )


@pytest.fixture
def growing(spark, awkward_dir, tmp_path) -> IncrementalDataDir:
    return IncrementalDataDir(spark, awkward_dir, tmp_path)


@pytest.mark.parametrize(
    "plan",
    [
        *("stream_active_users", "stream_metric_history", "stream_open_carts"),
        *(
            "stream_dedup_events",
            "stream_session_summaries",
            "stream_abandoned_cart_alerts",
        ),
        *mark_exhaustive(
            "stream_revenue_per_minute",
            "stream_cart_abandonment_rate",
            "stream_event_rate",
        ),
        *mark_exhaustive(
            "stream_sliding_activity",
            "stream_volume_anomalies",
            "stream_event_time_windows",
        ),
        *mark_exhaustive(
            "stream_trending_products",
            "live_window_snapshot",
            "publish_window_throughput",
        ),
    ],
)
def test_resume_handles_out_of_order_files(growing, plan):
    growing.land(1)
    growing.land(2)
    growing.run(plan)
    growing.land(0)
    growing.assert_complete(plan)


@pytest.mark.parametrize(
    "plan",
    [
        *mark_exhaustive(
            "stream_dedup_events",
            "stream_session_summaries",
            "stream_abandoned_cart_alerts",
        ),
        *mark_exhaustive(
            "stream_open_carts", "live_window_snapshot", "topics_to_marts"
        ),
    ],
)
def test_resume_matches_fresh_run_after_new_files_crash_and_config_change(
    spark, growing, monkeypatch, plan
):
    def write_and_crash(job, batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise OSError("made-up crash")

    growing.land(0)
    growing.run(plan)
    growing.land(1)
    config_overrides = {
        BATCH_BYTES_SETTING: "12000",
        "spark.sql.shuffle.partitions": "3",
    }
    with (
        session_settings(spark, config_overrides),
        monkeypatch.context() as patch,
        pytest.raises(StreamingQueryException, match="made-up crash"),
    ):
        patch.setattr(StreamJob, "_write_adaptively", write_and_crash)
        growing.run(plan)
    growing.land(2)
    growing.assert_complete(plan)


def test_resume_raises_if_replayed_file_was_modified(growing):
    growing.land(0)
    growing.run("stream_revenue_per_minute")
    growing.land(1, "0.parquet")
    with pytest.raises(ValueError, match="has changed"):
        growing.run("stream_revenue_per_minute")
