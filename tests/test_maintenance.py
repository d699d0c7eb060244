"""Tests for warehouse maintenance: compaction, reloads, mart updates, dumps and restores."""

import json
import shutil
from datetime import datetime
from decimal import Decimal as D
from pathlib import Path

import pytest

from shoptrail.functions.clock import DAY
from shoptrail.plans import marts as mart_plans
from shoptrail.plans import sql
from shoptrail.runtime import session_settings
from shoptrail.schemas import DELIVERY, HISTORY, MESSAGE
from shoptrail.sources.datasets import read_history
from shoptrail.warehouse import backup, marts
from shoptrail.warehouse.catalog import MARTS, TABLES, Warehouse
from shoptrail.warehouse.compaction import compact_partitions
from shoptrail.warehouse.history import import_history
from shoptrail.warehouse.views import VIEWS
from tests.building import NOON, delivery, make_dataframe, stored
from tests.comparison import assert_tables_equal, run_sql, to_sorted_tuples
from tests.costs import costs

pytestmark = pytest.mark.usefixtures("few_partitions")

TODAY = NOON.date()


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def simulate_crash(*_) -> None:
    raise OSError("made-up crash")


def test_compaction_preserves_rows_and_is_idempotent(spark, awkward_dir, folder):
    compacted_df = mart_plans.compact_history(spark, awkward_dir, folder.path)
    assert_tables_equal(
        compacted_df.select(*HISTORY.names), read_history(spark, awkward_dir)
    )
    hour_count_expr = "count(DISTINCT date_trunc('hour', ingestion_timestamp))"
    partitions_df = spark.sql(
        f"SELECT event_date, files_before, {hour_count_expr} FROM {{t}} GROUP BY ALL",
        t=compacted_df,
    )
    assert all(
        file_count >= hour_count
        for _, file_count, hour_count in to_sorted_tuples(partitions_df)
    )
    assert to_sorted_tuples(compacted_df.select("files_after").distinct()) == [(1,)]
    files = list_parquet_files(folder)
    assert len(files) == partitions_df.count()
    compact_partitions(Warehouse(spark, folder.path).history)
    assert list_parquet_files(folder) == files


def test_duplicate_of_processed_event_refreshes_no_partitions(spark, folder):
    view = delivery(1, "product_view", product_id="p1")
    rows = [
        view,
        view | {"delivery_id": 2, "ts": NOON + DAY},
        delivery(3, "product_view"),
    ]
    feed_df = make_dataframe(spark, DELIVERY, rows)
    assert (
        marts.refresh_products(Warehouse(spark, folder.path), feed_df, first_delivery=2)
        == []
    )


def test_restore_is_lossless_idempotent_and_requires_complete_dump(spark, folder):
    # Synthetic user names that text formats tend to corrupt.
    user_names = [
        None,
        "",
        "null",
        "\\N",
        ' "a",\tb\\ ',
        "x\r\ny\0",
        "\N{BYTE ORDER MARK}é🙂 ",
    ]
    timestamps = [datetime(1, 1, 2), datetime(1582, 10, 10, 0, 0, 0, 1), *[NOON] * 5]
    rows = [
        stored(delivery(i, "purchase", ts, user_name=name, total_amount=D("-0.01")))
        for i, (name, ts) in enumerate(zip(user_names, timestamps))
    ]
    source, target = (
        Warehouse(spark, (folder / name).path, name) for name in ("dumped", "restored")
    )
    import_history(source.history, make_dataframe(spark, HISTORY, rows))
    marts.catch_up(source, TODAY)
    source.set_up(TODAY)
    with pytest.raises(ValueError, match="no complete dump"):
        backup.restore_warehouse(folder / "dump", target)
    report = to_sorted_tuples(backup.dump_warehouse(source, folder / "dump", TODAY))
    assert {("raw_events", 7), ("top_products_daily", 0)} <= set(report)
    for _ in range(2):
        assert (
            to_sorted_tuples(backup.restore_warehouse(folder / "dump", target))
            == report
        )
    for name in (*TABLES, *VIEWS):
        assert_tables_equal(
            spark.table(f"restored.{name}"), spark.table(f"dumped.{name}")
        )
    assert spark.catalog.functionExists("restored.calculate_conversion_rate")

    with pytest.raises(ValueError, match="not empty"):
        backup.restore_warehouse(folder / "dump", source)
    next(Path(folder.path).glob("dump/*/raw_events/*.json")).unlink()
    with pytest.raises(ValueError, match="raw_events is incomplete"):
        backup.restore_warehouse(
            folder / "dump", Warehouse(spark, (folder / "other").path, "other")
        )
    assert not (folder / "other").exists()


@pytest.fixture
def odd_warehouse(spark, folder) -> Warehouse:
    """Return a warehouse with six history rows, including duplicates and nulls, and no marts written."""
    rows = [stored(delivery(i, "search", NOON + i * DAY)) for i in (1, 1, 2)]
    rows += [
        stored(delivery(3, None, event_id=None, user_name="")),
        {"event_id": "e004"},
        {},
    ]
    warehouse = Warehouse(spark, (folder / "source").path)
    import_history(warehouse.history, make_dataframe(spark, HISTORY, rows))
    return warehouse


def overwrite_file(path: Path, text: str) -> None:
    path.write_text(text)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_dump_scans_once_and_restore_avoids_shuffle(spark, odd_warehouse, folder):
    target = Warehouse(spark, (folder / "copy").path, "odd_copy")
    with costs(spark) as dump_metrics:
        report = backup.dump_warehouse(odd_warehouse, folder / "dump", TODAY)
    with costs(spark) as restore_metrics:
        backup.restore_warehouse(folder / "dump", target)
    assert dict(to_sorted_tuples(report)) == dict.fromkeys(MARTS, 0) | {"raw_events": 6}
    assert_tables_equal(target.history.read(), odd_warehouse.history.read())
    # A restore makes three passes: validate the dump, load it, and verify the written data.
    assert (dump_metrics["rows_read"], restore_metrics["rows_read"]) == (6, 3 * 6)
    with costs(spark) as write_metrics:
        target.history.replace(odd_warehouse.history.read(), clustered=True)
    assert write_metrics["rows_shuffled"] == 0


def test_restore_validates_parsed_values_before_writing(spark, odd_warehouse, folder):
    def replace_in_dump(old: str, new: str) -> None:
        for path in Path(folder.path).glob("dump/*/raw_events/*.json"):
            overwrite_file(path, path.read_text().replace(old, new))

    def assert_restore_rejected() -> None:
        with pytest.raises(ValueError, match="raw_events is incomplete or damaged"):
            backup.restore_warehouse(folder / "dump", target)
        assert not (folder / "copy").exists()

    target = Warehouse(spark, (folder / "copy").path, "edited_copy")
    backup.dump_warehouse(odd_warehouse, folder / "dump", TODAY)
    # Simulate corruption, first of a column type and then of a value.
    manifest_path = Path(folder.path, "dump", "manifest.json")
    original_text = manifest_path.read_text()
    corrupt_manifest = json.loads(manifest_path.read_text())
    corrupt_manifest["tables"][0]["schema"]["fields"][0]["type"] = "long"
    overwrite_file(manifest_path, json.dumps(corrupt_manifest))
    assert_restore_rejected()
    overwrite_file(manifest_path, original_text)
    replace_in_dump("e002", "e999")
    assert_restore_rejected()
    replace_in_dump('"e999"', ' "e002" ')
    backup.restore_warehouse(folder / "dump", target)
    assert_tables_equal(target.history.read(), odd_warehouse.history.read())


def test_restore_sorts_at_most_one_shuffle_partition_per_task(spark, folder):
    source, target = (
        Warehouse(spark, (folder / name).path, name) for name in ("busy", "busy_copy")
    )
    rows = (stored(delivery(i, "search")) for i in range(400))
    import_history(source.history, make_dataframe(spark, HISTORY, rows))
    backup.dump_warehouse(source, folder / "dump", TODAY)
    single_split_settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, single_split_settings):
        backup.restore_warehouse(folder / "dump", target)
    rows_per_file_df = (
        target.history.read()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(to_sorted_tuples(rows_per_file_df, "count")) <= (400 / 2,)
    assert_tables_equal(target.history.read(), source.history.read())
