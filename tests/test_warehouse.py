"""Tests that warehouse table setup, rebuilds, refreshes and merges are idempotent."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from shoptrail.operators import shoppers
from shoptrail.plans import marts as mart_plans
from shoptrail.plans import sql
from shoptrail.schemas import (
    BOOLEAN,
    DOUBLE,
    HISTORY,
    LONG,
    TEXT,
    TIMESTAMP,
    USER,
    record,
)
from shoptrail.sources.database import JdbcMetricTable
from shoptrail.sources.datasets import read_history, read_users
from shoptrail.sources.tables import KeyedTable
from shoptrail.warehouse import marts
from shoptrail.warehouse.catalog import MARTS, Warehouse
from shoptrail.warehouse.history import import_history
from shoptrail.warehouse.lifetimes import LifetimeTable
from shoptrail.warehouse.views import register_temp_views
from tests.building import NOON, delivery, make_dataframe, stored
from tests.comparison import assert_tables_equal, run_sql, to_sorted_tuples

JAN_30 = date(2024, 1, 30)


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_views_and_funnel_function_include_rows_loaded_after_setup(
    spark, five_sessions_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "later_rows")
    warehouse.set_up(JAN_30)
    assert to_sorted_tuples(
        spark.table("later_rows.v_today_summary"), "total_events"
    ) == [(0,)]
    for _ in range(2):
        import_history(warehouse.history, read_history(spark, five_sessions_dir))
    assert to_sorted_tuples(
        spark.table("later_rows.v_today_summary"), "total_events"
    ) == [(24,)]
    register_temp_views(make_dataframe(spark, HISTORY, []))
    warehouse.use()
    funnel_df = spark.sql("SELECT * FROM calculate_conversion_rate(date'2024-01-31')")
    spark.catalog.setCurrentDatabase("default")
    assert to_sorted_tuples(funnel_df)[1] == (2, "Views", 2, 200)


def test_declared_mart_columns_match_reference_sql(spark, five_sessions_dir, tmp_path):
    Warehouse(spark, str(tmp_path), "declared").set_up()
    for name in MARTS:
        expected = run_sql(sql.load(name), five_sessions_dir).column_names
        assert sorted(spark.table(f"declared.{name}").columns) == sorted(expected)


def test_rebuild_overwrites_all_existing_rows(
    spark, awkward_dir, five_sessions_dir, folder
):
    mart_plans.build_all_marts(spark, awkward_dir, folder.path)
    mart_plans.build_all_marts(spark, five_sessions_dir, folder.path)
    for name in MARTS:
        expected = run_sql(sql.load(name), five_sessions_dir)
        assert_tables_equal(Warehouse(spark, folder.path).table(name).read(), expected)


def test_refresh_overwrites_only_affected_date_partitions(
    spark, five_sessions_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    history_df = read_history(spark, five_sessions_dir)
    marts.store(warehouse, marts.build_activity_marts(history_df))
    old_files = list_parquet_files(tmp_path)
    new_events_df = make_dataframe(
        spark, HISTORY, [stored(delivery(99, "search", datetime(2024, 1, 30, 5)))]
    )
    for _ in range(2):
        assert marts.refresh_activity_marts(
            warehouse, history_df.union(new_events_df), new_events_df
        ) == [JAN_30]
    assert (
        old_files & list_parquet_files(tmp_path)
        == {file for file in old_files if "01-31" in str(file)}
        != set()
    )
    for name, rebuilt_df in marts.build_activity_marts(
        history_df.union(new_events_df)
    ).items():
        assert_tables_equal(warehouse.table(name).read(), rebuilt_df)


def test_retry_after_failed_merge_does_not_double_count_sessions(
    spark, awkward_dir, folder, monkeypatch
):
    history_df = read_history(spark, awkward_dir)
    load_time = datetime(2025, 4, 13)
    LifetimeTable(folder).merge(history_df.filter("ingestion_timestamp < '2025-04-13'"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        LifetimeTable(folder).merge(
            history_df.filter("ingestion_timestamp < '2025-04-14'")
        )
    for _ in range(2):
        LifetimeTable(folder).merge(history_df)
    expected = run_sql(sql.load("upsert_user_lifetimes"), awkward_dir)
    assert_tables_equal(LifetimeTable(folder).read(changes_since=load_time), expected)


def test_merge_backfills_older_and_partially_merged_loads(spark, awkward_dir, folder):
    history_df = read_history(spark, awkward_dir)
    partial_df = history_df.filter(
        "ingestion_timestamp >= '2025-04-13' AND hash(event_id) % 2 = 0"
    )
    for df in (partial_df, history_df):
        LifetimeTable(folder).merge(df)
    expected = run_sql(sql.load("upsert_user_lifetimes"), awkward_dir)
    assert_tables_equal(
        LifetimeTable(folder).read(changes_since=datetime(2025, 4, 13)), expected
    )


def test_profile_upsert_is_idempotent(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir)
    first_upsert_df = shoppers.upsert_profiles(
        read_users(spark, awkward_dir), history_df
    ).select(*USER.names)
    second_upsert_df = shoppers.upsert_profiles(first_upsert_df, history_df)
    assert_tables_equal(
        second_upsert_df.filter("change = 'kept'").select(*USER.names), first_upsert_df
    )


def test_keyed_table_matches_reference_dict_across_retries_and_compaction(
    spark, folder
):
    table = KeyedTable(folder, record(key=TEXT, value=LONG), ["key"], compact_after=2)
    changes = [
        ("a", 1),
        (None, 2),
        (None, 3),
        ("a", None),
        ("b", 4),
        ("b", None),
        ("a", 5),
    ]
    expected = {}
    for batch_id, (key, value) in enumerate(changes):
        row = {"key": key, "value": value, "deleted": value is None}
        for attempt in (row, row | {"value": -1}):
            updates_df = make_dataframe(
                spark, record(key=TEXT, value=LONG, deleted=BOOLEAN), [attempt]
            )
            table.upsert(updates_df, batch_id)
        assert dict(to_sorted_tuples(table.read(before=batch_id))) == expected
        expected = {k: v for k, v in (expected | {key: value}).items() if v is not None}
    assert dict(to_sorted_tuples(table.read())) == expected == {"a": 5, None: 3}
    assert len(folder.names()) < len(changes)


def test_retried_batch_writes_no_duplicate_jdbc_rows(spark, folder, monkeypatch):
    # Stub JDBC reads and writes with a Parquet directory; the URL is a placeholder.
    path = (folder / "table").path
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *_, mode, **__: writer.parquet(path, mode),
    )
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda reader, *_, **__: reader.parquet(path)
    )
    table = JdbcMetricTable(spark, "jdbc:postgresql://db.invalid/shop")
    schema = record(window_start=TIMESTAMP, metric_name=TEXT, metric_value=DOUBLE)
    rows = [
        {"window_start": NOON, "metric_name": name, "metric_value": 1.0}
        for name in "ab"
    ]
    for batch in (rows[:1], rows, []):
        table.append(make_dataframe(spark, schema, batch), batch_id=0)
    assert to_sorted_tuples(table.read()) == [(NOON, "a", 1), (NOON, "b", 1)]
