"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from shoptrail.operators import traffic
from shoptrail.plans.catalog import PLANS
from shoptrail.sources.datasets import read_history
from shoptrail.warehouse import views
from shoptrail.warehouse.catalog import Warehouse
from shoptrail.warehouse.history import import_history


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("funnel_all_time", 1),
        ("conversion_funnel_for_date", 1),
        ("top_users_by_revenue", 1),
        ("session_summary", 1),
        ("session_outcomes", 1),
        ("product_price_history", 1),
        ("ordered_session_funnel", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, five_sessions_dir, explain, name, shuffles
):
    plan = explain(PLANS[name](spark, five_sessions_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "shuffles", "pushed"),
    [
        ("order_lines", 2, r"EqualTo\(event_type,purchase\)"),
        ("stock_cover", 3, r"EqualTo\(event_type,purchase\).*GreaterThanOrEqual\(ts,"),
        ("cart_values", 3, r"EqualTo\(event_type,add_to_cart\)"),
        ("abandoned_carts", 4, r"In\(event_type,"),
    ],
)
def test_event_type_filter_is_pushed_down_and_dedup_uses_hash_aggregate(
    spark, five_sessions_dir, explain, name, shuffles, pushed
):
    plan = explain(PLANS[name](spark, five_sessions_dir))
    assert re.search(f"PushedFilters: .*{pushed}", plan)
    full_scan_schemas = re.findall(
        r"PushedFilters: \[IsNotNull\(event_id\)\]\nReadSchema: (.*)", plan
    )
    assert full_scan_schemas == ["struct<delivery_id:bigint,event_id:string>"]
    assert re.search(
        r"HashAggregate\nInput \[2\]: \[delivery_id#\w+, event_id#\w+\]", plan
    )
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, five_sessions_dir, explain
):
    plan = explain(PLANS["hourly_traffic_for_date"](spark, five_sessions_dir))
    assert "GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<ts:timestamp,user_id:string>" in plan


def test_single_day_reports_use_partition_pruning(spark, five_sessions_dir, tmp_path):
    table = Warehouse(spark, str(tmp_path)).history
    day = date(2024, 1, 30)
    import_history(table, read_history(spark, five_sessions_dir))
    # Corrupt the other day's partition so that any query that scans it fails.
    for file in tmp_path.glob("*/event_date=2024-01-31/*.parquet"):
        file.write_bytes(b"x" * file.stat().st_size)
    assert (
        views.query_temp_view(table.read(), "v_today_summary", day).first().total_events
        == 24
    )
    assert views.query_temp_funnel(table.read(), day).first().event_count == 4
    assert traffic.compute_hourly_traffic(table.read(), day).count() == 3
