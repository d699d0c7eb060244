"""Tests for the CLI workflows documented in the README."""

from datetime import date, timedelta

import pytest

from shoptrail.cli import build_parser, main
from shoptrail.plans.catalog import PLANS
from shoptrail.sources.datasets import get_table_path
from tests.comparison import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def shoptrail(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


def test_parser_exposes_every_plan_with_typed_options():
    parse = build_parser().parse_args
    for name, plan in PLANS.items():
        assert parse(["run", name, "data"]).function is plan
    assert parse(["run", "abandoned_carts", "data", "--wait", "2h"]).wait == timedelta(
        hours=2
    )
    assert parse(["rebuild", "feed", "tables", "--as-of", "2024-01-30"]).as_of == date(
        2024, 1, 30
    )
    with pytest.raises(SystemExit):
        parse(["run", "abandoned_carts", "data", "--wait", "soon"])


def test_run_writes_plan_output_to_parquet(
    spark, shoptrail, five_sessions_dir, tmp_path
):
    shoptrail(
        "run",
        "top_viewed_names",
        five_sessions_dir,
        "--n",
        1,
        "--output",
        tmp_path / "top",
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "top"))) == [
        (1, "Lamp", 4)
    ]


def test_missing_input_path_exits_with_error(shoptrail, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        shoptrail(
            "replay", tmp_path / "evnets", tmp_path / "topics", tmp_path / "replay"
        )
    assert "nothing at" in capsys.readouterr().err


def test_event_files_to_sql_end_to_end(shoptrail, five_sessions_dir, tmp_path):
    topics = tmp_path / "topics"
    warehouse = tmp_path / "warehouse"
    feed_path = get_table_path(five_sessions_dir, "shop_events")
    assert "|purchase|1|" in shoptrail("export", feed_path, tmp_path)
    assert "|30|0|" in shoptrail(
        "replay", tmp_path / "events", topics, tmp_path / "replay"
    )
    assert "|30|3|5|" in shoptrail("load", topics, warehouse, tmp_path / "load")
    assert "|2024-01-31|2|2|2|6|" in shoptrail("refresh", warehouse, "2024-01-01")
    summary = shoptrail(
        "sql", warehouse, "SELECT * FROM v_today_summary", "--today", "2024-01-30"
    )
    assert "|3|4|24|1|58.60|" in summary
    assert "|2024-01-31|1|" in shoptrail("compact", warehouse)
    assert "|user_cohorts|3|58.60|" in shoptrail(
        "update", topics, warehouse, tmp_path / "load"
    )
    assert "|fate|" in shoptrail("reload", warehouse, tmp_path / "load", "device=50")
    assert "|raw_events|30|" in shoptrail("dump", warehouse, tmp_path / "dump")
    restore_output = shoptrail(
        "restore", tmp_path / "dump", tmp_path / "copy", "--database", "copied"
    )
    assert "|raw_events|30|" in restore_output


def test_feed_to_dashboard_end_to_end(shoptrail, five_sessions_dir, tmp_path):
    topics = tmp_path / "topics"
    snapshot = tmp_path / "snapshot"
    shoptrail(
        "publish",
        get_table_path(five_sessions_dir, "shop_events"),
        topics,
        tmp_path / "publish",
    )
    assert "|30|0|" in shoptrail("totals", topics, snapshot, tmp_path / "totals")
    assert "|1|Lamp|4|" in shoptrail("dashboard", snapshot)
    carts_output = shoptrail("follow", "open_carts", topics, tmp_path / "carts")
    assert "|s3|p2|2|999.99|1999.98|" in carts_output
    shoptrail("watch", topics, tmp_path / "watch")
    assert (tmp_path / "watch" / "checkpoint" / "commits" / "0").exists()
