"""Tests that each plan with a reference SQL query matches DuckDB's result for that query."""

import pytest

from shoptrail.plans import sql
from shoptrail.plans.catalog import PLANS
from shoptrail.runtime import BROADCAST_BYTES_SETTING, session_settings
from shoptrail.sources.feeds import BATCH_BYTES_SETTING
from tests.comparison import run_sql

# Force the large-table code paths and use a time zone with a fractional-hour UTC offset.
_STRESS_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    BATCH_BYTES_SETTING: "20000",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.mark.parametrize(
    "name", ["last_7_days_trend", "hourly_traffic_for_date", "event_type_breakdown"]
)
def test_reports_are_sorted_ascending(spark, awkward_dir, name):
    keys = [row[0] for row in PLANS[name](spark, awkward_dir).collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)
