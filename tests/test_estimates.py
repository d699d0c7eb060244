"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shoptrail.plans import monitoring, reports, streams
from shoptrail.runtime import session_settings
from shoptrail.sources.datasets import get_table_path
from shoptrail.sources.feeds import BATCH_BYTES_SETTING
from shoptrail.sources.storage import StoragePath
from tests.building import read_rows
from tests.comparison import to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(values) -> object:
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_reach_is_within_tolerance_for_every_period(spark, data_dir):
    rows = read_rows(data_dir, "raw_events")
    first_day = min(row["ts"] for row in rows).date()
    ids_by_period = defaultdict(list)
    for row in rows:
        day = row["ts"].date()
        week_start = day - timedelta(day.weekday())
        period_starts = {
            "day": day,
            "week": week_start,
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in period_starts.items():
            ids_by_period[period].append((row["user_id"], row["session_id"]))
    assert to_sorted_tuples(reports.approx_reach_rollup(spark, data_dir)) == [
        (*period, len(ids), *map(about, zip(*ids, strict=True)))
        for period, ids in sorted(ids_by_period.items())
    ]


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    measures = {
        "purchase": ("order_value", "total_amount"),
        "session_end": ("session_seconds", "session_duration_seconds"),
    }
    values_by_group = defaultdict(list)
    for row in read_rows(data_dir, "raw_events"):
        measure, column = measures.get(row["event_type"], (None, None))
        if measure and row[column] is not None:
            device = "unknown" if row["device"] is None else row["device"]
            values_by_group[measure, row["ts"].date(), device].append(
                float(row[column])
            )

    actual = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(reports.approx_value_percentiles(spark, data_dir))
    }
    assert actual.keys() == values_by_group.keys()
    for group, (count, min_value, max_value, *estimates) in actual.items():
        values = sorted(values_by_group[group])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            assert (
                values[min_rank - 1]
                <= estimate
                <= values[math.ceil((quantile + 0.005) * count) - 1]
            )


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    rows = read_rows(data_dir, "shop_events")
    key_columns = ("user_id", "session_id", "product_id")
    total = len(rows)
    counts = Counter(
        (col, row[col]) for row in rows for col in key_columns if row[col] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(monitoring.approx_hot_keys(spark, data_dir))
    }
    assert (
        actual.keys()
        >= {key for key, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for key, stats in actual.items():
        assert counts[key] >= 0.004 * total
        assert stats == (pytest.approx(counts[key], abs=0.001 * total), total)


@pytest.mark.usefixtures("few_partitions")
def test_approx_active_users_in_24_hour_windows_across_micro_batches(spark, data_dir):
    users_by_hour = defaultdict(list)
    for row in read_rows(data_dir, "shop_events"):
        users_by_hour[
            row["arrived_at"].replace(minute=0, second=0, microsecond=0)
        ].append(row["user_id"])
    users_by_window = defaultdict(list)
    for hour, users in users_by_hour.items():
        for hours_back in range(24):
            users_by_window[hour - timedelta(hours=hours_back)] += users

    batch_bytes = (
        StoragePath(spark, get_table_path(data_dir, "shop_events")).size() // 2 + 1
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: str(batch_bytes)}):
        actual = to_sorted_tuples(streams.stream_approx_active_users(spark, data_dir))
    assert actual == [
        (start, len(users), about(filter(None, users)))
        for start, users in sorted(users_by_window.items())
    ]
