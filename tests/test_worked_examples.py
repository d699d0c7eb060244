"""Tests against hand-calculated results for five sessions."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from shoptrail.operators import orders, selection
from shoptrail.plans.catalog import PLANS
from shoptrail.schemas import DELIVERY, HISTORY
from shoptrail.sources.datasets import read_feed
from shoptrail.streaming import metrics, windows
from shoptrail.warehouse.views import register_temp_views
from tests.building import NOON, delivery, make_dataframe, stored, write_data_dir
from tests.comparison import to_sorted_tuples

JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
EMPTY_DAY = date(2024, 2, 1)


@pytest.fixture
def run(spark, five_sessions_dir):
    def run_plan(name: str, *columns: str, **options) -> list[tuple]:
        return to_sorted_tuples(
            PLANS[name](spark, five_sessions_dir, **options), *columns
        )

    return run_plan


def test_session_spanning_midnight_counts_on_both_days(run):
    assert run("today_summary", today=JAN_30) == [(3, 4, 24, 1, D("58.60"))]
    assert run("today_summary", today=JAN_31) == [(2, 2, 6, 0, D("0.00"))]


def test_events_are_attributed_to_session_start_date(run):
    assert run("events_by_session_day") == [(JAN_30, 4, 26, 2), (JAN_31, 1, 4, 0)]


def test_day_without_events_has_null_sums(run):
    assert run("today_summary", today=EMPTY_DAY) == [(0, 0, 0, None, None)]
    funnel = run(
        "conversion_funnel_for_date", "event_count", "conversion_rate", day=EMPTY_DAY
    )
    assert funnel == [(None, 100), *[(None, None)] * 4]


def test_funnel_counts_events_so_rates_can_exceed_100_percent(run):
    assert run("conversion_funnel_for_date", day=JAN_30) == [
        (1, "Sessions", 4, 100),
        (2, "Views", 9, 225),
        (3, "Carts", 5, 125),
        (4, "Checkouts", 1, 25),
        (5, "Purchases", 1, 25),
    ]


def test_funnel_drop_off_and_overall_conversion(run):
    drop_off_rates = [
        rate for _, rate in run("funnel_all_time", "stage_no", "drop_pct")
    ]
    assert drop_off_rates == [None, None, pytest.approx(600 / 11), 60, 50]
    assert run("overall_conversion") == [(5, 11, 1, pytest.approx(100 / 11), 20, True)]


def test_durations_are_truncated_after_subtracting_timestamps(run):
    assert run("session_summary", "session_id", "duration_seconds", "pages_viewed") == [
        ("s1", 68, 8),
        ("s2", 70, 4),
        ("s3", 43, 4),
        ("s4", 52, 6),
        ("s5", 45, 3),
    ]


def test_session_outcomes_match_recorded_reasons(run):
    assert run("session_outcomes", "agrees") == [(True,)] * 5


def test_free_shipping_threshold_is_inclusive(run):
    assert run(
        "assemble_priced_orders", "session_id", "tax", "shipping", "total_amount"
    ) == [
        ("s1", D("3.60"), 10, D("58.60")),
        ("s4", D("4.00"), 0, D("54.00")),
    ]
    assert run("order_price_audit", "verdict", "repeated_order") == [("ok", False)]


def test_custom_pricing_rules_change_audit_verdict(spark, five_sessions_dir):
    pricing = orders.PricingRules(free_shipping_from=D("45.00"))
    audit = orders.audit_prices(read_feed(spark, five_sessions_dir), pricing)
    assert to_sorted_tuples(audit, "expected_total", "verdict") == [
        (D("48.60"), "shipping")
    ]


@pytest.mark.parametrize(
    ("seconds", "ids"), [(12, "s3 s4"), (11, "s1 s3 s4"), (0, "s1 s3 s4")]
)
def test_cart_purchased_at_timeout_boundary_is_not_abandoned(run, seconds, ids):
    abandoned = run("abandoned_carts", "session_id", wait=timedelta(seconds=seconds))
    assert [session_id for (session_id,) in abandoned] == ids.split()


def test_top_products_groups_cart_adds_under_null_category(run):
    assert run(
        "top_products_all_time", "rank", "product_name", "product_category", "views"
    ) == [
        (1, "Lamp", "Home", 4),
        (2, "Laptop", "Electronics", 4),
        (3, "Magazine", "Books", 3),
        (4, "Lamp", None, 2),
        (5, "Magazine", None, 2),
        (6, "Laptop", None, 1),
    ]


def test_sales_are_attributed_to_products_by_order_line(run):
    product_metrics = run(
        "daily_product_metrics",
        "metric_date",
        "product_id",
        "units_sold",
        "total_revenue",
    )
    assert product_metrics[:3] == [
        (JAN_30, "p1", 1, 40),
        (JAN_30, "p2", 0, 0),
        (JAN_30, "p3", 1, 5),
    ]


def test_events_are_attributed_to_preceding_search(run):
    assert run("search_term_conversion") == [("desk lamp", 1, 0, 1, 1, 1)]


def test_minute_with_exactly_ten_events_raises_no_alarm(spark, five_sessions_dir):
    alarms = to_sorted_tuples(
        windows.compute_window_metric(
            read_feed(spark, five_sessions_dir), metrics.volume_alarms()
        )
    )
    assert len(alarms) == 5
    assert alarms[0] == (datetime(2024, 1, 30, 10, 1), 4, 2, "low")


def test_purchases_without_sessions_or_views(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, shop_events=[delivery(n, "purchase") for n in (1, 2)]
    )
    assert (
        to_sorted_tuples(PLANS["funnel_all_time"](spark, data_dir), "pct_of_sessions")
        == [(100,)] * 5
    )
    assert to_sorted_tuples(PLANS["overall_conversion"](spark, data_dir)) == [
        (0, 0, 2, 200, 0, False)
    ]


def test_weekly_trend_starts_at_midnight_seven_days_ago_with_no_upper_bound(spark):
    start = datetime(2025, 4, 6)
    timestamps = [start - timedelta(microseconds=1), start, datetime(2026, 1, 1)]
    rows = [
        stored(delivery(delivery_id, "search", ts))
        for delivery_id, ts in enumerate(timestamps)
    ]
    register_temp_views(make_dataframe(spark, HISTORY, rows), NOON.date())
    trend = spark.sql("SELECT event_date FROM v_last_7_days_trend")
    assert to_sorted_tuples(trend) == [(start.date(),), (date(2026, 1, 1),)]


def test_defaults_apply_only_to_relevant_event_types(spark):
    feed = make_dataframe(
        spark, DELIVERY, map(delivery, range(3), [None, "product_view", "purchase"])
    )
    assert to_sorted_tuples(
        selection.fill_defaults(feed), "event_type", "product_name", "total_amount"
    ) == [
        ("product_view", "Unknown", None),
        ("purchase", None, 0),
        ("unknown", None, None),
    ]
