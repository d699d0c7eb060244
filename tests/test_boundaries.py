"""Boundary tests for each business rule, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from shoptrail.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from shoptrail.plans.catalog import PLANS
from shoptrail.runtime import BROADCAST_BYTES_SETTING, session_settings
from tests.building import NOON, delivery, message, stored, wire_text, write_data_dir
from tests.comparison import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_partitions")

MONDAY = datetime(2025, 4, 7)


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on (type, time, fields) events, written to both the feed and history tables."""

    def run_plan(plan_name: str, *events: tuple, **tables) -> list[tuple]:
        feed = [
            delivery(i, event_type, ts, **fields)
            for i, (event_type, ts, fields) in enumerate(events)
        ]
        data_dir = write_data_dir(
            tmp_path, shop_events=feed, raw_events=map(stored, feed), **tables
        )
        return to_sorted_tuples(PLANS[plan_name](spark, data_dir))

    return run_plan


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000"])
def test_order_lines_deduplicates_before_filtering_purchases(
    spark, run, broadcast_bytes
):
    sale = {"items": [{"product_id": "p1"}]}
    events = [("search", NOON, {}), ("purchase", NOON, sale | {"event_id": "e000"})]
    events += [("purchase", NOON, sale), ("search", NOON - DAY, {"event_id": "e002"})]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert [line[:2] for line in run("order_lines", *events)] == [("e002", 1)]


def test_seven_day_attribution_window_is_inclusive(run):
    offsets = {
        "old": -7 * DAY - MICROSECOND,
        "first": -7 * DAY,
        None: 0 * DAY,
        "after": SECOND,
    }
    touches = [
        ("session_start", NOON + offset, {"referrer": referrer})
        for referrer, offset in offsets.items()
    ]
    purchases = [
        ("purchase", NOON, {"total_amount": D(10)}),
        ("purchase", NOON, {"total_amount": D(3), "user_id": "u2"}),
    ]
    assert run("referrer_revenue_attribution", *purchases, *touches) == [
        ("first", 10, 0, 5),
        ("unattributed", 3, 3, 3),
        ("unknown", 0, 10, 5),
    ]


def test_delay_thresholds_are_exclusive_and_equal_timestamps_are_in_order(run):
    delays = [
        2 * HOUR,
        10 * SECOND,
        10 * SECOND,
        -MICROSECOND,
        10 * SECOND + MICROSECOND,
    ]
    events = [("search", NOON, {"ts": NOON - delay}) for delay in delays]
    assert run("arrival_delay_profile", *events, ("search", NOON, {"ts": None})) == [
        (NOON.date(), 6, 1, 1, 2, 0, 10_000_000, 7_200_000_000, 1)
    ]


def test_buyer_scores_are_equal_for_ties_and_exclude_future_purchases(run):
    def make_purchase(user_id: str, ts: datetime, amount: int) -> tuple:
        return "purchase", ts, {"user_id": user_id, "total_amount": D(amount)}

    events = [
        make_purchase("a", NOON, 5),
        make_purchase("b", NOON, 5),
        make_purchase("b", NOON + 12 * HOUR, 99),
    ]
    events += [
        make_purchase("c", NOON - DAY, 3),
        make_purchase("c", NOON - DAY, 3),
        make_purchase("", NOON, 1),
    ]
    assert run("buyer_value_scores", *events) == [
        ("a", None, 0, 1, 5, 2, 1, 1),
        ("b", None, 0, 1, 5, 2, 1, 1),
        ("c", None, 1, 2, 6, 1, 4, 4),
    ]


def test_rolling_active_users_span_seven_and_thirty_calendar_days(run):
    events = [
        ("search", NOON + days * DAY, {"user_id": f"u{days}"})
        for days in (0, 6, 7, 29, 30)
    ]
    weekly_and_monthly = [row[3:5] for row in run("rolling_active_users", *events)]
    assert weekly_and_monthly == [(1, 1), (2, 2), (2, 3), (1, 4), (2, 4)]


def test_cohort_week_starts_on_monday_at_midnight(run):
    events = [
        ("search", MONDAY - MICROSECOND, {"user_id": user_id}) for user_id in "ab"
    ]
    events += [
        ("purchase", MONDAY, {"user_id": user_id, "total_amount": D(4)})
        for user_id in "ac"
    ]
    assert run("weekly_cohort_retention", *events) == [
        (date(2025, 3, 31), 0, 2, 2, 100, 0, 0),
        (date(2025, 3, 31), 1, 2, 1, 50, 4, 4),
        (date(2025, 4, 7), 0, 1, 1, 100, 4, 4),
    ]


def test_sessionization_does_not_split_at_midnight_or_exact_thirty_minute_gap(run):
    timestamps = [
        MONDAY - MINUTE,
        MONDAY + 29 * MINUTE,
        MONDAY + 59 * MINUTE + MICROSECOND,
    ]
    assert run("inactivity_visits", *(("search", ts, {}) for ts in timestamps)) == [
        ("u1", 1, timestamps[0], timestamps[1], 2, 1, 0),
        ("u1", 2, timestamps[2], timestamps[2], 1, 1, 0),
    ]


def test_crawler_window_excludes_view_exactly_one_minute_earlier(run):
    events = []
    for session_id, gap in {"fast": MINUTE - MICROSECOND, "slow": MINUTE}.items():
        timestamps = [NOON - gap] + [NOON] * 19
        events += [
            ("product_view", ts, {"session_id": session_id}) for ts in timestamps
        ]
    assert run("crawler_sessions", *events) == [("fast", 20, NOON, 20, 0)]


def test_funnel_stage_counts_only_at_or_after_previous_stage(run):
    offsets = {
        "session_start": 0,
        "product_view": 0,
        "add_to_cart": 2,
        "checkout_start": 1,
    }
    events = [
        (event_type, NOON + seconds * SECOND, {})
        for event_type, seconds in offsets.items()
    ]
    stages = run("ordered_session_funnel", *events, ("purchase", NOON + MINUTE, {}))
    assert [stage[2:] for stage in stages] == [
        *((1, None, None), (1, 100, 0), (1, 100, 2)),
        *((0, 0, None), (0, None, None)),
    ]


def test_checkout_losses_use_latest_checkout_and_count_any_purchase_as_conversion(run):
    assert run(
        "checkout_losses",
        ("checkout_start", NOON, {"shipping_method": "air", "cart_value": D(7)}),
        ("checkout_start", NOON, {"shipping_method": "sea", "ts": None}),
        ("session_end", NOON, {"abandonment_stage": "payment"}),
        ("checkout_start", NOON, {"shipping_method": "air", "session_id": "s2"}),
        ("purchase", NOON - DAY, {"session_id": "s2"}),
    ) == [("air", "payment", 1, 7, 50), ("air", "purchased", 1, 0, 50)]


def test_exactly_seven_days_of_stock_cover_is_not_flagged(run):
    order = {
        "items": [{"product_id": product_id, "quantity": 1} for product_id in "ab"]
    }
    timestamps = [
        bound + offset
        for bound in (MONDAY, MONDAY + 7 * DAY)
        for offset in (-MICROSECOND, 0 * DAY)
    ]
    products = [
        {"product_id": product_id, "stock": stock}
        for product_id, stock in zip("abc", (2, 1, 0))
    ]
    sales = [("purchase", ts, order) for ts in timestamps]
    assert run("stock_cover", *sales, shop_products=products) == [
        ("a", 2, 2, 7, False),
        ("b", 1, 2, 3.5, True),
        ("c", 0, 0, None, False),
    ]


def test_misrouted_messages_and_wrong_keys_are_counted_separately(run):
    types_and_keys = [
        ("search", b"u1"),
        ("search", None),
        ("session_start", b"u1"),
        ("purchase", b"u1"),
    ]
    messages = [
        message(0, wire_text(delivery(1, event_type)), msg_key=key)
        for event_type, key in types_and_keys
    ]
    assert run("topic_routing_audit", topic_messages=[*messages, message(9, "{")]) == [
        ("page_views", "page_views", 2, 1),
        ("page_views", "purchases", 1, 0),
        ("page_views", "sessions", 1, 1),
    ]


def test_gaps_are_counted_between_offsets_and_equal_timestamps_are_in_order(run):
    ts_by_offset = {5: NOON, 6: NOON, 8: NOON - SECOND, 12: NOON - SECOND}
    messages = [message(offset, "{}", ts) for offset, ts in ts_by_offset.items()]
    assert run("topic_offset_gaps", topic_messages=messages) == [
        ("page_views", 0, 4, 2, 4, 3, 2)
    ]
