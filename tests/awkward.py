"""Small synthetic test tables that overrepresent the edge cases found in real traffic.

Timestamps use fixed offsets, so they tie and fall exactly on window and timeout boundaries. Keys
are skewed: one user, one session and one product each account for a third of the rows. IDs can be
null, empty or duplicated, and some messages are deliberately corrupted.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.building import message, stored, wire_text

_EVENT_TYPE_WEIGHTS = {
    "session_start": 10,
    "search": 8,
    "product_view": 30,
    "add_to_cart": 18,
    "remove_from_cart": 6,
    "checkout_start": 7,
    "purchase": 10,
    "session_end": 8,
    "Purchase": 1,
    "wishlist_add 2x": 1,
    None: 1,
}
_EDGE_CASE_STRINGS = [
    "a",
    "B",
    "unknown",
    "é",
    'say "hi"\n',
    "\N{FULLWIDTH TILDE}",
    "\U0001f600",
    "",
    None,
]
_SEARCH_QUERIES = ["Lamp", " lamp\t", "red  LAMP", "ÉTÉ", "été", " ", None]
_SESSION_END_REASONS = ["browsing_only", "cart_abandoned", "purchase_completed", None]
_TEXT_COLUMNS = (
    "user_name",
    "user_segment",
    "device",
    "referrer",
    "product_name",
    "product_category",
    "shipping_method",
    "payment_method",
    "abandonment_stage",
    "landing_page",
)
_DIRTY_FIELD_OVERRIDES = [
    {"timestamp": "2025-02-30T10:00:00"},
    {"timestamp": None, "user_id": None},
    {"total_amount": "n/a"},
    {"total_amount": "12.345"},
    {"product_price": 1e8},
    {"session_duration_seconds": 2**31},
    {"device": "é" * 21, "reason": "x" * 51},
    {"device": "\U0001f600" * 20},
    {"location": "nowhere"},
    {"user_name": 7},
    {"campaign": {"event_type": "purchase", "tags": [1, "x:"]}},
]
_FILE_NAMES = ["b", "_a", "x/y é"]
_NON_EVENT_PAYLOADS = [
    "",
    " ",
    "timed out",
    "[]",
    "42",
    "null",
    "{}",
    '[{"event_type": "purchase"}]',
]


def generate_tables(seed: int = 1, size: int = 700) -> dict[str, list[dict]]:
    rng = Random(seed)
    feed = _generate_feed(rng, size)
    return {
        "shop_events": feed,
        "raw_events": _generate_history(rng, size),
        "topic_messages": _generate_messages(rng, feed[: size // 2]),
        "event_lines": _generate_event_lines(rng, feed[size // 3 :]),
        "shop_users": [
            _random_user(rng, user_id)
            for user_id in ["", *map("u{}".format, range(1, 40))]
        ],
        "shop_products": [_random_product(rng, f"p{i}") for i in range(0, 16, 2)],
        "metric_writes": [
            _random_metric_write(rng, write_id) for write_id in range(size // 3)
        ],
    }


def _random_key(rng: Random, prefix: str, cardinality: int) -> str | None:
    uniform_key = f"{prefix}{rng.randrange(cardinality)}"
    return rng.choices([f"{prefix}2", uniform_key, "", None], [33, 59, 4, 4])[0]


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2025, 4, 13, 23) + timedelta(
        days=rng.choice([0, 0, 0, 0, -1, -7, -7, -14, -30]),
        minutes=rng.choice([-30, 0, 0, 0, 1, 30, 55, 60]),
        seconds=rng.choice([0, 0, 0, 10, 59]),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1, 500_000]),
    )


def _random_amount(rng: Random) -> Decimal | None:
    cents = rng.choice([0, -500, 1, 4999, 5000, 2500, rng.randrange(100_000), None])
    return None if cents is None else Decimal(cents).scaleb(-2)


def _random_count(rng: Random) -> int | None:
    return rng.choice([1, 1, 2, 3, 0, -1, None])


def _random_order_line(rng: Random) -> dict | None:
    line = {
        "product_id": _random_key(rng, "p", 12),
        "product_name": rng.choice(_EDGE_CASE_STRINGS),
    }
    amounts = {
        "price": _random_amount(rng),
        "quantity": _random_count(rng),
        "subtotal": _random_amount(rng),
    }
    return line | amounts if rng.random() < 0.95 else None


def _random_event(rng: Random) -> dict:
    order_lines = [_random_order_line(rng) for _ in range(rng.randrange(5))]
    location = {
        "city": rng.choice(_EDGE_CASE_STRINGS),
        "country": rng.choice(_EDGE_CASE_STRINGS),
    }
    clock_skew = timedelta(days=rng.choices([0, -3000, 400], [96, 2, 2])[0])
    return {
        "ts": _random_timestamp(rng) + clock_skew,
        "event_type": rng.choices(
            list(_EVENT_TYPE_WEIGHTS), list(_EVENT_TYPE_WEIGHTS.values())
        )[0],
        "session_id": _random_key(rng, "s", 60),
        "user_id": _random_key(rng, "u", 30),
        "product_id": _random_key(rng, "p", 12),
        "order_id": _random_key(rng, "o", 40),
        "location": rng.choice([location, location, None]),
        "items": rng.choice([order_lines, order_lines, order_lines, None]),
        "query": rng.choice(_SEARCH_QUERIES),
        "reason": rng.choice(_SESSION_END_REASONS),
        "product_rating": rng.choice([4.5, 0.1, None]),
        "discount_applied": rng.choice([True, False, None]),
        **{name: rng.choice(_EDGE_CASE_STRINGS) for name in _TEXT_COLUMNS},
        **{
            name: _random_amount(rng)
            for name in ("product_price", "cart_value", "subtotal")
        },
        **{name: _random_amount(rng) for name in ("tax", "shipping", "total_amount")},
        **{name: _random_count(rng) for name in ("quantity", "results_count")},
        **{
            name: _random_count(rng)
            for name in ("time_on_page_seconds", "session_duration_seconds")
        },
    }


def _generate_feed(rng: Random, size: int) -> list[dict]:
    rows = []
    for delivery_id in rng.sample(range(2 * size), size):
        event_id = (
            _random_key(rng, "e", size) if rng.random() < 0.3 else f"e{delivery_id}"
        )
        event = _random_event(rng) | {"event_id": event_id}
        if rows and rng.random() < 0.1:
            event = rng.choice(rows) | rng.choice([{}, {}, {"query": None}])
        arrived_at = _random_timestamp(rng)
        if "delivery_id" not in event and rng.random() < 0.5:
            delay = timedelta(seconds=rng.choice([0, 10, 70, 7200]))
            event["ts"] = rng.choices([arrived_at - delay, None], [9, 1])[0]
        rows.append(event | {"delivery_id": delivery_id, "arrived_at": arrived_at})
    return rng.sample(rows + rows[: size // 10], size + size // 10)


def _generate_history(rng: Random, size: int) -> list[dict]:
    events = [_random_event(rng) for _ in range(size)]
    crawler_fields = {"event_type": "product_view", "session_id": "s2", "user_id": "u2"}
    for step in range(22):
        events.append(
            _random_event(rng)
            | crawler_fields
            | {"ts": datetime(2025, 4, 1) + step * timedelta(0, 3)}
        )
    load_times = [datetime(2025, 4, day) for day in (1, 12, 12, 13, 14)]
    return [
        stored(event | {"event_id": f"e{3 * i}"}, rng.choice(load_times))
        for i, event in enumerate(events)
        if None not in (event["event_type"], event["session_id"], event["user_id"])
    ]


def _random_payload(rng: Random, event: dict) -> str:
    payload = wire_text(event)
    variants = [
        payload,
        wire_text(event, **rng.choice(_DIRTY_FIELD_OVERRIDES)),
        payload[:-9],
        rng.choice(_NON_EVENT_PAYLOADS),
    ]
    return rng.choices(variants, [75, 15, 4, 6])[0]


def _generate_messages(rng: Random, feed: list[dict]) -> list[dict]:
    return [
        message(
            2 * i,
            rng.choices(
                [_random_payload(rng, row), None, b'{"event_id": "\xff"}'], [96, 2, 2]
            )[0],
            row["arrived_at"].replace(microsecond=rng.choice([0, 1000])),
            topic=rng.choice(["page_views", "cart_events", "purchases", "sessions"]),
            msg_partition=rng.randrange(2),
            msg_key=rng.choice([b"u2", b"u3", b"\xff", b"", None]),
        )
        for i, row in enumerate(feed)
    ]


def _generate_event_lines(rng: Random, feed: list[dict]) -> list[dict]:
    line_ids = rng.sample(range(-100, 200_000), len(feed))
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(_FILE_NAMES),
            "line": _random_payload(rng, row),
        }
        for line_id, row in zip(line_ids, feed, strict=True)
    ]


def _random_user(rng: Random, user_id: str) -> dict:
    text_columns = ("name", "email", "city", "country", "device", "user_segment")
    join_date = rng.choice([date(2024, 2, 29), None])
    return {"user_id": user_id, "join_date": join_date} | {
        name: rng.choice(_EDGE_CASE_STRINGS) for name in text_columns
    }


def _random_product(rng: Random, product_id: str) -> dict:
    text_fields = {
        "name": rng.choice(_EDGE_CASE_STRINGS),
        "category": rng.choice(_EDGE_CASE_STRINGS),
    }
    return {
        "product_id": product_id,
        "price": _random_amount(rng),
        "stock": _random_count(rng),
    } | text_fields


def _random_metric_write(rng: Random, write_id: int) -> dict:
    event_types = rng.sample(["session_start", "product_view", "purchase", "search"], 3)
    counts_json = json.dumps({name: rng.choice([0, 1, 10, 7]) for name in event_types})
    values_by_metric = {
        "active_users": ["12", "0", "3400", "", "1.5"],
        "events_per_second": ["3.25", "7", "1e2", "", "fast"],
        "revenue_last_minute": ["1234.5", "0", "-5", "1234567.891", ""],
        "top_products": [
            '[{"name": "é", "count": 3}]',
            "[]",
            '[{"count": 1}]',
            "[{",
            "{}",
        ],
        "event_types": [
            counts_json,
            counts_json,
            counts_json,
            counts_json,
            "{}",
            counts_json[:-1],
            '{"purchase": "1"}',
        ],
        "avg_order_value": ["broken"],
    }
    metric = rng.choice(list(values_by_metric))
    time_offset = timedelta(seconds=45 * write_id + rng.choice([0, 0.5, -200]))
    return {
        "write_id": write_id,
        "metric_time": datetime(2025, 4, 13, 21) + time_offset,
        "metric_key": f"realtime:{metric}",
        "metric_value": rng.choice(values_by_metric[metric]),
        "ttl_seconds": rng.choice([0, 60, 300, None]),
    }
