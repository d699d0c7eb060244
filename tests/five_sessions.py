"""Five synthetic test sessions, one per exit reason, small enough to verify results by hand."""

from datetime import datetime
from decimal import Decimal

from tests.building import delivery, message, stored, wire_text

LAMP = ("p1", "Lamp", "Home", Decimal("40.00"))
LAPTOP = ("p2", "Laptop", "Electronics", Decimal("999.99"))
MAGAZINE = ("p3", "Magazine", "Books", Decimal("5.00"))


def _product_view_event(product: tuple) -> tuple[str, dict]:
    field_names = ("product_id", "product_name", "product_category", "product_price")
    return "product_view", dict(zip(field_names, product, strict=True))


def _add_to_cart_event(product: tuple, quantity: int) -> tuple[str, dict]:
    return "add_to_cart", _product_view_event(product)[1] | {
        "product_category": None,
        "quantity": quantity,
    }


def _session_end_event(reason: str) -> tuple[str, dict]:
    return "session_end", {"reason": reason}


def _order_line(product: tuple) -> dict:
    product_id, name, _, price = product
    return dict(
        product_id=product_id,
        product_name=name,
        price=price,
        quantity=1,
        subtotal=price,
    )


_START = ("session_start", {})
_CHECKOUT = ("checkout_start", {})
_ORDER = {
    "order_id": "o1",
    "items": [_order_line(LAMP), _order_line(MAGAZINE)],
    "subtotal": Decimal("45.00"),
    "tax": Decimal("3.60"),
    "shipping": Decimal("10.00"),
    "total_amount": Decimal("58.60"),
}

# Events keyed by (session_id, user_id). Each timestamp is a day and time in January 2024.
_SESSIONS = {
    ("s1", "u1"): [
        ("30T10:00:00", _START),
        ("30T10:00:02", ("search", {"query": " Desk\tLAMP ", "results_count": 3})),
        ("30T10:00:05", _product_view_event(LAMP)),
        ("30T10:00:30", _product_view_event(MAGAZINE)),
        ("30T10:00:50", _add_to_cart_event(LAMP, 1)),
        ("30T10:00:53", _add_to_cart_event(MAGAZINE, 1)),
        ("30T10:00:56", _CHECKOUT),
        ("30T10:01:05", ("purchase", _ORDER)),
        ("30T10:01:08.9", _session_end_event("purchase_completed")),
    ],
    ("s2", "u2"): [
        ("30T10:00:10", _START),
        ("30T10:00:12", _product_view_event(LAPTOP)),
        ("30T10:00:40", _product_view_event(LAPTOP)),
        ("30T10:01:00", _product_view_event(LAMP)),
        ("30T10:01:20", _session_end_event("browsing_only")),
    ],
    ("s3", "u2"): [
        ("30T11:00:00.7", _START),
        ("30T11:00:02", _product_view_event(LAPTOP)),
        ("30T11:00:20", _product_view_event(MAGAZINE)),
        ("30T11:00:40", _add_to_cart_event(LAPTOP, 2)),
        ("30T11:00:44", _session_end_event("cart_abandoned")),
    ],
    ("s4", "u3"): [
        ("30T23:59:20", _START),
        ("30T23:59:22", _product_view_event(LAMP)),
        ("30T23:59:40", _product_view_event(MAGAZINE)),
        ("30T23:59:55", _add_to_cart_event(LAMP, 1)),
        ("30T23:59:58", _add_to_cart_event(MAGAZINE, 2)),
        ("31T00:00:02", _CHECKOUT),
        ("31T00:00:12", _session_end_event("checkout_abandoned")),
    ],
    ("s5", "u1"): [
        ("31T09:00:00", _START),
        ("31T09:00:02", _product_view_event(LAPTOP)),
        ("31T09:00:20", _product_view_event(LAMP)),
        ("31T09:00:45", _session_end_event("no_items_added")),
    ],
}


def make_deliveries() -> list[dict]:
    rows = []
    for (session_id, user_id), events in _SESSIONS.items():
        for day_time, (event_type, payload) in events:
            event_time = datetime.fromisoformat(f"2024-01-{day_time}")
            fields = {"session_id": session_id, "user_id": user_id, **payload}
            rows.append(delivery(len(rows) + 1, event_type, event_time, **fields))
    return rows


def make_tables() -> dict[str, list[dict]]:
    feed = make_deliveries()
    payloads = {row["delivery_id"]: wire_text(row) for row in feed}
    return {
        "shop_events": feed,
        "raw_events": [stored(row) for row in feed],
        "topic_messages": [
            message(n, payload, feed[n - 1]["ts"]) for n, payload in payloads.items()
        ],
        "event_lines": [
            dict(line_id=n, file_name="a", line=payload)
            for n, payload in payloads.items()
        ],
    }
