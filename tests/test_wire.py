"""Tests for decoding, encoding, routing and validation. The corrupt messages are synthetic."""

import json
from datetime import datetime
from decimal import Decimal as D
from pathlib import Path
from random import Random

from shoptrail.operators import audits, wire
from shoptrail.plans import sql
from shoptrail.schemas import DELIVERY, EVENT, MESSAGE
from shoptrail.sources import event_files, topics
from shoptrail.sources.datasets import read_feed, read_messages
from shoptrail.warehouse.history import split_messages
from tests.building import NOON, delivery, make_dataframe, message
from tests.comparison import assert_tables_equal, to_records, run_sql, to_sorted_tuples


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        MESSAGE,
        (message(offset, payload) for offset, payload in enumerate(payloads)),
    )


def decode_column(spark, payloads, column: str) -> list:
    events = wire.decode_events(make_messages_df(spark, payloads), "msg_value")
    return [value for _, value in to_sorted_tuples(events, "msg_offset", column)]


def assert_field_decodes(spark, field: str, column: str, cases: dict) -> None:
    payloads = [f'{{"{field}": {raw_value}}}' for raw_value in cases]
    assert (
        dict(zip(cases, decode_column(spark, payloads, column), strict=True)) == cases
    )


def test_decodes_only_a_single_complete_utf8_json_object(spark):
    valid = [
        "{}",
        ' {"a": 1}\t\r\n',
        '{"a": {"b": [1, {}]}}',
        '{"seal": 1, "broken": 2, "body": 3}',
    ]
    invalid = [
        *(None, "", " ", "null", "42", '"{}"', "[]", "[{}]", "timed out"),
        *(
            '{"a": 1',
            '{"a": "x',
            '{"a": 1,}',
            "{'a': 1}",
            "{a: 1}",
            '{"a": NaN}',
            '{"a": 01}',
        ),
        *("{} {}", "{},{}", "{}x", "{}}", "{}]", '{},null],"seal":"0"}', "\N{BOM}{}"),
        *(
            '{"a": "\\x"}',
            '{"device": "\\x"}',
            '{"a": "\t"}',
            '{"location": {"city": }}',
        ),
        *(b'{"a": "\xff"}', b'{"a": "\xed\xa0\x80"}', "{}".encode("utf-16")),
    ]
    results = dict(
        zip(
            valid + invalid,
            decode_column(spark, valid + invalid, "decoded"),
            strict=True,
        )
    )
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_decoded_flag_matches_python_json_parser_on_fuzzed_messages(spark):
    def corrupt_payload(text: str) -> bytes:
        payload = text.encode()
        pos = rng.randrange(len(text) + 1)
        noise = bytes(rng.choices(b'{}[]",:\\ 0.e-n\t\xc3', k=rng.randrange(3)))
        return payload[:pos] + noise + payload[pos + rng.choice([0, 1, 2, 9, 999]) :]

    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    rng = Random(1)
    valid_json = '{"tax":1.5,"location":{"city":"A","x":[]},"items":[{"price":2}],"y":{"z":null}}'
    payloads = [corrupt_payload(valid_json) for _ in range(20_000)]
    assert decode_column(spark, payloads, "decoded") == list(
        map(is_json_object, payloads)
    )


def test_amounts_round_to_cents_half_away_from_zero(spark):
    cases = {
        "2.675": D("2.68"),
        "-2.675": D("-2.68"),
        '"1.005"': D("1.01"),
        "1e2": 100,
        "7": 7,
    }
    cases |= {"99999999.994": D("99999999.99"), "12345678.905": D("12345678.91")}
    invalid_amounts = [
        "99999999.995",
        "1e400",
        '"n/a"',
        '""',
        '"NaN"',
        '"1,5"',
        "true",
        "[1]",
        "null",
    ]
    assert_field_decodes(
        spark, "total_amount", "total_amount", cases | dict.fromkeys(invalid_amounts)
    )


def test_unquoted_numbers_preserve_precision_and_format(spark):
    ids = ["12345678.5", "1.50", "1.5", "1e2", "-0.0"]
    assert_field_decodes(
        spark, "user_id", "user_id", {raw_value: raw_value for raw_value in ids}
    )
    assert_field_decodes(
        spark, "user\\u005fid", "user_id", {"1.50": "1.50", '{"a":1.5}': '{"a":1.5}'}
    )
    assert_field_decodes(spark, "query", "query", {'"\\"tax\\":1.5,"': '"tax":1.5,'})
    assert_field_decodes(
        spark, "total_amount", "total_amount", {"1.00499999999999999999": D("1.00")}
    )
    assert_field_decodes(
        spark, "quantity", "quantity", {"10000000.0": 10**7, "1e2": 100}
    )


def test_integers_must_be_whole_and_fit_32_bits(spark):
    cases = {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "3.0": 3, '"4"': 4}
    cases |= dict.fromkeys(["2147483648", "1.5", "true", "1" * 30])
    assert_field_decodes(spark, "quantity", "quantity", cases)


def test_timestamps_must_be_valid_and_timezone_naive(spark):
    cases = {
        '"2025-04-13T12:00:00"': NOON,
        '"2025-04-13T12:00"': NOON,
        '"2024-02-29T00:00:00.25"': datetime(2024, 2, 29, microsecond=250_000),
        '"0001-01-01T00:00:00"': datetime.min,
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2025-04-13T24:00:00",
        "2025-04-13T12:00:60",
        "2025-04-13",
    ]
    unsupported = [
        "2025-04-13T12:00:00Z",
        "2025-04-13T12:00:00+02:00",
        "13/04/2025 12:00",
        "now",
        "",
    ]
    cases |= dict.fromkeys(map(json.dumps, [*invalid, *unsupported, 1744545600]))
    assert_field_decodes(spark, "timestamp", "ts", cases)


def test_string_field_accepts_any_json_type_and_uses_last_duplicate_key(spark):
    cases = {"7": "7", "true": "true", "[1]": "[1]", '"\\u00e9\\n"': "é\n", '""': ""}
    cases |= {'"a", "device": "b"': "b", '"a", "d\\u0065vice": null': None}
    assert_field_decodes(spark, "device", "device", cases)


def test_non_object_location_yields_null_city(spark):
    cases = {
        '{"city": "A"}': "A",
        '{"city": 5}': "5",
        '{"city": "A", "city": "B"}': "B",
    }
    non_objects = ["5", '""', '[{"city": "A"}]', json.dumps('{"city": "A"}')]
    cases |= dict.fromkeys([*non_objects, '{"city": "A"}, "location": 5'])
    assert_field_decodes(spark, "location", "location.city", cases)


def test_invalid_nested_field_does_not_affect_other_fields(spark):
    payload = '{"items": "[1]", "location": {"city": "A"}, "device": "mobile"}'
    events = wire.decode_events(make_messages_df(spark, [payload]), "msg_value")
    assert to_sorted_tuples(events, "items", "location.city", "device") == [
        (None, "A", "mobile")
    ]


def test_invalid_order_lines_preserve_array_positions(spark):
    (lines,) = decode_column(
        spark, ['{"items": [7, null, {"price": "n/a", "quantity": 2}]}'], "items"
    )
    assert [line and (line["price"], line["quantity"]) for line in lines] == [
        None,
        None,
        (None, 2),
    ]


def test_profile_fields_reports_raw_json_types(spark):
    payload = '{"a1": "7", "b": -1.5e3, "c": "x\\":", "d": {"e": 1}, "f": [], "g": 0, "g": null}'
    profile = audits.profile_fields(make_messages_df(spark, [payload, "{}"]))
    assert dict(to_sorted_tuples(profile, "field_name", "json_kind")) == {
        "a1": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        "f": "array",
        "g": "null",
    }


def test_events_are_routed_by_exact_type(spark):
    events = [
        delivery(1, "session_end"),
        delivery(2, "session_start", session_id=None),
        delivery(3, "session_start", session_id=""),
        delivery(4, "remove_from_cart"),
        delivery(5, "purchase", user_id=""),
        delivery(6, "Purchase"),
        delivery(7, None),
    ]
    routed = wire.route_events(make_dataframe(spark, DELIVERY, events))
    assert to_sorted_tuples(routed, "delivery_id", "topic", "msg_key") == [
        (1, "sessions", b"s1"),
        (2, "sessions", b"u1"),
        (3, "sessions", None),
        (4, "cart_events", b"u1"),
        (5, "purchases", None),
        (6, "page_views", b"u1"),
        (7, "page_views", b"u1"),
    ]


def test_every_message_is_accepted_or_rejected_with_raw_bytes_preserved(
    spark, awkward_dir, folder
):
    messages = read_messages(spark, awkward_dir)
    accepted, rejected = split_messages(messages, folder)
    assert accepted.count() > rejected.count() > 0
    expected_rejected = messages.join(accepted, "msg_offset", "left_anti")
    assert_tables_equal(
        rejected.select(*MESSAGE.names), expected_rejected.select(*MESSAGE.names)
    )


def test_export_round_trips_and_overwrites_previous_export(
    spark, awkward_dir, tmp_path
):
    feed = read_feed(spark, awkward_dir)
    event_files.export_events(feed.limit(5), str(tmp_path))
    export_dir = event_files.export_events(feed, str(tmp_path))
    assert_tables_equal(
        event_files.read_events(spark, export_dir), feed.select(*EVENT.names)
    )


def test_exported_lines_omit_nulls_but_keep_empty_values(spark, tmp_path):
    event = {
        "ts": NOON.replace(microsecond=250_000),
        "query": "",
        "items": [],
        "tax": D("1.50"),
    }
    export_dir = event_files.export_events(
        make_dataframe(spark, DELIVERY, [event]), str(tmp_path)
    )
    text = "".join(file.read_text() for file in Path(export_dir).glob("part-*"))
    assert (
        text
        == '{"timestamp":"2025-04-13T12:00:00.250000","query":"","tax":1.50,"items":[]}\n'
    )


def get_reported_types(spark, base_dir: Path) -> dict:
    report = spark.read.json(
        str(base_dir / "reports/types"), "event_type string, event_count long"
    )
    return dict(to_sorted_tuples(report))


def test_verbatim_read_preserves_all_lines_and_raw_fields(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"timestamp": "noon"}\n[\n')
    lines = event_files.read_events(spark, str(tmp_path), ["ts"], verbatim=True)
    assert to_sorted_tuples(
        lines.select("value", "decoded", "wire.timestamp", "ts")
    ) == [
        ("[", False, None, None),
        ('{"timestamp": "noon"}', True, "noon", None),
    ]
    assert to_sorted_tuples(event_files.read_events(spark, str(tmp_path), ["ts"])) == [
        (None,)
    ]


def test_delivery_ids_follow_arrival_order_without_sequence_header(spark):
    timestamps = [NOON, NOON, NOON.replace(second=1), NOON.replace(second=2)]
    raw_messages = make_dataframe(
        spark, MESSAGE, map(message, [8, 9, 1, 2], ["{}", "{}", "{}", "["], timestamps)
    )
    null_headers_expr = (
        "cast(null AS array<struct<key: string, value: binary>>) AS headers"
    )
    kafka_records = raw_messages.toDF(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )
    messages = topics.from_kafka_records(
        kafka_records.selectExpr("*", null_headers_expr)
    )
    feed = to_records(wire.messages_to_feed(messages, ["event_id"]))
    arrival_by_id = {row["delivery_id"]: row["arrived_at"] for row in feed}
    assert [
        arrival_by_id[delivery_id] for delivery_id in sorted(arrival_by_id)
    ] == timestamps[:3]
