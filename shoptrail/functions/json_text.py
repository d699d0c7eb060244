"""Strict parsing of untrusted JSON.

``from_json`` alone is too permissive to validate messages: it ignores trailing content after the
first value, and parses both ``{}`` and malformed input as a row of nulls.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

from shoptrail.functions.columns import evaluate_once
from shoptrail.schemas import TEXT, record

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*\z"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value of the given type, returning null for any other input.

    The text is parsed once, wrapped in an envelope as the first item of a two-element array
    followed by a checksum. Trailing content then causes a syntax error, changes the array or
    cuts off the checksum.
    """
    checksum = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"body":['), text, lit(',null],"seal":"'), checksum, lit('"}')
    )
    parsed = from_json(
        envelope,
        record(body=ArrayType(data_type), seal=TEXT, broken=TEXT),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"},
    )

    def unwrap(row: Column) -> Column:
        is_valid = (
            row["broken"].isNull()
            & (row["seal"] == checksum)
            & (size(row["body"]) == 2)
        )
        return when(is_valid, get(row["body"], 0))

    return evaluate_once(parsed, unwrap)


def quote_floats(text: Column, field_names: Iterable[str]) -> Column:
    """Quote numbers that have a fraction or exponent in the given JSON fields.

    The parser would otherwise convert them to doubles and alter their digits. Field names written
    with Unicode escapes are also treated as matches. Malformed JSON stays malformed.
    """
    key_pattern = "|".join([*sorted(field_names), r"[\w\\]{0,150}\\u00\w{2,30}"])
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
    # Few colons precede a float, so the lookahead limits how often the key lookbehind runs.
    pattern = rf'(:(?=\s*+-?\d++[.eE])(?<="(?:{key_pattern})"\s{{0,99}}:)\s*+)({number_pattern})'
    return regexp_replace(text, pattern, '$1"$2"')


def string_schema(field_names: Iterable[str]) -> StructType:
    """Build an all-string schema that accepts any JSON value, so no field can corrupt another."""
    return record(**dict.fromkeys(field_names, TEXT))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Cast a numeric string to the given type; null if it is non-numeric or out of range.

    Decimals are rounded to their scale, with ties away from zero. Integral types accept only
    whole numbers.
    """
    number = when(text.rlike(_NUMBER_PATTERN), text)
    if isinstance(data_type, IntegralType):
        decimal_value = number.try_cast("decimal(38, 18)")
        return evaluate_once(
            decimal_value, lambda x: when(x % 1 == 0, x.try_cast(data_type))
        )
    return number.try_cast(data_type)


def json_shape(json_value: Column) -> Column:
    """Normalise valid JSON by emptying string values and truncating numbers to one digit.

    Keys and value types are preserved, so records with the same structure group together.
    """
    key = rf'("{_STRING_BODY_PATTERN}"\s*+:)'
    string = f'("){_STRING_BODY_PATTERN}(")'
    number = r"(\d)[\d.eE+-]*+"
    return regexp_replace(json_value, f"{key}|{string}|{number}", "$1$2$3$4")


def json_field_types(json_object: Column) -> Column:
    """Map each top-level key of a valid JSON object to the JSON type of its value.

    Types are string, number, boolean, object, array and null. For duplicate keys, the last value
    is used. Parsing values as strings strips their quotes, so every string is first prefixed with
    ``s``; the first character of a value then identifies its type.
    """
    prefixed = regexp_replace(json_object, f'"({_STRING_BODY_PATTERN})"', '"s$1"')
    entries = reverse(
        map_entries(from_json(prefixed, MapType(TEXT, TEXT), STRICT_JSON_OPTIONS))
    )

    def build_type_map(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        values = reversed_entries["value"]
        return map_from_entries(
            transform(
                array_distinct(keys),
                lambda key: struct(
                    substr(key, lit(2)),
                    _json_type(get(values, array_position(keys, key).cast("int") - 1)),
                ),
            )
        )

    return evaluate_once(entries, build_type_map)


def _json_type(prefixed_value: Column) -> Column:
    return (
        when(prefixed_value.isNull(), "null")
        .when(prefixed_value.startswith("s"), "string")
        .when(prefixed_value.startswith("{"), "object")
        .when(prefixed_value.startswith("["), "array")
        .when(prefixed_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
