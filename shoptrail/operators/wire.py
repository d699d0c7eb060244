"""Event wire format: each event is one flat JSON object, routed to one of four keyed topics.

All transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    from_json,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    NumericType,
    StructType,
    TimestampType,
)

from shoptrail.functions.clock import format_iso, parse_iso
from shoptrail.functions.columns import ColumnOrName, as_column, evaluate_once
from shoptrail.functions.events import null_if_empty, is_event_type
from shoptrail.functions.json_text import (
    STRICT_JSON_OPTIONS,
    parse_number,
    parse_json_strict,
    quote_floats,
    string_schema,
)
from shoptrail.schemas import (
    ADD_TO_CART,
    EVENT,
    PURCHASE,
    REMOVE_FROM_CART,
    SESSION_END,
    SESSION_START,
    TEXT,
    record,
)

ROUTING_COLUMNS = ("event_type", "session_id", "user_id")


def wire_name(column: str) -> str:
    """Return the JSON field name for an event column."""
    return "timestamp" if column == "ts" else column


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode a binary or string column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(as_column(payload).cast("string"))


def parse_wire_payload(
    df: DataFrame, payload_col: str, columns: Iterable[str]
) -> DataFrame:
    """Add a ``wire`` struct of ``columns`` as raw strings, null if the payload is not a JSON object.

    The struct is emitted by a generator, which blocks predicate pushdown, so each payload is
    parsed once no matter how often the result is referenced.
    """
    schema = record(
        **{wire_name(name): _to_string_schema(EVENT[name].dataType) for name in columns}
    )
    parsed = _parse_json_object(col("wire_text"), schema)
    with_text = df.withColumn(
        "wire_text", quote_floats(decode_utf8(payload_col), _collect_field_names(EVENT))
    )
    return with_text.select(*df.columns, explode_outer(array(parsed)).alias("wire"))


def cast_wire_field(column: str) -> Column:
    """Cast a ``wire`` field to its declared type, returning null if it is missing or invalid."""
    return _cast_value(col("wire")[wire_name(column)], EVENT[column].dataType)


def decode_events(
    df: DataFrame,
    payload_col: str,
    columns: Sequence[str] = EVENT.names,
    keep_wire: bool = False,
) -> DataFrame:
    """Parse a binary or string JSON column into typed event columns and a ``decoded`` flag.

    If the payload is not a single UTF-8 JSON object, all event columns are null. An invalid field
    nulls only that field. The parser skips fields not listed in ``columns``. Set ``keep_wire`` to
    also retain the raw field values in ``wire``.
    """
    passthrough_columns = [*df.columns, "wire"] if keep_wire else df.columns
    return parse_wire_payload(df, payload_col, columns).select(
        *passthrough_columns,
        col("wire").isNotNull().alias("decoded"),
        *(cast_wire_field(name).alias(name) for name in columns),
    )


def messages_to_feed(
    messages: DataFrame, columns: Sequence[str] = EVENT.names
) -> DataFrame:
    """Convert decodable topic messages to feed rows, using the broker timestamp as arrival time.

    ``delivery_id`` is the message's position in the log, regardless of which producer sent it.
    """
    delivery_columns = col("position").alias("delivery_id"), col("broker_ts").alias(
        "arrived_at"
    )
    return (
        decode_events(messages, "msg_value", columns)
        .filter("decoded")
        .select(*delivery_columns, *columns)
    )


def encode_event_json() -> Column:
    """Serialise the event columns as single-line JSON, omitting null fields."""
    fields = [format_iso(name) if name == "ts" else col(name) for name in EVENT.names]
    event = F.struct(
        *(field.alias(wire_name(name)) for field, name in zip(fields, EVENT.names))
    )
    return to_json(event, {"ignoreNullFields": "true"})


def route_events(events: DataFrame) -> DataFrame:
    """Add each event's ``topic`` and ``msg_key``.

    Session starts and ends are keyed by session, all other events by user. Event types without a
    dedicated topic go to ``page_views``. Empty keys become null.
    """
    is_session_boundary = is_event_type(SESSION_START, SESSION_END)
    topic = (
        when(is_event_type(ADD_TO_CART, REMOVE_FROM_CART), "cart_events")
        .when(is_event_type(PURCHASE), "purchases")
        .when(is_session_boundary, "sessions")
        .otherwise("page_views")
    )
    key = coalesce(when(is_session_boundary, col("session_id")), "user_id")
    return events.withColumns(
        {"topic": topic, "msg_key": null_if_empty(key).cast("binary")}
    )


def _collect_field_names(data_type: DataType) -> set[str]:
    match data_type:
        case StructType():
            nested_names = (
                name
                for field in data_type
                for name in _collect_field_names(field.dataType)
            )
            return {*data_type.names, *nested_names}
        case ArrayType():
            return _collect_field_names(data_type.elementType)
    return set()


def _to_string_schema(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return string_schema(data_type.names)
        case ArrayType():
            return ArrayType(TEXT)
    return TEXT


def _parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object in one pass, or each nested field separately on a type mismatch."""
    nested_fields = [field for field in schema if field.dataType != TEXT]

    def parse_nested_fields(struct: Column) -> Column:
        for field in nested_fields:
            struct = struct.withField(
                field.name, parse_json_strict(text, StructType([field]))[field.name]
            )
        return struct

    parsed = parse_json_strict(text, schema)
    if not nested_fields:
        return parsed
    return coalesce(
        parsed,
        evaluate_once(
            parse_json_strict(text, string_schema(schema.names)), parse_nested_fields
        ),
    )


def _cast_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            fields = (
                _cast_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return transform(
                value, lambda text: _cast_element(text, data_type.elementType)
            )
        case TimestampType():
            return parse_iso(value)
        case BooleanType():
            return when(value.isin("true", "false"), value == "true")
        case DoubleType():
            return value.try_cast(data_type)
        case NumericType():
            return parse_number(value, data_type)
    return value


def _cast_element(text: Column, element_type: StructType) -> Column:
    fields = when(
        text.startswith("{"),
        from_json(text, _to_string_schema(element_type), STRICT_JSON_OPTIONS),
    )
    return evaluate_once(fields, lambda parsed: _cast_value(parsed, element_type))
