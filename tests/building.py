"""Build test tables from Python rows. Timestamps are UTC, and missing columns are null."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.schemas import EVENT
from shoptrail.sources.datasets import TABLES, get_table_path

NOON = datetime(2025, 4, 13, 12)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet_file(
    path: Path | str, schema: StructType, rows: Iterable[dict]
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name, schema in TABLES.items():
        write_parquet_file(get_table_path(folder, name), schema, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from a data directory as dictionaries with timezone-naive timestamps."""
    schema = to_arrow_schema(TABLES[name], timestamp_utc=False)
    return (
        pq.read_table(get_table_path(data_dir, name))
        .select(schema.names)
        .cast(schema)
        .to_pylist()
    )


def delivery(
    number: int, event_type: str | None, at: datetime = NOON, **fields
) -> dict:
    """Build a complete event in the default session, with arrival time equal to event time."""
    envelope = {
        "event_id": f"e{number:03d}",
        "session_id": "s1",
        "user_id": "u1",
        "ts": at,
    }
    return (
        {"delivery_id": number, "arrived_at": at, "event_type": event_type}
        | envelope
        | fields
    )


def stored(event: dict, loaded_at: datetime = NOON) -> dict:
    """Convert a delivery to a history table row."""
    history_fields = {
        "exit_reason": event.get("reason"),
        "ingestion_timestamp": loaded_at,
    }
    return event | (event.get("location") or {}) | history_fields


def wire_text(event: dict, **changes) -> str:
    """Serialize a delivery as a line of JSON."""
    fields = {name: event[name] for name in EVENT.names if event.get(name) is not None}
    if "ts" in fields:
        fields["timestamp"] = fields.pop("ts").isoformat()
    return json.dumps(fields | changes, default=float)


def message(
    offset: int, body: str | bytes | None, at: datetime = NOON, **fields
) -> dict:
    value = body.encode() if isinstance(body, str) else body
    metadata = {
        "topic": "page_views",
        "msg_partition": 0,
        "msg_offset": offset,
        "broker_ts": at,
    }
    return metadata | {"msg_value": value} | fields
