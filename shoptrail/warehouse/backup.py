"""Dump a warehouse to portable, self-contained text files and restore it in another location.

A dump has one directory of UTF-8 JSON Lines per table. Timestamps are stored as epoch microseconds
and dates as epoch days, making them independent of calendar and time zone. ``manifest.json`` holds
all definitions and each table's row count and checksum. It is written last, so a dump without it
is incomplete.
"""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    struct,
    timestamp_micros,
    to_json,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.functions.arithmetic import sum_or_zero
from shoptrail.runtime import get_parallelism, session_settings, run_concurrently
from shoptrail.schemas import DATE, LONG, TEXT, TIMESTAMP, record
from shoptrail.sources.storage import StoragePath
from shoptrail.sources.tables import ParquetTable, create_empty_df, create_small_df
from shoptrail.warehouse import views
from shoptrail.warehouse.catalog import HISTORY_TABLE, TABLES, Warehouse

_MANIFEST_FILE = "manifest.json"
_DATABASE_PLACEHOLDER = "${database}"
_TO_EPOCH = {TIMESTAMP: unix_micros, DATE: unix_date}
_FROM_EPOCH = {TIMESTAMP: timestamp_micros, DATE: date_from_unix_date}
_REPORT_SCHEMA = record(table_name=TEXT, row_count=LONG)
# Files pack unevenly into splits, so target half a shuffle partition to keep each below a full one.
_SPLITS_PER_PARTITION = 2


def dump_warehouse(
    warehouse: Warehouse, target: StoragePath, today: date | None = None
) -> DataFrame:
    """Write all tables and definitions under ``target`` and return each table's row count.

    Views are pinned to ``today`` if given, and otherwise use the current date. A completed dump is
    never overwritten. Must not run concurrently with a load or refresh.
    """
    if is_complete_dump(target):
        raise ValueError(f"{target.path} already holds a dump")
    attempt_id = f"rows-{uuid.uuid4().hex}"

    def dump_table(name: str) -> dict:
        layout = TABLES[name]
        df = warehouse.table(name).read()
        df = _convert_columns(df, df.schema, _TO_EPOCH)
        observation = Observation()
        # Observe in the write stage so that retried tasks are counted only once.
        df.observe(observation, *_totals(_row_as_json())).write.json(
            (target / attempt_id / name).path
        )
        definition = layout._replace(schema=layout.schema.jsonValue())._asdict()
        return (
            {"table_name": name, "folder": f"{attempt_id}/{name}"}
            | definition
            | observation.get
        )

    manifest = {
        "id": attempt_id,
        "tables": run_concurrently(
            warehouse.spark, [partial(dump_table, name) for name in TABLES]
        ),
        "sql": views.build_sql_definitions(
            f"{_DATABASE_PLACEHOLDER}.{HISTORY_TABLE}", today
        ),
    }
    (target / _MANIFEST_FILE).write_note(manifest)
    return create_small_df(warehouse.spark, _REPORT_SCHEMA, manifest["tables"])


def is_complete_dump(path: StoragePath) -> bool:
    """Return whether ``path`` contains a completed dump."""
    return (path / _MANIFEST_FILE).exists()


def restore_warehouse(source: StoragePath, warehouse: Warehouse) -> DataFrame:
    """Restore a dump into an empty location and return each table's row count.

    Nothing is written unless every table in the dump passes verification. Restoring the same dump
    again, including after a failure, skips tables that are already fully restored. The dump's SQL
    is executed, so the dump must come from a trusted source.
    """
    if not is_complete_dump(source):
        raise ValueError(f"{source.path} holds no complete dump")
    manifest = (source / _MANIFEST_FILE).read_note()
    spark = warehouse.spark
    warehouse_dir = StoragePath(spark, warehouse.location)
    progress_dir = warehouse_dir / "_restored" / manifest["id"]

    def read_dumped_table(entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        folder = source / entry["folder"]
        df = _convert_columns(create_empty_df(spark, schema), schema, _TO_EPOCH)
        if folder.exists():
            df = spark.read.json(folder.path, df.schema, encoding="UTF-8", lineSep="\n")
        return _convert_columns(df, schema, _FROM_EPOCH)

    def verify_rows(entry: dict, df: DataFrame, error_message: str) -> None:
        if not _matches_manifest_entry(
            entry, _convert_columns(df, df.schema, _TO_EPOCH).select(_row_as_json())
        ):
            raise ValueError(f"{entry['table_name']} {error_message}")

    def verify_dumped_table(entry: dict) -> None:
        # Skip parsing if the schema is current and the raw lines match the manifest.
        # Otherwise parse the lines, as they may still decode to the expected rows.
        folder = source / entry["folder"]
        schema_matches = (
            entry["schema"] == TABLES[entry["table_name"]].schema.jsonValue()
        )
        if not (
            schema_matches
            and folder.exists()
            and _matches_manifest_entry(entry, spark.read.text(folder.path))
        ):
            verify_rows(
                entry, read_dumped_table(entry), "is incomplete or damaged in the dump"
            )

    def restore_table(entry: dict) -> None:
        name = entry["table_name"]
        df = read_dumped_table(entry)
        layout = df.schema, entry["sorted_by"], entry["dated_by"]
        table = ParquetTable(
            warehouse_dir / name, *layout, f"{warehouse.database}.{name}"
        )
        if not (progress_dir / name).exists():
            table.replace(df, clustered=True)
            verify_rows(entry, table.read(), "differs from its dump after the restore")
            (progress_dir / name).make_folder()
        table.register()

    table_entries = manifest["tables"]
    if (
        unknown_tables := {entry["table_name"] for entry in table_entries}
        - TABLES.keys()
    ):
        raise ValueError(
            f"A warehouse has no table {', '.join(sorted(unknown_tables))}"
        )
    if warehouse_dir.names() and not progress_dir.exists():
        raise ValueError(f"{warehouse_dir.path} is not empty")
    run_concurrently(
        spark, [partial(verify_dumped_table, entry) for entry in table_entries]
    )
    progress_dir.make_folder()
    warehouse.create_database()
    # Each task sorts its input split, so the split size determines its memory usage.
    num_splits = _SPLITS_PER_PARTITION * get_parallelism(spark)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": str(num_splits)}):
        run_concurrently(
            spark, [partial(restore_table, entry) for entry in table_entries]
        )
    for object_type, name, body in manifest["sql"]:
        body = body.replace(_DATABASE_PLACEHOLDER, warehouse.database)
        views.create_or_replace_sql_object(
            spark, object_type, name, body, warehouse.database
        )
    return create_small_df(spark, _REPORT_SCHEMA, table_entries)


def _convert_columns(df: DataFrame, schema: StructType, converters: dict) -> DataFrame:
    fields_to_convert = [field for field in schema if field.dataType in converters]
    return df.withColumns(
        {
            field.name: converters[field.dataType](field.name)
            for field in fields_to_convert
        }
    )


def _row_as_json() -> Column:
    """Serialize the whole row in the same format as the JSON writer."""
    return to_json(struct("*"))


def _totals(line: Column) -> list[Column]:
    """Return aggregate expressions for the line count and an order-independent checksum."""
    checksum = sum_or_zero(xxhash64(line).cast("decimal(38)")).cast(TEXT)
    return [count("*").alias("row_count"), checksum.alias("checksum")]


def _compute_line_totals(lines_df: DataFrame) -> dict:
    return lines_df.toDF("line").agg(*_totals(col("line"))).first().asDict()


def _matches_manifest_entry(entry: dict, lines_df: DataFrame) -> bool:
    return _compute_line_totals(lines_df).items() <= entry.items()
