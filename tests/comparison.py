"""Compare a DataFrame with a DuckDB result or another DataFrame, ignoring row order."""

import math
from datetime import datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.sources.datasets import TABLES, get_table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return _sort_rows(to_records(df.select(*columns) if columns else df))


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    schemas = (
        actual.schema.simpleString(),
        from_arrow_schema(expected.schema).simpleString(),
    )
    assert schemas[0] == schemas[1], " is not ".join(schemas)
    for found, wanted in zip_longest(
        _sort_rows(to_records(actual)), _sort_rows(to_records(expected))
    ):
        assert (
            found and wanted and all(map(_is_close, found, wanted))
        ), f"{found} is not {wanted}"


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_rows(rows: list[dict]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return False, round(value, 6)
        return value is None, str(value) if isinstance(value, list | dict) else value

    return sorted(
        (tuple(row.values()) for row in rows), key=lambda row: tuple(map(sort_key, row))
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
