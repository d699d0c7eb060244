"""Helpers for building column lists and selecting rows within aggregations."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive value once however often it is referenced."""
    return get(transform(array(value), func), 0)


def stack_rows(rows: Iterable[tuple[ColumnOrName, ...]]) -> Column:
    """Generate one output row for each tuple of columns."""
    rows = list(rows)
    return stack(lit(len(rows)), *(column for row in rows for column in row))


def first_by(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Return the value, even if null, from the group's first ordered row matching ``where``."""
    return min_by(value, _ordering_key(order_by, where))


def last_by(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Return the value, even if null, from the group's last ordered row matching ``where``."""
    return max_by(value, _ordering_key(order_by, where))


def any_row(condition: Column) -> Column:
    """Return whether any row in the group matches the condition. Never null."""
    return count_if(condition) > 0


def _ordering_key(order_by: tuple[ColumnOrName, ...], where: Column | None) -> Column:
    sort_key = struct(*order_by)
    return sort_key if where is None else when(where, sort_key)
