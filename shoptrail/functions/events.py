"""Predicates and aggregates over event rows."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from shoptrail.functions.arithmetic import money_sum
from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.schemas import PURCHASE, TOTAL


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types (case- and whitespace-sensitive)."""
    return col("event_type").isin(*event_types)


def is_non_empty(identifier: ColumnOrName) -> Column:
    """Return a filter predicate for ids that are neither null nor empty."""
    return as_column(identifier) != ""


def null_if_empty(identifier: ColumnOrName) -> Column:
    """Replace an empty id with null."""
    return when(is_non_empty(identifier), as_column(identifier))


def when_event_type(event_type: str, value: ColumnOrName) -> Column:
    """Return the value for events of the given type, and null otherwise."""
    return when(is_event_type(event_type), as_column(value))


def coalesce_unknown(text: ColumnOrName) -> Column:
    """Replace null with ``unknown``."""
    return coalesce(text, lit("unknown"))


def purchase_amount() -> Column:
    """Return the order total for purchases. Amounts on other event types are not revenue."""
    return when_event_type(PURCHASE, "total_amount")


def line_value(price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Multiply price by quantity, returning null if either is null."""
    return (as_column(price) * as_column(quantity)).cast(TOTAL)


def count_events(event_type: str) -> Column:
    """Count the events of the given type in a group."""
    return count_if(is_event_type(event_type))


def revenue() -> Column:
    """Sum the purchase totals in a group, returning 0.00 if there are none."""
    return money_sum(purchase_amount())
