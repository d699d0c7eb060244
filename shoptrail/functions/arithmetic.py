"""Sum and division helpers that handle empty input and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.schemas import TOTAL


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group exactly, returning 0.00 if there are none."""
    return sum_or_zero(amount).cast(TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return safe_divide(as_column(numerator) * 100.0, denominator)


def rounded_ratio(numerator: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide by an integer count and round to two decimal places; null if the count is 0.

    Uses decimal division so that exact ties always round away from zero.
    """
    dividend = as_column(numerator).cast("decimal(24,2)")
    return try_divide(dividend, as_column(count).cast("decimal(19,0)")).cast(TOTAL)


def rounded_percent(numerator: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the percentage to two decimal places (ties away from zero); null if the count is 0."""
    return rounded_ratio(as_column(numerator) * 100, count)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full 64-bit range."""
    return call_function("div", as_column(dividend), lit(divisor))
