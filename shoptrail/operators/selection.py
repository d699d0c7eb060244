"""Filters that support predicate pushdown, and the default values assumed by live counters."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.functions.clock import (
    DAY,
    MICROSECOND,
    timestamp_lit,
    shift_timestamp,
    utc_date,
)
from shoptrail.functions.events import (
    is_non_empty,
    is_event_type,
    when_event_type,
    coalesce_unknown,
)
from shoptrail.schemas import MONEY, PRODUCT_VIEW, PURCHASE


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events whose type exactly matches one of ``event_types``."""
    return events.filter(is_event_type(*event_types))


def filter_has_user(events: DataFrame) -> DataFrame:
    """Return events whose user id is neither null nor empty."""
    return events.filter(is_non_empty("user_id"))


def filter_has_session(events: DataFrame) -> DataFrame:
    """Return events whose session id is neither null nor empty."""
    return events.filter(is_non_empty("session_id"))


def filter_has_product(events: DataFrame) -> DataFrame:
    """Return events with a non-null product id."""
    return filter_not_null(events, "product_id")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def filter_time_range(
    events: DataFrame,
    start: datetime | date | None = None,
    end: datetime | date | None = None,
) -> DataFrame:
    """Return events with ``start <= ts < end``; either bound may be omitted.

    The stored history table is partitioned by ``event_date``. When that column is present, it is
    also filtered to enable partition pruning.
    """
    is_partitioned = "event_date" in events.columns
    if start is not None:
        events = events.filter(col("ts") >= timestamp_lit(start))
        if is_partitioned:
            events = events.filter(col("event_date") >= utc_date(timestamp_lit(start)))
    if end is not None:
        events = events.filter(col("ts") < timestamp_lit(end))
        if is_partitioned:
            last_date = utc_date(shift_timestamp(timestamp_lit(end), -MICROSECOND))
            events = events.filter(col("event_date") <= last_date)
    return events


def filter_by_date(events: DataFrame, day: date) -> DataFrame:
    """Return events on the given UTC date."""
    return filter_time_range(events, day, day + DAY)


def filter_through_date(events: DataFrame, day: date) -> DataFrame:
    """Return events on or before the given UTC date."""
    return filter_time_range(events, end=day + DAY)


def filter_recent(events: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Return events with ``as_of - lookback <= ts <= as_of``."""
    return filter_time_range(events, as_of - lookback, as_of + MICROSECOND)


def fill_defaults(events: DataFrame) -> DataFrame:
    """Default event types to ``unknown``, viewed names to ``Unknown`` and purchase totals to 0."""
    zero_amount = lit(0).cast(MONEY)
    return events.withColumns(
        {
            "event_type": coalesce_unknown("event_type"),
            "product_name": coalesce(
                "product_name", when_event_type(PRODUCT_VIEW, lit("Unknown"))
            ),
            "total_amount": coalesce(
                "total_amount", when_event_type(PURCHASE, zero_amount)
            ),
        }
    )
