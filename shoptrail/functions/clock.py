"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from shoptrail.functions.arithmetic import integer_divide
from shoptrail.functions.columns import ColumnOrName

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_NAIVE_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?\z"


def to_micros(span: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return span // MICROSECOND


def interval_text(span: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(span)} microseconds"


def timestamp_lit(value: datetime | date) -> Column:
    """Create a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(value - _EPOCH)))


def shift_timestamp(ts: ColumnOrName, span: timedelta) -> Column:
    """Add exactly ``span``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(ts) + to_micros(span))


def period_start(ts: ColumnOrName, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(unix_seconds(ts) / (DAY / SECOND)).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor(unix_seconds(ts) / (HOUR / SECOND)), lit(24)).cast("int")


def utc_week(ts: ColumnOrName) -> Column:
    """Return the start date (Monday) of the UTC week."""
    return trunc(utc_date(ts), "week")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from start to end, negative if end precedes start."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from start to end."""
    return micros_between(start, end) / to_micros(SECOND)


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Truncate the exact difference to seconds. Truncating the inputs first could be off by one."""
    return integer_divide(micros_between(start, end), to_micros(SECOND))


def parse_iso(text: Column) -> Column:
    """Parse a naive ISO datetime string as UTC; null for other formats and invalid dates."""
    suffix = when(length(text) == len("2000-01-01T00:00"), ":00Z").otherwise("Z")
    return when(
        text.rlike(_NAIVE_ISO_PATTERN), concat(text, suffix).try_cast("timestamp")
    )


def format_iso(ts: ColumnOrName) -> Column:
    """Format as a naive ISO string in UTC, with six fractional digits unless all are zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    text = replace(utc_ntz.cast("string"), lit(" "), lit("T"))
    padded = rpad(text, len("2000-01-01T00:00:00.000000"), "0")
    return when(unix_micros(ts) % to_micros(SECOND) == 0, text).otherwise(padded)
