"""String helpers for display formatting and normalising user input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    format_number,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from shoptrail.functions.columns import ColumnOrName

_WORD_OR_SEPARATOR_PATTERN = r"(\p{L}+|\P{L}+)"


def display_label(name: ColumnOrName) -> Column:
    """Format ``add_to_cart`` as ``Add To Cart``, treating each run of letters as a word."""
    parts = regexp_extract_all(
        replace(name, lit("_"), lit(" ")), lit(_WORD_OR_SEPARATOR_PATTERN)
    )
    return array_join(transform(parts, _capitalise), "")


def _capitalise(part: Column) -> Column:
    word = concat(upper(left(part, lit(1))), lower(substr(part, lit(2))))
    return when(part.rlike(r"\p{L}"), word).otherwise(part)


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount as ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))


def normalise_search_query(query: ColumnOrName) -> Column:
    """Lowercase a search query, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(query), r"[ \t\r\n]+", " "))


def order_number(key: ColumnOrName) -> Column:
    """Build an order id that is stable across reruns: ``ORD-`` plus 12 hex digits of the key's hash."""
    return concat(lit("ORD-"), F.hex(unhex(substring(sha2(key, 256), 1, 12))))
