"""Dashboard state: five metric keys with TTLs, their defaults, and derived metrics and panels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    map_values,
    posexplode,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from shoptrail.functions.arithmetic import coalesce_zero, percent, integer_divide
from shoptrail.functions.clock import (
    HOUR,
    SECOND,
    timestamp_lit,
    to_micros,
    micros_between,
    period_start,
)
from shoptrail.functions.columns import alias_columns
from shoptrail.functions.json_text import parse_number, parse_json_strict, string_schema
from shoptrail.functions.text import format_dollars
from shoptrail.operators import sequences
from shoptrail.operators.funnels import CONVERSION_TARGET_PCT, dashboard_funnel
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.traffic import compute_event_type_shares
from shoptrail.schemas import (
    DOUBLE,
    FUNNEL_TYPES,
    LONG,
    METRIC_PREFIX,
    PRODUCT_VIEW,
    PURCHASE,
    SESSION_START,
    TEXT,
    record,
)

# Keys read by the dashboard, with the defaults used when a value is missing, empty or expired.
DEFAULT_VALUES = {
    "active_users": "0",
    "events_per_second": "0",
    "revenue_last_minute": "0",
    "top_products": "[]",
    "event_types": "{}",
}


def get_values_per_refresh(
    writes: DataFrame, start: datetime, end: datetime, interval: timedelta = 2 * SECOND
) -> DataFrame:
    """Return the raw values at every refresh from ``start`` through ``end``, one column per key.

    Each refresh uses the highest ``write_id`` with a ``metric_time`` at or before it. Writes are
    assigned to the first refresh at which they are visible and forward-filled, avoiding a range
    join.
    """
    num_refreshes = (end - start) // interval + 1
    offset_micros = greatest(
        micros_between(timestamp_lit(start), "metric_time"), lit(0)
    )
    refresh_index = integer_divide(
        offset_micros + to_micros(interval) - 1, to_micros(interval)
    )
    refresh_at = timestamp_micros(
        unix_micros(timestamp_lit(start)) + col("id") * to_micros(interval)
    )
    latest_writes = (
        writes.withColumn("id", refresh_index)
        .filter(col("id") < num_refreshes)
        .unionByName(writes.sparkSession.range(num_refreshes), allowMissingColumns=True)
        .groupBy(refresh_at.alias("refresh_at"))
        .agg(*map(_latest_write, DEFAULT_VALUES))
    )
    window = SkewAwareWindow.in_periods(
        latest_writes, "refresh_at", period_start("refresh_at", HOUR)
    )
    forward_filled = window.through(
        **{key: sequences.max_aggregator(key) for key in DEFAULT_VALUES}
    )
    return _apply_ttl(forward_filled.rows)


def get_values_as_of(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``get_values_per_refresh`` row for a single refresh at ``as_of``."""
    latest_writes = writes.filter(col("metric_time") <= timestamp_lit(as_of)).agg(
        timestamp_lit(as_of).alias("refresh_at"), *map(_latest_write, DEFAULT_VALUES)
    )
    return _apply_ttl(latest_writes)


def get_headline_metrics(values: DataFrame) -> DataFrame:
    """Return headline metrics per refresh. A malformed value nulls all of them and fails ``ok``."""
    counts = col("stage_counts")
    purchases = coalesce_zero(counts[PURCHASE])

    def conversion_pct(denominator: Column) -> Column:
        return when(denominator > 0, percent(purchases, denominator)).otherwise(0.0)

    metrics = {
        "active_users": col("active_users"),
        "events_per_second": col("events_per_second"),
        "revenue_last_minute": col("revenue_last_minute"),
        "revenue_text": format_dollars("revenue_last_minute"),
        "top_product": _parse_product(get("top_products", 0))["name"],
        "view_conversion": conversion_pct(coalesce(counts[PRODUCT_VIEW], lit(1))),
        "overall_conversion": conversion_pct(counts[SESSION_START]),
        "target_met": conversion_pct(counts[SESSION_START]) >= CONVERSION_TARGET_PCT,
    }
    valid_metrics = {name: when(col("ok"), metric) for name, metric in metrics.items()}
    return _parse_values(values).select(
        "refresh_at", "ok", *alias_columns(valid_metrics)
    )


def build_panels(snapshot: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """Build the three chart DataFrames for one refresh. All are empty if any value is malformed.

    The panels are the top ``n`` products, the count and share of each event type, and the funnel
    with its drop-offs. The funnel is empty when there are no event type counts.
    """
    values = _parse_values(snapshot).filter("ok")
    product = _parse_product(col("entry"))
    entries = values.select(
        posexplode(F.slice("top_products", 1, n)).alias("place", "entry")
    )
    type_counts = values.select(
        explode("event_types").alias("event_type", "event_count")
    )
    stages = {
        stage: coalesce_zero(col("stage_counts")[stage]) for stage in FUNNEL_TYPES
    }
    return {
        "top_products": entries.select(
            (col("place") + 1).alias("rank"),
            product["name"].alias("product_name"),
            parse_number(product["count"], LONG).alias("views"),
        ),
        "event_types": compute_event_type_shares(type_counts),
        "funnel": dashboard_funnel(
            values.filter(size("event_types") > 0).select(*alias_columns(stages))
        ),
    }


def _latest_write(key: str) -> Column:
    ttl_micros = col("ttl_seconds").cast("bigint") * to_micros(SECOND)
    write = struct(
        "write_id",
        "metric_value",
        (unix_micros("metric_time") + ttl_micros).alias("end"),
    )
    return F.max(when(col("metric_key") == METRIC_PREFIX + key, write)).alias(key)


def _apply_ttl(latest_writes: DataFrame) -> DataFrame:
    def value_or_default(write: Column, default: str) -> Column:
        is_unexpired = write["end"].isNull() | (
            write["end"] > unix_micros("refresh_at")
        )
        value = write["metric_value"]
        return when(is_unexpired & (value != ""), value).otherwise(default)

    values = {
        key: value_or_default(col(key), default)
        for key, default in DEFAULT_VALUES.items()
    }
    return latest_writes.select("refresh_at", *alias_columns(values))


def _parse_values(values: DataFrame) -> DataFrame:
    parsed_cols = {
        "active_users": col("active_users").try_cast(LONG),
        "events_per_second": parse_number(col("events_per_second"), DOUBLE),
        "revenue_last_minute": parse_number(col("revenue_last_minute"), DOUBLE),
        "top_products": parse_json_strict(col("top_products"), ArrayType(TEXT)),
        "event_types": parse_json_strict(col("event_types"), MapType(TEXT, LONG)),
    }
    stage_counts = from_json("event_types", record(**dict.fromkeys(FUNNEL_TYPES, LONG)))
    is_valid = forall(map_values("event_types"), isnotnull)
    for key in parsed_cols:
        is_valid &= col(key).isNotNull()
    return values.withColumns({"stage_counts": stage_counts, **parsed_cols}).withColumn(
        "ok", is_valid
    )


def _parse_product(entry: Column) -> Column:
    return from_json(entry, string_schema(["name", "count"]))
