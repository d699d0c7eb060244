"""Skew handling for hot keys, such as the guest account, a crawler session or a heavily reused id.

Aggregations need no special handling because partial aggregation runs before the shuffle. Joins
and windows would send all rows of a hot key to one task. This module salts joins, and
``sequences`` splits windows into slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail.runtime import fits_broadcast, get_parallelism

HOT_KEY_ROWS_SETTING = "spark.shoptrail.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Row count per key, where each key is a tuple of nullable strings.
KeyCounts = Mapping[tuple[str | None, ...], int]

_MIN_SAMPLES_PER_HOT_KEY = 100
_MIN_TASK_SHARES = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
    key_counts: KeyCounts | None = None,
) -> Column | None:
    """Return a predicate on the key columns that matches hot keys, or None if there are none.

    A key is hot if it has at least ``spark.shoptrail.hotKeyRows`` rows and at least one shuffle
    partition's share of the data, so the partition count bounds the number of hot keys. Counts are
    estimated from a sample, which affects load balancing but never the results. ``num_partitions``
    overrides the session's partition count. If ``key_counts`` is given, it must cover all keys, and
    ``df`` is not scanned.
    """
    spark = df.sparkSession
    min_rows = get_hot_key_threshold(spark)
    max_hot_keys = max(num_partitions or get_parallelism(spark), _MIN_TASK_SHARES)
    key_hash = xxhash64(*keys)
    if key_counts is not None:
        threshold = max(min_rows, sum(key_counts.values()) / max_hot_keys)
        hot_hashes = [
            xxhash64(*map(lit, key))
            for key, count in key_counts.items()
            if count >= threshold
        ]
        return key_hash.isin(hot_hashes) if hot_hashes else None
    fraction = min(1.0, _MIN_SAMPLES_PER_HOT_KEY / min_rows)
    sample_counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=1).rollup("key").count()
    )
    top_counts = dict(
        sample_counts.orderBy(desc("count"), "key").limit(max_hot_keys + 1).collect()
    )
    threshold = max(min_rows * fraction, top_counts.pop(None, 0) / max_hot_keys)
    hot_hashes = [key for key, count in top_counts.items() if count >= threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner, left, semi or anti join to a lookup table with one row per key, salting hot keys.

    Hot-key rows stay distributed, and their lookup row is replicated for each salt value. The salt
    is derived from the input partition id, so a retried task routes its rows the same way. ``df``
    is read twice; call ``checkpoint_reliably`` first if it is expensive to compute. Streaming
    DataFrames cannot be sampled and are joined without salting.
    """
    is_hot = None if df.isStreaming else find_hot_keys(df, keys)
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    num_salts = when(is_hot, get_parallelism(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_dimension(df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left join a stored dimension with one row per key: broadcast if it fits, otherwise salt."""
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), join_key, "left")
    return salted_lookup_join(df, dimension, [join_key])
