"""Tests that splitting hot keys reduces partition skew without changing results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, spark_partition_id

from shoptrail.operators import affinity, journeys, sequences
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.operators.skew import find_hot_keys, salted_lookup_join
from shoptrail.plans import sql
from shoptrail.runtime import session_settings
from shoptrail.schemas import TEXT, record
from shoptrail.sources.datasets import read_history
from tests.building import make_dataframe
from tests.comparison import assert_tables_equal, run_sql, to_sorted_tuples

ROWS = 45_000


@pytest.fixture(params=["'guest'", "string(null)"])
def skewed(spark, request):
    key_expr = f"if(id % 3 = 0, {request.param}, string(id % 1000)) AS key"
    return spark.range(0, ROWS, 1, 8).selectExpr(
        key_expr, "id", "nullif(hash(id) % 7, 0) AS value"
    )


@pytest.fixture
def plain_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def get_max_partition_size(df) -> int:
    return max(
        Counter(df.withColumn("task", spark_partition_id()).toArrow()["task"]).values()
    )


def test_find_hot_keys_detects_only_skewed_key(skewed):
    assert skewed.filter(find_hot_keys(skewed, ["key"])).count() == ROWS // 3
    assert find_hot_keys(skewed, ["id"]) is None
    assert find_hot_keys(skewed.limit(0), ["key"]) is None


@pytest.mark.usefixtures("plain_shuffles")
def test_skew_aware_window_matches_standard_window_and_reduces_skew(skewed):
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumns(
        {
            "previous": last("value", True).over(preceding),
            "low": F.min("value").over(preceding),
        }
    ).withColumn("total", F.sum("previous").over(window))
    actual = (
        SkewAwareWindow.of(skewed, ["key"], ["id"])
        .before(
            previous=sequences.last_aggregator("value"),
            low=sequences.min_aggregator("value"),
        )
        .through(total=sequences.sum_aggregator("previous"))
    )
    assert_tables_equal(actual.rows, expected)
    assert (
        get_max_partition_size(actual.rows)
        < ROWS / 3
        < get_max_partition_size(expected)
    )


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_and_reduces_skew(spark, skewed, how):
    labels = [
        {"key": key, "label": f"for {key}"} for key in ("guest", "7", None, "absent")
    ]
    lookup_df = make_dataframe(spark, record(key=TEXT, label=TEXT), labels)
    joined_df = salted_lookup_join(skewed, lookup_df, ["key"], how)
    assert_tables_equal(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < ROWS / 3


def test_cooccurrence_counts_include_pairs_across_tiles(spark):
    rng = Random(1)
    baskets = [
        rng.choices("abcdefghijklmnopq", k=size) for size in (1, 2, 3, 4, 9, 60, 60)
    ]
    rows = [
        {"order": str(i), "product_id": p}
        for i, basket in enumerate(baskets)
        for p in basket
    ]
    order_lines_df = make_dataframe(spark, record(order=TEXT, product_id=TEXT), rows)
    tiles_df = affinity.build_basket_tiles(order_lines_df, "order", tile_size=3)
    pairs = to_sorted_tuples(
        affinity.count_cooccurrences(tiles_df), "product_a", "product_b", "baskets_both"
    )
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    assert pairs == sorted((*pair, count) for pair, count in expected.items())


@pytest.mark.parametrize("piece_length", [5, 40])
def test_chunked_top_paths_match_reference_sql(spark, sample_dir, piece_length):
    paths_df = journeys.get_top_paths(
        read_history(spark, sample_dir), piece_length=piece_length
    )
    assert_tables_equal(paths_df, run_sql(sql.load("top_session_paths"), sample_dir))
