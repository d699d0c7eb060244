"""Tests for embedding deduplication and top-k search against brute-force references."""

import math

import numpy as np
import pytest

from shoptrail.llm import plans, plans_sql
from shoptrail.llm.embedding_dedup import (
    find_pairs_above_threshold,
    compute_principal_axes,
    group_similar_embeddings,
)
from shoptrail.llm.search import find_top_k_matches
from shoptrail.llm.tables import read_table
from tests.comparison import assert_tables_equal, to_sorted_tuples
from tests.llm.corpus import EMBEDDING_SCHEMA, run_sql, table, write_table

pytestmark = pytest.mark.usefixtures("few_partitions")

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


@pytest.fixture
def clusters_dir(spark, tmp_path) -> str:
    """Write embedding clusters with cosine similarities on both sides of the threshold.

    Also includes a heavily duplicated vector and invalid vectors (null, zero or non-finite).
    """
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(12, 16))
    vectors = (
        centroids[rng.integers(12, size=300)] + rng.normal(0, 0.3, (300, 16))
    ).tolist()
    vectors += [vectors[0]] * 100 + [None, [0.0] * 16] * 4
    vectors += [
        [invalid, *vectors[0][1:]]
        for invalid in (None, math.nan, math.inf)
        for _ in range(4)
    ]
    labels = [(1, 1, 2, None)[i] for i in rng.integers(4, size=len(vectors))]
    ids = (10 * rng.permutation(len(vectors)) - 100).tolist()
    return write_table(
        tmp_path, "embeddings", EMBEDDING_SCHEMA, zip(ids, vectors, labels)
    )


@pytest.mark.parametrize("width", [1, 5, 64])
@pytest.mark.parametrize("bar", [-0.5, 0.6, 0.93])
def test_early_pruning_keeps_all_pairs_above_threshold(width, bar):
    vectors = np.random.default_rng(5).normal(size=(300, width)) / np.arange(
        1, width + 1
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right, dot_products = map(
        np.concatenate, zip(*find_pairs_above_threshold(vectors, vectors[:200], bar))
    )
    expected = vectors @ vectors[:200].T
    assert np.array_equal([left, right], np.nonzero(expected >= bar))
    assert dot_products == pytest.approx(expected[left, right])


def test_first_principal_axis_is_most_common_direction(spark):
    rows = [([0.0, 5.0, 0.0],), ([0.0, -1.0, 0.0],), ([0.0, 0.0, 90.0],)]
    axes = compute_principal_axes(table(spark, "vector array<double>", rows))
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_groups_match_reference_sql(spark, clusters_dir):
    expected = run_sql(plans_sql.EMBEDDING_GROUPS, clusters_dir)
    assert_tables_equal(plans.embedding_groups(spark, clusters_dir), expected)


@pytest.mark.usefixtures("small_groups_are_huge")
def test_groups_are_independent_of_block_size(spark, clusters_dir):
    groups_df = group_similar_embeddings(
        read_table(spark, clusters_dir, "embeddings"), block_rows=25
    )
    assert_tables_equal(groups_df, run_sql(plans_sql.EMBEDDING_GROUPS, clusters_dir))


def test_grouping_handles_threshold_boundary_and_edge_cases(spark):
    rows = [
        (1, [1, 0], 7),
        (1, [1, 0], 7),
        (2, [4, 3], 7),
        (3, [4, -3.001], 7),
        (4, [1, 0, 0], 7),
    ]
    rows += [(5, [], 7), (6, [3e38, 0], 8), (7, [1e-40, 0], 8), (None, [1, 0], 7)]
    groups_df = group_similar_embeddings(
        table(spark, EMBEDDING_SCHEMA, rows, "vector", "node"), threshold=0.8
    )
    assert to_sorted_tuples(groups_df, "vec_id", "n_links", "component_id") == [
        *((1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)),
        *((5, 0, 5), (6, 1, 6), (7, 1, 6), (None, 0, None)),
    ]


def test_nearest_embeddings_match_reference_sql(spark, clusters_dir, sample_dir):
    for data_dir in (clusters_dir, sample_dir):
        expected = run_sql(plans_sql.NEAREST_EMBEDDINGS, data_dir)
        assert_tables_equal(plans.nearest_embeddings(spark, data_dir), expected)


def test_breaks_ties_by_smallest_id_across_two_merge_levels(spark):
    vectors = np.random.default_rng(6).integers(-1, 2, (200, 3))
    df = table(
        spark, INTEGER_EMBEDDING_SCHEMA, enumerate(vectors.tolist()), "score", "shard"
    )
    expected = []
    for query_id in range(12):
        ranked = sorted(
            (-score, vec_id) for vec_id, score in enumerate(vectors @ vectors[query_id])
        )
        top_k = [
            (vec_id, -neg_score) for neg_score, vec_id in ranked if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, *match) for rank, match in enumerate(top_k, start=1)
        ]
    assert (
        to_sorted_tuples(
            find_top_k_matches(df.filter("vec_id < 12"), df, k=4, tile_rows=10)
        )
        == expected
    )


def test_scores_are_exact_beyond_double_precision_and_invalid_rows_are_skipped(spark):
    data = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (2, [0]),
        (3, [-(2**62)]),
        (4, []),
        (5, [1, None]),
    ]
    data = table(spark, INTEGER_EMBEDDING_SCHEMA, [*data, (6, None), (None, [1, 1])])
    assert to_sorted_tuples(
        find_top_k_matches(data.filter("vec_id = 1"), data, k=9),
        "rank",
        "vec_id",
        "score",
    ) == [
        (1, 2, 2**60 + 2),
        (2, 4, 0),
        (3, 3, 1 - 2**63),
    ]


@pytest.mark.parametrize("plan", [plans.embedding_groups, plans.nearest_embeddings])
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert (
        plan(spark, write_table(tmp_path, "embeddings", EMBEDDING_SCHEMA, [])).collect()
        == []
    )
