"""Tests for SuperMinHash and near-duplicate grouping against brute-force references."""

import random

import numpy as np
import pytest

from shoptrail.llm import plans, plans_sql
from shoptrail.llm.minhash import LSHConfig, find_near_duplicates, super_minhash
from shoptrail.llm.ragged import RaggedArray
from shoptrail.llm.words import GOLDEN_GAMMA, mix64
from tests.comparison import assert_tables_equal, to_sorted_tuples
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    table,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def make_random_sets(sizes: list[int]) -> RaggedArray:
    return RaggedArray.of_sizes(
        mix64(np.arange(1, sum(sizes) + 1, dtype=np.uint64)), np.array(sizes)
    )


def reference_minhash(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64 - 1] * size
    for element in elements:
        perm = list(range(size))
        draws = mix64(
            element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw >> 40) * (size - rank) >> 24)
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            signature[perm[rank]] = min(
                signature[perm[rank]], rank << 40 | draw % 2**40
            )
    return signature


@pytest.mark.parametrize("size", [1, 16, 300])
def test_early_termination_preserves_signature(size):
    sets = make_random_sets([3, 0, 1, 200, 40, 2])
    assert super_minhash(sets, size).tolist() == [
        reference_minhash(row, size) for row in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    full_sets = make_random_sets([20] * 2000)
    subsets = full_sets.heads(np.full(2000, 10))
    estimates = (super_minhash(full_sets, 128) == super_minhash(subsets, 128)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 128)


@pytest.mark.parametrize("size", [5, 500])
def test_pairs_at_threshold_share_lsh_bucket(size):
    full_sets = make_random_sets([size] * 1000)
    subsets = full_sets.heads(np.full(1000, size * 4 // 5))
    assert (
        (LSHConfig().buckets(full_sets) == LSHConfig().buckets(subsets))
        .any(axis=1)
        .all()
    )


def make_near_duplicate_documents() -> list[tuple[int, str | None]]:
    """Generate exact duplicates, and near-duplicates on both sides of the threshold.

    Also includes a chain of successive edits and documents that share a passage.
    """
    rng = random.Random(2)
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    texts = [original] * 20 + [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(60)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(3, 30))}" for _ in range(30)]
    texts.append(random_text(rng, 30_000))
    texts += [apply_random_edits(rng, texts[-1], 50), random_text(rng, 100)]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.usefixtures("small_groups_are_huge")
def test_sliced_groups_match_brute_force(spark):
    rows = make_near_duplicate_documents()
    shingle_sets = {doc_id: corpus.extract_shingles(text, 5) for doc_id, text in rows}
    roots = corpus.find_connected_components(shingle_sets, corpus.are_similar)
    expected = sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, *rows[:3], (None, "one")],
        "kept",
        "digest",
        "member",
    )
    assert to_sorted_tuples(find_near_duplicates(docs_df)) == [
        *expected,
        (None, 1, None, True),
    ]


def test_plan_matches_reference_sql(spark, tmp_path, sample_texts):
    rows = [*make_near_duplicate_documents(), *sorted(sample_texts.items())[:150]]
    data_dir = corpus.write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
    expected = corpus.run_sql(plans_sql.NEAR_DUPLICATE_GROUPS, data_dir)
    assert_tables_equal(plans.near_duplicate_groups(spark, data_dir), expected)
