"""Tests for large candidate groups of texts that share boilerplate but are not near-duplicates."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shoptrail.llm.minhash import LSHConfig
from shoptrail.llm.tables import Workspace
from shoptrail.llm.verification import ComparisonConfig, Neighbourhoods
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import are_similar, random_text, extract_shingles, table

pytestmark = pytest.mark.usefixtures("few_partitions", "small_groups_are_huge")


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark):
    rng = random.Random(5)
    boilerplate = random_text(rng, 30, 10**9)
    texts = [f"{boilerplate} {random_text(rng, 10, 10**9)}" for _ in range(60)]
    texts.append(f"{texts[7]} {random_text(rng, 10, 10**9)}")
    texts.append(f"{texts[8]} {random_text(rng, 11, 10**9)}")
    texts.append(f"{texts[9]} settled")
    rows = [(1, *row) for row in enumerate(texts)] + [
        (2, 3, texts[3]),
        (2, 4, texts[4]),
    ]
    members_df = table(spark, "hub long, member long, text string", rows)
    shingle_sets = [extract_shingles(text, 1) for text in texts]
    similar_pairs = [
        (b, a)
        for a, b in combinations(range(63), 2)
        if are_similar(shingle_sets[a], shingle_sets[b])
    ]

    config = ComparisonConfig(
        LSHConfig(1).shingle_sets, Fraction(4, 5), lambda *pairs: pairs
    )
    with Workspace(spark, "boilerplate") as workspace:
        neighbourhoods = Neighbourhoods(members_df, config, workspace)
        unmatched_df = members_df.filter("member != 62").drop("text")
        candidates = to_sorted_tuples(
            neighbourhoods.hopeful(unmatched_df), "hub", "member"
        )
        assert candidates == [(1, 9), (1, 60), (2, 3), (2, 4)]
        assert (
            sorted({*to_sorted_tuples(neighbourhoods.compare_with_all(unmatched_df))})
            == similar_pairs
        )
    assert similar_pairs == [(60, 7), (62, 9)]
