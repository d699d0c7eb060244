"""Tests for line deduplication against a brute-force pairwise comparison."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import plans, plans_sql, prefix_filter
from shoptrail.llm.line_dedup import dedup_lines
from shoptrail.llm.words import hash_words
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


def make_near_duplicate_lines() -> list[str]:
    """Generate clusters of lines whose similarity is near the threshold.

    Some line lengths fall at the boundaries where the bitmap size doubles.
    """
    rng, lines = random.Random(3), []
    for size, count in [
        (1, 5),
        (4, 9),
        (5, 9),
        (12, 60),
        (84, 12),
        (165, 8),
        (6000, 4),
    ]:
        original = random_text(rng, size, 10**6)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 5))
            for _ in range(count)
        ]
    lines += [random_text(rng, rng.randint(1, 9), 12) for _ in range(120)]
    rng.shuffle(lines)
    return lines


def make_documents() -> list[tuple[int, str | None]]:
    lines = make_near_duplicate_lines()
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    return list(enumerate(texts + EDGE_CASE_TEXTS * 2, start=-5))


def build_line_features(
    line_filter: prefix_filter.PrefixFilter, lines: list[str]
) -> pa.RecordBatch:
    """Build prefix filter features for each line using synthetic token frequencies.

    No token reaches a frequency of ten, and three in seven are treated as occurring once.
    """
    columns = line_filter.describe(
        hash_words(pa.array(lines)), np.arange(7, dtype=np.uint8)
    )
    line_ids = np.arange(len(lines))
    names = ["doc_id", "line", "size", "prefix", "rare", "bitmap"]
    return pa.record_batch([line_ids, line_ids, *columns], names)


@pytest.mark.parametrize("common_count", [10, 1, 0])
@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_filters_keep_all_similar_pairs_and_prune_most_others(
    threshold, common_count, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "_PAIRS_AT_ONCE", 1)
    lines = make_near_duplicate_lines()
    line_filter = prefix_filter.PrefixFilter(threshold, common_count)
    line_ids = np.arange(len(lines))
    buckets = [set() for _ in lines]
    for _, widths, postings in line_filter.post(
        1, [], [build_line_features(line_filter, lines)]
    ):
        candidate_ids, _, bucket_ids, _ = line_filter.search(
            pa.record_batch(dict(width=widths, postings=postings))
        )
        for line_id, bucket_id in zip(candidate_ids, bucket_ids):
            buckets[line_id].add(bucket_id)

    def jaccard(left: set, right: set) -> Fraction:
        overlap = len(left & right)
        return Fraction(overlap, len(left) + len(right) - overlap)

    token_sets = [set(line.split()) for line in lines]
    pairs = list(combinations(line_ids, 2))
    similar_pairs = {
        (a, b) for a, b in pairs if jaccard(token_sets[a], token_sets[b]) >= threshold
    }
    candidate_pairs = {(a, b) for a, b in pairs if buckets[a] & buckets[b]}
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(pairs) / 2


@pytest.mark.parametrize("common_count", [1, 0])
@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5)])
def test_line_shares_blocking_key_with_subset_missing_its_rarest_words(
    threshold, common_count
):
    vocabulary = [f"w{i}" for i in range(130)]
    hashes = dict(zip(vocabulary, hash_words(pa.array(vocabulary)).values.tolist()))
    vocabulary.sort(key=lambda word: (hashes[word] % 7, hashes[word]))
    line_filter = prefix_filter.PrefixFilter(threshold, common_count)
    for size in range(1, len(vocabulary) + 1):
        sizes = np.array([size, math.ceil(size * threshold)])
        lines = [" ".join(vocabulary[-count:]) for count in sizes]
        rows, keys, max_sizes = line_filter.keys(
            build_line_features(line_filter, lines)
        )
        size_mask = max_sizes >= sizes[1 - rows]
        assert {*keys[size_mask & (rows == 0)]} & {*keys[size_mask & (rows == 1)]}, size


def test_lines_with_only_common_words_produce_few_candidate_pairs():
    rng = random.Random(4)
    lines = [random_text(rng, 8, 2000) for _ in range(20_000)]

    def count_candidate_pairs(common_count: int) -> int:
        line_filter = prefix_filter.PrefixFilter(Fraction(4, 5), common_count)
        _, counts = np.unique(
            line_filter.keys(build_line_features(line_filter, lines))[1],
            return_counts=True,
        )
        return (counts * (counts - 1)).sum()

    assert (
        count_candidate_pairs(common_count=0)
        < count_candidate_pairs(common_count=10) / 100
    )


def test_removes_near_duplicate_lines_and_reports_their_indices(spark):
    rows = [
        (2, "a b c d e f\n\nE D C B A\nx y z\n"),
        (1, "a b c d\n\nkeep me\nkeep  me\r"),
        (3, "x y z"),
        (3, "x y z"),
        (4, None),
        (None, "keep me\nkeep me"),
    ]
    deduped_df = dedup_lines(
        table(spark, DOCUMENT_SCHEMA, rows, "row", "survivors", "removed_lines")
    )
    assert to_sorted_tuples(deduped_df) == [
        (1, "a b c d\n\nkeep me", "mine", "mine", [3]),
        (2, "a b c d e f\n\nx y z\n", "mine", "mine", [2]),
        (3, "", "mine", "mine", [0]),
        (4, None, "mine", "mine", []),
        (None, "keep me\nkeep me", "mine", "mine", []),
    ]


@pytest.mark.usefixtures("small_groups_are_huge")
def test_sliced_groups_match_reference_sql(spark, tmp_path, sample_texts):
    rows = make_documents() + [
        (1000 + doc_id, text) for doc_id, text in sorted(sample_texts.items())[:60]
    ]
    data_dir = corpus.write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
    expected = corpus.run_sql(plans_sql.DEDUPLICATED_LINES, data_dir)
    assert_tables_equal(plans.deduplicated_lines(spark, data_dir), expected)


@pytest.mark.usefixtures("small_groups_are_huge")
def test_deduplicates_lines_with_hot_prefix_token_across_slices(spark):
    rows = [(doc_id, "hot" + " " * doc_id) for doc_id in range(40)] + [(40, "cold")]
    deduped_df = dedup_lines(table(spark, DOCUMENT_SCHEMA, rows), counters=1).filter(
        "text != ''"
    )
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [(0, "hot"), (40, "cold")]
