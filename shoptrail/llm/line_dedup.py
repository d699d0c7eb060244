"""Corpus-wide removal of exact and near-duplicate lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from shoptrail.functions.columns import evaluate_once
from shoptrail.llm.prefix_filter import (
    PrefixFilter,
    build_candidate_buckets,
    estimate_token_frequency_bins,
)
from shoptrail.llm.ragged import RaggedArray, concat_ranges
from shoptrail.llm.tables import Workspace, deduplicate_by_id, materialise
from shoptrail.llm.tasks import BatchIterator, Columns, map_batches, split_text_batches
from shoptrail.llm.verification import (
    ComparisonConfig,
    Neighbourhoods,
    Pairs,
    exact_threshold,
    assign_buckets_to_hubs,
)
from shoptrail.llm.words import hash_words
from shoptrail.operators.skew import get_hot_key_threshold

DEFAULT_COUNTERS = 1 << 20

_NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Remove lines whose word set has Jaccard similarity >= ``threshold`` with an earlier line's.

    Lines end at ``\\n`` and are ordered by ``doc_id`` and then by position. The earlier line counts
    even if it is itself removed. The similarity join is exact: every pair is found and verified.
    ``counters`` is the size in bytes of the broadcast table that orders words by frequency.

    Returns every row with its other columns, the cleaned ``text``, and ``removed_lines``, the
    zero-based positions of the removed lines; an input column of that name is replaced. Blank
    lines, null texts and rows with a null id are unchanged. Rows that share an id are deduplicated
    to the greatest text. Lines are never truncated. Empty input produces empty output.
    """
    row = col("row").withField("removed_lines", col("removed"))
    return (
        _remove_duplicate_lines(docs, threshold, counters)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Like ``dedup_lines``, but adds no column and drops documents left blank by deduplication."""
    has_words = col("row.text").rlike(_NON_BLANK_PATTERN)
    cleaned = _remove_duplicate_lines(docs, threshold, counters)
    return cleaned.filter((size("removed") == 0) | has_words).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, threshold: float, counters: int
) -> DataFrame:
    """Return each input ``row`` with its cleaned text, and the ``removed`` line numbers."""
    prefix_filter = PrefixFilter(
        exact_threshold(threshold), get_hot_key_threshold(docs.sparkSession)
    )
    docs = deduplicate_by_id(docs, "doc_id", "text")
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        first_occurrences = workspace.keep(
            _get_first_occurrences(texts, prefix_filter, counters)
        )
        buckets = workspace.keep(
            build_candidate_buckets(first_occurrences, prefix_filter)
        )
        members = _with_line_text(assign_buckets_to_hubs(buckets, workspace), texts)
        comparison = ComparisonConfig(
            _word_sets, prefix_filter.threshold, _first_match_per_line
        )
        duplicates = _find_duplicate_lines(
            Neighbourhoods(members, comparison, workspace), workspace
        )
        retained_lines = materialise(
            _get_retained_lines(first_occurrences, duplicates), "surviving-lines"
        )

    # Line numbers compress so well that Spark would broadcast a table of unknown size in memory.
    retained_lines = retained_lines.hint("shuffle_hash")
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        retained_lines, "doc_id", "left"
    )
    # A generator makes Spark clean each text only once, however its fields are used downstream.
    cleaned = joined.select(
        "row", inline(array(evaluate_once(split("row.text", "\n"), _cut)))
    )
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row"), "removed"
    )


def _get_first_occurrences(
    texts: DataFrame, prefix_filter: PrefixFilter, counters: int
) -> DataFrame:
    """Return the first occurrence of each distinct non-blank line, with prefix filter features."""
    frequency_bins = texts.sparkSession.sparkContext.broadcast(
        estimate_token_frequency_bins(texts, counters)
    )

    def extract_features(batches: BatchIterator) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            lines_per_doc = pc.split_pattern(batch["text"], "\n")
            lines = lines_per_doc.flatten()
            tokens = hash_words(lines)
            non_blank_rows = np.flatnonzero(tokens.sizes)
            contents = (
                lines.take(non_blank_rows)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            tokens = RaggedArray.of_sizes(tokens.values, tokens.sizes[non_blank_rows])
            yield (
                [xxhash.xxh3_128_digest(content) for content in contents],
                batch["doc_id"].take(
                    lines_per_doc.value_parent_indices().take(non_blank_rows)
                ),
                concat_ranges(0, lines_per_doc.value_lengths().to_numpy())[
                    non_blank_rows
                ],
                *prefix_filter.describe(tokens, frequency_bins.value),
            )

    feature_schema = "size int, prefix array<int>, rare int, bitmap array<long>"
    lines = map_batches(
        texts,
        extract_features,
        f"digest binary, doc_id long, line int, {feature_schema}",
    )
    first = F.min(struct(*lines.columns[1:]))
    return lines.groupBy("digest").agg(first.alias("first")).select("first.*")


def _with_line_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member line's text, splitting a document once for all its members."""

    def attach_text(lines: Column) -> Column:
        return transform("wanted", lambda x: x.withField("text", lines[x.member.line]))

    members_by_doc = members.groupBy("member.doc_id").agg(
        collect_list(struct("hub", "member")).alias("wanted")
    )
    joined = texts.join(members_by_doc.hint("shuffle_hash"), "doc_id")
    return joined.select(inline(evaluate_once(split("text", "\n"), attach_text)))


def _word_sets(lines: pa.Array) -> RaggedArray:
    return hash_words(lines).distinct()


def _first_match_per_line(later: np.ndarray, earlier: np.ndarray) -> Pairs:
    lines, first_indices = np.unique(later, return_index=True)
    return lines, earlier[first_indices]


def _find_duplicate_lines(
    neighbourhoods: Neighbourhoods, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id`` and ``line`` for lines similar to an earlier line. Rows may repeat."""
    links = workspace.keep(neighbourhoods.compare_within_slices())
    if neighbourhoods.has_slices:
        matched = links.select(col("node").alias("member"))
        unmatched = neighbourhoods.sliced_members().join(matched, "member", "left_anti")
        links = links.unionByName(neighbourhoods.compare_with_all(unmatched))
    return links.select("node.*")


def _get_retained_lines(
    first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the numbers of the non-blank lines to retain in each document."""
    combined = first_occurrences.select(
        "doc_id", col("line").alias("first")
    ).unionByName(
        duplicates.withColumnRenamed("line", "matched"), allowMissingColumns=True
    )
    retained = array_except(collect_list("first"), collect_set("matched"))
    return combined.groupBy("doc_id").agg(retained.alias("survivors"))


def _cut(lines: Column) -> Column:
    """Return a struct of the cleaned ``text`` and the ``removed`` line numbers."""
    empty_array = array().cast("array<int>")
    line_numbers = when(lines.isNotNull(), sequence(lit(0), size(lines) - 1))
    removal_candidates = array_except(line_numbers, coalesce("survivors", empty_array))
    removed = F.filter(removal_candidates, lambda i: lines[i].rlike(_NON_BLANK_PATTERN))

    def remove_lines(to_remove: Column) -> Column:
        retained = transform(array_except(line_numbers, to_remove), lambda i: lines[i])
        return struct(
            array_join(retained, "\n").alias("text"), to_remove.alias("removed")
        )

    return evaluate_once(
        coalesce(when(col("doc_id").isNotNull(), removed), empty_array), remove_lines
    )
