"""Candidate generation for an exact Jaccard similarity join on lines.

Applies the prefix, length and positional filters of PPJoin (Xiao et al., 2008), an extended prefix
for lines of common words (Wang et al., 2012) and a bitmap filter (Sandes et al., 2017). None of
them ever rejects a pair that meets the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size, struct, when, xxhash64, zeroifnull

from shoptrail.llm.components import UnionFind
from shoptrail.llm.ragged import RaggedArray, concat_ranges
from shoptrail.llm.tasks import (
    BatchIterator,
    Columns,
    map_batches,
    map_groups,
    sum_over_tasks,
    split_text_batches,
)
from shoptrail.llm.words import mix64, hash_words
from shoptrail.runtime import get_parallelism

_FREQUENCY_BIN_BITS = 8
# A 64-bit bitmap covers up to this many tokens. Its width doubles with the token count, at most
# _MAX_BITMAP_DOUBLINGS times.
_TOKENS_PER_BITMAP_WORD = 80
_MAX_BITMAP_DOUBLINGS = 6
_POSTINGS_PER_SHARD = 250_000
_HOT_KEY_SAMPLE_HITS = 100
# Prefixes up to this length are indexed by token pair, giving at most 136 pair keys per line.
_PAIRED_PREFIX_LENGTH = 16
_PAIRS_AT_ONCE = 200_000
_CROWD = 8


def estimate_token_frequency_bins(docs: DataFrame, counters: int) -> np.ndarray:
    """Return a log-scale corpus frequency bin for each token hash modulo ``counters``.

    Hash collisions overestimate a token's frequency. This only affects performance, since the
    filters are correct for any token ordering that is consistent across lines.
    """

    def count_tokens(batches: BatchIterator, counts: np.ndarray) -> None:
        for batch in split_text_batches(batches):
            np.add.at(
                counts,
                (hash_words(batch["text"]).values % counters).view(np.int64),
                1.0,
            )

    return _frequency_bin(sum_over_tasks(docs.select("text"), count_tokens, counters))


@dataclass(frozen=True)
class PrefixFilter:
    """Executor-side candidate filters for a given similarity threshold.

    A token with a corpus frequency of ``common_count`` or more is too common to be a key by itself.
    """

    threshold: Fraction
    common_count: int

    def describe(self, lines: RaggedArray, frequency_bins: np.ndarray) -> Columns:
        """Compute each line's ``size``, ``prefix``, ``rare`` prefix token count and ``bitmap``.

        The prefix holds the rarest tokens. Its length is two more than the maximum number of tokens
        that can be missing from a similar line.
        """
        token_bins = frequency_bins[
            (lines.values % len(frequency_bins)).view(np.int64)
        ].astype(np.uint64)
        binned_tokens = (
            token_bins << (64 - _FREQUENCY_BIN_BITS)
            | lines.values >> _FREQUENCY_BIN_BITS
        )
        token_sets = RaggedArray(binned_tokens, lines.offsets).distinct()
        sizes = token_sets.sizes
        prefixes = token_sets.heads(np.minimum(self._spare(sizes) + 2, sizes))
        rare_counts = prefixes.totals(
            prefixes.values >> (64 - _FREQUENCY_BIN_BITS)
            < _frequency_bin(self.common_count)
        )
        tokens = RaggedArray(prefixes.values.astype(np.int32), prefixes.offsets)
        return (
            sizes,
            tokens.to_lists(),
            rare_counts,
            _build_bitmaps(token_sets).to_lists(),
        )

    def keys(self, lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, join key and maximum candidate size for every posting.

        Two similar lines join on their first shared token. If that token is common and both lines
        are short, they join on their first two shared tokens instead, which is far more selective.
        """
        prefixes = RaggedArray.of_lists(lines["prefix"])
        sizes = lines["size"].to_numpy()
        row_idx = prefixes.owners()
        positions = prefixes.places()
        max_missing = self._spare(sizes)
        tokens = mix64(prefixes.values.astype(np.uint64))
        is_common = positions >= lines["rare"].to_numpy()[row_idx]

        first_idx = np.flatnonzero(
            is_common & (max_missing < _PAIRED_PREFIX_LENGTH)[row_idx]
        )
        num_following = prefixes.offsets[row_idx[first_idx] + 1] - first_idx - 1
        second_idx = concat_ranges(first_idx + 1, num_following)
        pair_keys = mix64(
            np.repeat(tokens[first_idx], num_following) + tokens[second_idx]
        )

        may_share_one_token = self._shortest_partner(sizes) == 1
        may_match_long_line = (
            self._spare(self._longest_partner(sizes, 0)) >= _PAIRED_PREFIX_LENGTH
        )
        needs_single_key = (
            ~is_common | (may_share_one_token | may_match_long_line)[row_idx]
        )
        single_idx = np.flatnonzero(
            needs_single_key & (positions <= max_missing[row_idx])
        )

        posting_rows = np.append(row_idx[single_idx], row_idx[second_idx])
        num_skipped = np.append(positions[single_idx], positions[second_idx] - 1)
        keys = np.append(tokens[single_idx], pair_keys).view(np.int64)
        return (
            posting_rows,
            keys,
            self._longest_partner(sizes[posting_rows], num_skipped),
        )

    def list_keys(self, batches: BatchIterator) -> Iterator[Columns]:
        """Yield the join key, ``doc_id`` and ``line`` of every posting."""
        for batch in batches:
            row_idx, keys, _ = self.keys(batch)
            yield keys, batch["doc_id"].take(row_idx), batch["line"].take(row_idx)

    def post(
        self, num_shards: int, hot_keys: list[int], batches: BatchIterator
    ) -> Iterator[Columns]:
        """Yield serialised postings grouped by shard and bitmap width, excluding hot keys.

        A pair is compared at the bitmap width of its smaller line, so some lines are also emitted
        at narrower widths.
        """
        for batch in batches:
            row_idx, keys, max_sizes = self.keys(batch)
            bitmaps = RaggedArray.of_lists(batch["bitmap"])
            min_widths = _bitmap_widths(
                self._shortest_partner(batch["size"].to_numpy())
            )
            is_regular_key = ~np.isin(keys, hot_keys)
            shard_ids = keys % num_shards
            for width in (2**exponent for exponent in range(_MAX_BITMAP_DOUBLINGS + 1)):
                uses_width = (min_widths <= width) & (width <= bitmaps.sizes)
                selected = np.flatnonzero(uses_width[row_idx] & is_regular_key)
                if not len(selected):
                    continue
                selected = selected[np.argsort(shard_ids[selected])]
                postings = np.empty(len(selected), _posting_dtype(width))
                postings["token"], postings["longest"] = (
                    keys[selected] >> 32,
                    max_sizes[selected],
                )
                for name in ("doc_id", "line", "size"):
                    postings[name] = batch[name].to_numpy()[row_idx[selected]]
                folded = _fold_bitmaps(bitmaps.take(np.flatnonzero(uses_width)), width)
                postings["bitmap"] = folded[
                    (np.cumsum(uses_width) - 1)[row_idx[selected]]
                ]
                target_shards, starts = np.unique(
                    shard_ids[selected], return_index=True
                )
                payloads = [
                    _serialise_postings(chunk)
                    for chunk in np.split(postings, starts[1:])
                ]
                yield target_shards, np.full(len(target_shards), width), payloads

    def search(self, shard: pa.RecordBatch) -> Columns:
        """Return each line that has a candidate match, along with the first line of its group."""
        dtype = _posting_dtype(shard["width"][0].as_py())
        payloads = RaggedArray.of_bytes(shard["postings"])
        postings = (
            np.concatenate(
                [_deserialise_postings(payload, dtype) for payload in payloads]
            )
            .view(dtype)
            .ravel()
        )
        postings = postings.take(
            np.argsort(_sort_key(postings["token"], postings["size"]))
        )
        nodes, roots = self._group(postings).links()
        unique_roots = np.unique(roots)
        nodes = np.append(nodes, unique_roots)
        roots = np.append(roots, unique_roots)
        doc_ids = postings["doc_id"][nodes]
        lines = postings["line"][nodes]
        order = np.lexsort((lines, doc_ids, roots))
        first_idx = order[np.searchsorted(roots[order], roots)]
        return doc_ids, lines, doc_ids[first_idx], lines[first_idx]

    def _shortest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar line (length filter)."""
        return -(
            -sizes.astype(np.int64)
            * self.threshold.numerator
            // self.threshold.denominator
        )

    def _spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a line's tokens can be missing from a similar line (prefix filter)."""
        return sizes - self._shortest_partner(sizes)

    def _longest_partner(
        self, sizes: np.ndarray, num_skipped: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum size of a similar line (positional filter).

        Tokens skipped by a key do not count towards the overlap.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return (sizes.astype(np.int64) - num_skipped) * (
            numerator + denominator
        ) // numerator - sizes

    def _group(self, postings: np.ndarray) -> UnionFind:
        """Union the postings that pass all filters. The input must be sorted by token and size.

        A posting stops probing once it has ``_CROWD`` matches, and all such saturated postings of a
        token are merged instead. This handles thousands of near-duplicates in linear time without
        missing any pair.
        """
        tokens, sizes, max_sizes = (
            postings[name].copy() for name in ("token", "size", "longest")
        )
        bitmaps = postings["bitmap"].T.copy().view(np.uint64)
        keys = _sort_key(tokens, sizes)
        cursors = np.searchsorted(
            keys, _sort_key(tokens, self._shortest_partner(sizes))
        )
        ends = np.searchsorted(keys, _sort_key(tokens, max_sizes), "right")
        numerator, denominator = self.threshold.as_integer_ratio()
        slack = sizes.astype(np.int64) * (denominator - numerator)

        groups = UnionFind(len(keys))
        match_counts = np.zeros(len(keys), np.int64)
        active = np.flatnonzero(cursors < ends)
        while len(active):
            stride = max(1, _PAIRS_AT_ONCE // len(active))
            steps = np.minimum(ends[active] - cursors[active], stride)
            left = np.repeat(active, steps)
            right = concat_ranges(cursors[active], steps)
            candidates = np.flatnonzero(
                (sizes[left] <= max_sizes[right]) & (left != right)
            )
            left, right = left[candidates], right[candidates]
            hamming_distances = np.zeros(len(left), np.int64)
            for bits in bitmaps:
                hamming_distances += np.bitwise_count(bits[left] ^ bits[right])
            is_match = (
                hamming_distances * (denominator + numerator)
                <= slack[left] + slack[right]
            )
            groups.unite(left[is_match], right[is_match])
            np.add.at(match_counts, left[is_match], 1)
            cursors[active] += steps
            active = active[
                (cursors[active] < ends[active]) & (match_counts[active] < _CROWD)
            ]

        saturated = np.flatnonzero(cursors < ends)
        groups.unite(
            saturated, saturated[np.searchsorted(tokens[saturated], tokens[saturated])]
        )
        return groups


def build_candidate_buckets(lines: DataFrame, filters: PrefixFilter) -> DataFrame:
    """Return (``bucket``, ``member``) rows such that any two similar lines share a bucket.

    ``lines`` is a materialised table of ``doc_id``, ``line`` and the columns from ``describe``. A
    hot key, one with too many lines for a single task, bypasses the filters and becomes one bucket.
    """
    num_common = size("prefix") - col("rare")
    num_pairs = when(
        size("prefix") <= _PAIRED_PREFIX_LENGTH + 1, num_common * (num_common - 1) / 2
    ).otherwise(0)
    (num_postings,) = lines.agg(zeroifnull(F.sum(size("prefix") + num_pairs))).first()
    num_shards = max(
        get_parallelism(lines.sparkSession),
        math.ceil(num_postings / _POSTINGS_PER_SHARD),
    )
    hot_keys = _find_hot_keys(
        lines, filters, max(num_postings / num_shards, filters.common_count), num_shards
    )
    sharded_postings = map_batches(
        lines,
        partial(filters.post, num_shards, hot_keys),
        "shard long, width long, postings binary",
    )
    schema = "doc_id long, line int, first_doc long, first_line int"
    candidates = map_groups(
        sharded_postings, ["shard", "width"], filters.search, schema
    ).select(xxhash64("first_doc", "first_line").alias("bucket"), "doc_id", "line")
    if hot_keys:
        candidates = candidates.union(
            _explode_keys(lines, filters).filter(col("key").isin(hot_keys))
        )
    return candidates.select(
        "bucket", struct("doc_id", "line").alias("member")
    ).distinct()


def _explode_keys(lines: DataFrame, filters: PrefixFilter) -> DataFrame:
    return map_batches(
        lines.drop("bitmap"), filters.list_keys, "key long, doc_id long, line int"
    )


def _find_hot_keys(
    lines: DataFrame, filters: PrefixFilter, postings: float, max_keys: int
) -> list[int]:
    """Return up to ``max_keys`` keys whose estimated posting count is at least ``postings``.

    Counts are estimated from a sample, which affects performance but never the results.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / postings)
    counts = (
        _explode_keys(lines.sample(fraction, seed=1), filters).groupBy("key").count()
    )
    hot_keys = counts.filter(col("count") >= postings * fraction).orderBy(
        desc("count"), "key"
    )
    return [row.key for row in hot_keys.limit(max_keys).collect()]


def _frequency_bin(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(4 * np.log2(1 + counts), 2**_FREQUENCY_BIN_BITS - 1).astype(
        np.uint8
    )


def _bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    return 1 << np.searchsorted(
        _TOKENS_PER_BITMAP_WORD << np.arange(_MAX_BITMAP_DOUBLINGS), sizes
    )


def _build_bitmaps(token_sets: RaggedArray) -> RaggedArray:
    """Build an XOR bitmap for each token set.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    widths = _bitmap_widths(token_sets.sizes)
    bitmaps = RaggedArray.of_sizes(np.zeros(widths.sum(), np.int64), widths)
    hashes = token_sets.values.view(np.int64) >> 32
    word_idx = hashes >> 6 & np.repeat(widths - 1, token_sets.sizes)
    word_idx += np.repeat(bitmaps.offsets[:-1], token_sets.sizes)
    np.bitwise_xor.at(bitmaps.values, word_idx, 1 << (hashes & 63))
    return bitmaps


def _fold_bitmaps(bitmaps: RaggedArray, width: int) -> np.ndarray:
    """XOR-fold each bitmap down to ``width`` 64-bit words."""
    return np.bitwise_xor.reduceat(
        bitmaps.values.reshape(-1, width), bitmaps.offsets[:-1] // width
    )


def _sort_key(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (tokens.astype(np.int64) << 32) + sizes


def _posting_dtype(width: int) -> np.dtype:
    int32_fields = [(name, "<i4") for name in ("token", "line", "size", "longest")]
    return np.dtype([*int32_fields, ("doc_id", "<i8"), ("bitmap", "<i8", (width,))])


def _serialise_postings(postings: np.ndarray) -> bytes:
    """Serialise postings in byte-transposed order, so runs of zeros compress in the shuffle."""
    return postings.view(np.uint8).reshape(len(postings), -1).T.tobytes()


def _deserialise_postings(payload: np.ndarray, kind: np.dtype) -> np.ndarray:
    return payload.reshape(kind.itemsize, -1).T.copy()
