"""Exact Jaccard verification of candidate buckets, without materialising candidate pairs.

Overlapping buckets are grouped into neighbourhoods, so each text is shuffled about once no matter
how many buckets contain it. Each neighbourhood is compared in a tile of bounded size. Larger ones
are split into slices, and comparing within slices finds most near-duplicates. A word-count filter
then prunes members that only share boilerplate, and the remaining ones are compared with every
member in additional tiles.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.ragged import RaggedArray
from shoptrail.llm.tables import Workspace
from shoptrail.llm.tasks import (
    BatchIterator,
    Columns,
    map_batches,
    map_groups,
    split_text_batches,
)
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.runtime import get_parallelism

Pairs = tuple[np.ndarray, np.ndarray]

SLICE_ROWS_SETTING = "spark.shoptrail.sliceRows"
DEFAULT_SLICE_ROWS = 1024
# When sizing slices, this many bytes of text count as one extra row.
_BYTES_PER_ROW = 2048
# Small neighbourhoods are packed into shared tiles, filled to this fraction of a slice.
_POOL_FILL = 0.25
# One in this many members is replicated to a second slice, to connect clusters across slices.
_VISITOR_RATIO = 16
_MATRIX_CELLS = 2_000_000


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold in (0, 1] to a fraction, so that 4/5 meets 0.8 exactly."""
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return fraction


def find_similar_pairs(
    sets: RaggedArray, is_query: np.ndarray, threshold: Fraction
) -> Pairs:
    """Return the (later row, earlier row) pairs that meet the threshold and include a query row."""
    row_indices, sizes = sets.owners(), sets.sizes
    elements = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(elements)[elements] > 1
    is_candidate = (
        sets.totals(is_shared) * threshold.denominator >= sizes * threshold.numerator
    )
    is_candidate &= sizes > 0
    mask = is_shared & is_candidate[row_indices]
    rows = np.flatnonzero(is_candidate)
    query_rows = rows[is_query[rows]]
    intersection = _intersection_sizes(
        (np.cumsum(is_candidate) - 1)[row_indices[mask]], elements[mask], is_query[rows]
    )
    union = sizes[query_rows, None] + sizes[rows] - intersection
    left, right = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    left, right = query_rows[left], rows[right]
    dedup_mask = (left > right) | ~is_query[right]
    return np.maximum(left, right)[dedup_mask], np.minimum(left, right)[dedup_mask]


def _intersection_sizes(
    rows: np.ndarray, elements: np.ndarray, is_query: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between query rows and all rows using binary matrix products."""
    columns = (np.cumsum(np.bincount(elements) > 0) - 1)[elements]
    num_columns = columns.max(initial=-1) + 1
    block_width = max(1, _MATRIX_CELLS // max(len(is_query), 1))
    intersection = np.zeros((is_query.sum(), len(is_query)), np.int64)
    for start in range(0, num_columns, block_width):
        in_block = (start <= columns) & (columns < start + block_width)
        block = np.zeros(
            (len(is_query), min(block_width, num_columns - start)), np.float32
        )
        block[rows[in_block], columns[in_block] - start] = 1
        intersection += (block[is_query] @ block.T).astype(np.int32)
    return intersection


def assign_buckets_to_hubs(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Map (``bucket``, ``member``) rows to (``hub``, ``member``) rows.

    Any two members of a bucket share a hub. A bucket's leader is its smallest member, and its hub
    is the smallest leader among that leader's buckets. Propagation stops after two hops, so random
    collisions cannot chain into one giant component. Members that share no bucket are dropped.
    """
    # Materialising lets Spark also split skewed join keys that are too small to be worth salting.
    leaders = workspace.keep(
        postings.groupBy("bucket")
        .agg(F.min("member").alias("leader"), F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    member_leaders = salted_lookup_join(
        postings, leaders.hint("shuffle_hash"), ["bucket"], "inner"
    )
    member_leaders = workspace.keep(
        member_leaders.select("leader", "member").distinct()
    )
    hubs = workspace.keep(
        member_leaders.groupBy("member").agg(F.min("leader")).toDF("leader", "hub")
    )
    member_hubs = salted_lookup_join(
        member_leaders, hubs.hint("shuffle_hash"), ["leader"], "inner"
    )
    return member_hubs.select("hub", "member").distinct()


@dataclass(frozen=True)
class ComparisonConfig:
    """The text-to-set conversion, similarity threshold and output pair selection for a tile."""

    to_sets: Callable[[pa.Array], RaggedArray]
    threshold: Fraction
    report: Callable[[np.ndarray, np.ndarray], Pairs]

    def __call__(self, tile: pa.RecordBatch) -> Columns:
        members = tile["member"]
        fields = members.flatten() if pa.types.is_struct(members.type) else [members]
        _, first_indices, inverse_indices = np.unique(
            np.column_stack(fields), axis=0, return_index=True, return_inverse=True
        )
        is_query = (
            np.bincount(
                inverse_indices.ravel(), tile["asks"].to_numpy(zero_copy_only=False)
            )
            > 0
        )
        tile = tile.take(first_indices)
        pairs = find_similar_pairs(self.to_sets(tile["text"]), is_query, self.threshold)
        return [tile["member"].take(rows) for rows in self.report(*pairs)]

    def first_holders(self, batches: BatchIterator) -> Iterator[Columns]:
        """Yield each batch's distinct salted elements with their first ``holder`` and its slack.

        The slack is the number of elements a set can leave unmatched and still meet the threshold.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        for batch in split_text_batches(batches):
            sets = self.to_sets(batch["text"])
            row_indices = sets.owners()
            salted = sets.values.view(np.int64) ^ batch["salt"].to_numpy()[row_indices]
            elements, first_indices = np.unique(salted, return_index=True)
            rows = row_indices[first_indices]
            yield elements, batch["holder"].take(rows), sets.sizes[rows] * (
                denominator - numerator
            ) // denominator


class Neighbourhoods:
    """Compares (``hub``, ``member``, ``text``) rows within each hub.

    Both comparison methods return edges from a ``node`` to a similar ``parent`` with a smaller key.
    """

    def __init__(
        self, members: DataFrame, comparison: ComparisonConfig, workspace: Workspace
    ) -> None:
        spark = members.sparkSession
        slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        load = (1 + octet_length("text") / _BYTES_PER_ROW) / slice_rows
        self._members = workspace.keep(
            members.select("hub", "member", "text", load.alias("load"))
        )
        self._large = workspace.keep(
            _slice_counts(self._members, "slices").filter(col("slices") > 1)
        )
        self._comparison = comparison
        self._work = workspace
        self.has_slices = not self._large.isEmpty()

    def compare_within_slices(self) -> DataFrame:
        """Return edges from all pairs in each small neighbourhood and each slice of a large one."""
        (total_load,) = self._members.agg(F.sum("load")).first()
        num_shared_tiles = max(
            get_parallelism(self._members.sparkSession),
            math.ceil((total_load or 0) / _POOL_FILL),
        )
        num_slices = col("slices")
        primary_slice = _hash_bucket("home", num_slices)
        replica_slice = when(
            _hash_bucket("visitor", lit(_VISITOR_RATIO)) == 0,
            _hash_bucket("visit", num_slices),
        )
        assignments = when(
            num_slices.isNull(), array(pmod(xxhash64("hub"), num_shared_tiles))
        ).otherwise(
            array_distinct(array(primary_slice, coalesce(replica_slice, primary_slice)))
        )
        assigned_df = salted_lookup_join(
            self._members, self._large, ["hub"]
        ).withColumn("place", explode(assignments))
        tile = xxhash64(when(num_slices.isNotNull(), col("hub")), "place")
        return self._compare(assigned_df.withColumns({"tile": tile, "asks": lit(True)}))

    def sliced_members(self) -> DataFrame:
        """Return the (``hub``, ``member``) rows not yet compared with their full neighbourhood."""
        return salted_lookup_join(
            self._members.select("hub", "member"), self._large, ["hub"], "left_semi"
        )

    def hopeful(self, unresolved_df: DataFrame) -> DataFrame:
        """Prune unresolved sliced members, keeping at least one endpoint of each of their edges.

        Members are ordered with the unresolved ones last, and each edge is found from its later
        endpoint. A member that introduces more new elements than its slack allows cannot match an
        earlier one, so it is dropped. Pruning is skipped for hubs whose unresolved members fit in
        one slice, since they need only a single pass over the neighbourhood.
        """
        join_keys = ["hub", "member"]
        unresolved_df = self._work.keep(
            self._members.join(unresolved_df, join_keys, "left_semi")
        )
        oversized_hubs = self._work.keep(
            _slice_counts(unresolved_df, "slices").filter(col("slices") > 1)
        )
        if oversized_hubs.isEmpty():
            return unresolved_df
        unresolved_flags = unresolved_df.select(
            *join_keys, lit(True).alias("is_stray")
        ).hint("shuffle_hash")
        members = salted_lookup_join(
            self._members, oversized_hubs, ["hub"], "left_semi"
        ).join(unresolved_flags, join_keys, "left")
        sorted_df = members.select(
            struct(col("is_stray").isNotNull().alias("is_stray"), *join_keys).alias(
                "holder"
            ),
            xxhash64("hub").alias("salt"),
            "text",
        ).sortWithinPartitions("holder")
        holder_type = sorted_df.schema["holder"].dataType.simpleString()
        occurrences = map_batches(
            sorted_df,
            self._comparison.first_holders,
            f"element long, holder {holder_type}, spare long",
        )
        first_occurrences = occurrences.groupBy("element").agg(
            F.min(struct("holder", "spare")).alias("first")
        )
        dissimilar_df = (
            first_occurrences.groupBy("first")
            .count()
            .filter(col("count") > col("first.spare"))
        )
        dissimilar_df = dissimilar_df.select("first.holder.*").hint("shuffle_hash")
        return self._work.keep(
            unresolved_df.join(dissimilar_df, join_keys, "left_anti")
        )

    def compare_with_all(self, unresolved_df: DataFrame) -> DataFrame:
        """Return edges between the given sliced members and all members of their neighbourhoods."""
        unresolved_df = self.hopeful(unresolved_df)
        grid_sizes = self._work.keep(
            _slice_counts(unresolved_df, "stray_slices").join(self._large, "hub")
        )
        num_columns = col("slices")
        num_rows = col("stray_slices")
        queries = salted_lookup_join(
            unresolved_df, grid_sizes, ["hub"], "inner"
        ).withColumns(
            {
                "row": _hash_bucket("stray", num_rows),
                "column": _explode_range(num_columns),
                "asks": lit(True),
            }
        )
        candidates = salted_lookup_join(
            self._members, grid_sizes, ["hub"], "inner"
        ).withColumns(
            {
                "row": _explode_range(num_rows),
                "column": _hash_bucket("home", num_columns),
                "asks": lit(False),
            }
        )
        tile = xxhash64("hub", "row", "column")
        return self._compare(queries.unionByName(candidates).withColumn("tile", tile))

    def _compare(self, tiles: DataFrame) -> DataFrame:
        member_type = tiles.schema["member"].dataType.simpleString()
        df = tiles.select("tile", "member", "text", "asks")
        return map_groups(
            df, ["tile"], self._comparison, f"node {member_type}, parent {member_type}"
        )


def _slice_counts(members: DataFrame, output_col: str) -> DataFrame:
    return members.groupBy("hub").agg(ceil(F.sum("load")).alias(output_col))


def _hash_bucket(salt: str, num_buckets: Column) -> Column:
    return pmod(xxhash64("member", lit(salt)), num_buckets)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
