"""Near-duplicate embedding detection by exact cosine similarity, tiled and pruned on principal axes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.components import UnionFind, connected_components
from shoptrail.llm.tables import Workspace, deduplicate_by_id, materialise
from shoptrail.llm.tasks import BatchIterator, Columns, map_groups, sum_over_tasks
from shoptrail.llm.vectors import is_finite
from shoptrail.operators.skew import salted_lookup_join

_PRUNING_STAGES = 8
# Below this fraction of remaining pairs, per-pair dot products are cheaper than a matrix product.
_SPARSE_THRESHOLD = 1 / 64
_CHUNK_ROWS = 128
# Well above the rotation's rounding error. Borderline pairs are rechecked on unrotated vectors.
_ROUNDING_TOLERANCE = 1e-9


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = 4096
) -> DataFrame:
    """Link and group vectors that share a ``label`` and have cosine similarity >= ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``, and ignores other columns. Returns one row per
    vector with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether it has that id). Identical vectors are deduplicated first and
    are always linked. Each label is split into blocks of about ``block_rows`` vectors, and a task
    holds two blocks at a time. The search is exact, so no link is missed.

    Rows are never linked if they have a null label, a null id (kept, with a null component), or a
    vector that is null, empty, zero or has a null or non-finite element. Vectors of different
    dimensions are not compared. Rows that share an id are deduplicated to the greatest vector.
    Empty input produces empty output.
    """
    vector = col("vector")
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>"), "label"
    ).toDF("vec_id", "vector", "label")
    vectors_df = deduplicate_by_id(vectors_df, "vec_id", "vector", "label")
    is_valid = (
        col("vec_id").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    vectors_df = vectors_df.withColumn("label", when(is_valid, col("label")))
    with Workspace(vectors_df.sparkSession, "embedding-dedup") as workspace:
        distinct_vectors = workspace.keep(
            vectors_df.filter(col("label").isNotNull())
            .groupBy("label", "vector")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        axes = vectors_df.sparkSession.sparkContext.broadcast(
            compute_principal_axes(distinct_vectors)
        )
        tile_results = workspace.keep(
            map_groups(
                _replicate_to_tiles(distinct_vectors, block_rows),
                ["label", "length", "low", "high"],
                partial(_compare_tile, axes, threshold),
                "node long, links long, parent long",
            )
        )
        components = connected_components(
            tile_results.filter(col("parent") < col("node")), workspace
        )
        degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
        lookup_df = distinct_vectors.join(degrees, "node", "left").join(
            components, "node", "left"
        )
        lookup_df = lookup_df.filter(col("links").isNotNull() | (col("copies") > 1))
        component = coalesce("parent", "node", "vec_id")
        result = salted_lookup_join(vectors_df, lookup_df, ["label", "vector"]).select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialise(result, "similar-embeddings")


def compute_principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalised ``vector`` values, most significant column first.

    Only the most common dimension is used, so one oversized vector cannot inflate the rotation
    matrix. The vectors are not centred, since that would change their cosine similarities.
    """
    (dim,) = vectors_df.agg(coalesce(mode(size("vector")), lit(1))).first()

    def accumulate_moments(batches: BatchIterator, moments: np.ndarray) -> None:
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch["vector"]))
            moments += (unit_vectors.T @ unit_vectors).ravel()

    same_dim_df = vectors_df.select("vector").filter(size("vector") == dim)
    moments = sum_over_tasks(same_dim_df, accumulate_moments, dim * dim)
    return np.linalg.eigh(moments.reshape(dim, dim)).eigenvectors[:, ::-1].copy()


def find_pairs_above_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the row indices and dot products of pairs at or above ``threshold``.

    Dot products are accumulated a few dimensions at a time. The remaining dimensions contribute at
    most the product of the two suffix norms (Cauchy-Schwarz), so a pair is pruned once its upper
    bound falls below the threshold.
    """
    boundaries = np.unique(
        np.linspace(0, left.shape[1], _PRUNING_STAGES + 1).astype(int)
    )
    left_suffix_norms = _suffix_norms(left, boundaries)
    right_suffix_norms = _suffix_norms(right, boundaries)
    right_parts = [part.copy() for part in np.split(right, boundaries[1:-1], axis=1)]
    for offset in range(0, len(left), _CHUNK_ROWS):
        chunk = slice(offset, offset + _CHUNK_ROWS)
        left_parts = np.split(left[chunk], boundaries[1:-1], axis=1)
        stages = zip(
            left_parts, right_parts, left_suffix_norms[:, chunk], right_suffix_norms
        )
        sums = np.zeros((len(left_parts[0]), len(right)))
        for left_part, right_part, left_norms, right_norms in stages:
            sums += left_part @ right_part.T
            is_candidate = sums + np.outer(left_norms, right_norms) >= threshold
            if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * is_candidate.size:
                break
        rows, columns = np.nonzero(is_candidate)
        sums = sums[rows, columns]
        for left_part, right_part, left_norms, right_norms in stages:
            sums += np.einsum("ij,ij->i", left_part[rows], right_part[columns])
            is_candidate = sums + left_norms[rows] * right_norms[columns] >= threshold
            rows = rows[is_candidate]
            columns = columns[is_candidate]
            sums = sums[is_candidate]
        yield rows + offset, columns, sums


def _replicate_to_tiles(distinct_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) that includes its block."""
    keys = ["label", "length"]
    vectors_df = distinct_vectors.withColumn("length", size("vector"))
    group_sizes = vectors_df.groupBy(*keys).count().filter(col("count") > 1)
    n_blocks = ceil(col("count") / block_rows)
    replicated = salted_lookup_join(vectors_df, group_sizes, keys, "inner").withColumns(
        {
            "block": pmod(xxhash64("node"), n_blocks),
            "other": explode(sequence(lit(0), n_blocks - 1)),
        }
    )
    tile_columns = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(tile_columns).drop("count", "other")


def _compare_tile(axes: Broadcast, threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return the id, link count and minimum connected id of each linked vector in a tile."""
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)
    vectors = _to_scaled_matrix(tile["vector"])
    squared_norms = (vectors**2).sum(axis=1)
    rotated = _l2_normalise(vectors)
    if vectors.shape[1] == len(axes.value):
        rotated = rotated @ axes.value

    union_find = UnionFind(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right, cosines in find_pairs_above_threshold(
        rotated[low_rows], rotated[high_rows], threshold - _ROUNDING_TOLERANCE
    ):
        left, right = low_rows[left], high_rows[right]
        is_borderline = cosines < threshold + _ROUNDING_TOLERANCE
        recheck_left = left[is_borderline]
        recheck_right = right[is_borderline]
        dot_products = (vectors[recheck_left] * vectors[recheck_right]).sum(axis=1)
        cosines[is_borderline] = dot_products / np.sqrt(
            squared_norms[recheck_left] * squared_norms[recheck_right]
        )
        is_linked = (cosines >= threshold) & ((left < right) | (low != high))
        left, right = left[is_linked], right[is_linked]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.unite(left, right)
    is_linked = link_counts > 0
    return nodes[is_linked], link_counts[is_linked], nodes[union_find.roots[is_linked]]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two to keep squares in range."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _suffix_norms(matrix: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    return np.array(
        [np.linalg.norm(matrix[:, start:], axis=1) for start in boundaries[1:]]
    )
