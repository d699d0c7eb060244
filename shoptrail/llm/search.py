"""Exact top-k inner product search using tiled matrix multiplication and tree aggregation."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from shoptrail.llm.ragged import RaggedArray
from shoptrail.llm.tables import deduplicate_by_id
from shoptrail.llm.tasks import Columns, map_groups
from shoptrail.runtime import get_parallelism

_FAN_IN = 16
_CHUNK_CELLS = 1_000_000
_MAX_SCORE = np.iinfo(np.int64).max
_MASKED_SCORE = np.iinfo(np.int64).min


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` corpus rows with the highest inner product for each query.

    Both inputs need ``vec_id`` and an integer ``embedding`` (see ``vectors.quantize``); other
    columns are ignored. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties
    go to the smaller id. A task holds about ``tile_rows`` rows of each input at a time, and each
    merge combines at most 16 partial results per query, so both inputs can be arbitrarily large.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated by keeping
    the greatest vector. Shorter vectors are zero-padded, and scores are clamped to the range of a
    long. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    num_blocks = max(1, math.ceil(queries.count() / tile_rows))
    min_shards = math.ceil(get_parallelism(corpus.sparkSession) / num_blocks)
    num_shards = max(min_shards, math.ceil(corpus.count() / tile_rows))
    tiles = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("asks", lit(True))
    tiles = tiles.unionByName(
        _partition_and_replicate(
            corpus, "shard", num_shards, "block", num_blocks
        ).withColumn("asks", lit(False))
    )
    # Store the negated score as a cost so that sorting the structs ascending gives the ranking.
    schema = "query_id long, shard long, best array<struct<cost long, vec_id long>>"
    top_k_df = map_groups(
        tiles, ["block", "shard"], partial(_search_tile, k, skip_own_id), schema
    )

    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    parent_shard = floor(col("shard") / _FAN_IN).alias("shard")
    for _ in range(max(1, math.ceil(math.log2(num_shards) / math.log2(_FAN_IN)))):
        top_k_df = top_k_df.groupBy("query_id", parent_shard).agg(merged_top_k)
    return top_k_df.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-col("col.cost")).alias("score"),
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the valid rows and replicate each once per partition of the other input."""
    element_type = df.schema["embedding"].dataType.elementType.typeName()
    if element_type not in ("byte", "short", "integer", "long"):
        raise TypeError(
            f"Embeddings must hold whole numbers, not {element_type}; quantize them first"
        )
    vectors_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )
    has_no_nulls = forall("embedding", lambda value: value.isNotNull())
    valid_df = deduplicate_by_id(vectors_df, "vec_id", "embedding").filter(
        col("vec_id").isNotNull() & has_no_nulls
    )
    return valid_df.withColumns(
        {
            partition_col: pmod(xxhash64("vec_id"), num_partitions),
            replica_col: explode(sequence(lit(0), lit(num_replicas - 1).cast("long"))),
        }
    )


def _search_tile(k: int, skip_own_id: bool, tile: pa.RecordBatch) -> Columns:
    query_batch = tile.filter(tile["asks"])
    corpus_batch = tile.filter(pc.invert(tile["asks"])).sort_by("vec_id")
    if not len(query_batch) or not len(corpus_batch):
        return [], [], []
    dim = pc.max(tile["embedding"].value_lengths()).as_py()
    queries, corpus = (
        RaggedArray.of_lists(batch["embedding"]).padded(dim)
        for batch in (query_batch, corpus_batch)
    )
    query_ids = query_batch["vec_id"].to_numpy()
    corpus_ids = corpus_batch["vec_id"].to_numpy()
    dtype = _choose_exact_dtype(queries, corpus)
    corpus_t = corpus.T.astype(dtype)

    results = []
    chunk_rows = max(1, _CHUNK_CELLS // len(corpus_ids))
    for start in range(0, len(queries), chunk_rows):
        scores = queries[start : start + chunk_rows].astype(dtype) @ corpus_t
        scores = (
            scores.clip(-_MAX_SCORE, _MAX_SCORE) if dtype is object else scores
        ).astype(np.int64)
        if skip_own_id:
            scores[query_ids[start : start + chunk_rows, None] == corpus_ids] = (
                _MASKED_SCORE
            )
        top_k = _top_k_indices(scores, k)
        costs = -scores[top_k.owners(), top_k.values]
        entries = pa.StructArray.from_arrays(
            [costs, corpus_ids[top_k.values]], ["cost", "vec_id"]
        )
        results.append(pa.ListArray.from_arrays(top_k.offsets, entries))
    return query_ids, query_batch["shard"], pa.concat_arrays(results)


def _choose_exact_dtype(queries: np.ndarray, corpus: np.ndarray) -> type:
    """Return the fastest dtype that computes the inner products without rounding or overflow."""
    query_max, corpus_max = (
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, corpus)
    )
    bound = query_max * corpus_max * corpus.shape[1]
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _top_k_indices(scores: np.ndarray, k: int) -> RaggedArray:
    """Return the column indices of each row's top ``k`` scores, unranked; lower indices win ties."""
    k = min(k, scores.shape[1])
    cutoffs = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.nonzero(
        scores >= np.maximum(cutoffs, _MASKED_SCORE + 1)[:, None]
    )
    is_tied = scores[rows, columns] == cutoffs[rows]
    remaining_slots = k - np.bincount(rows[~is_tied], minlength=len(scores))
    prior_ties = np.cumsum(is_tied) - is_tied
    selected = ~is_tied | (
        prior_ties - prior_ties[np.searchsorted(rows, rows)] < remaining_slots[rows]
    )
    return RaggedArray.of_sizes(
        columns[selected], np.bincount(rows[selected], minlength=len(scores))
    )
