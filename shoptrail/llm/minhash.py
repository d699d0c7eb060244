"""Near-duplicate detection using SuperMinHash (Ertl, 2017), LSH banding and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    explode,
    max_by,
    struct,
    when,
)

from shoptrail.llm.components import connected_components, spanning_links
from shoptrail.llm.ragged import RaggedArray, slice_by_weight
from shoptrail.llm.tables import Workspace, deduplicate_by_id, materialise
from shoptrail.llm.tasks import BatchIterator, Columns, map_batches, split_text_batches
from shoptrail.llm.verification import (
    ComparisonConfig,
    Neighbourhoods,
    exact_threshold,
    assign_buckets_to_hubs,
)
from shoptrail.llm.words import GOLDEN_GAMMA, mix64, hash_shingles, hash_words
from shoptrail.operators.skew import salted_lookup_join

_FRACTION_BITS = 40
_EMPTY_SLOT = np.uint64(np.iinfo(np.uint64).max)
_ELEMENTS_PER_BATCH = 32_768


def super_minhash(sets: RaggedArray, n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.
    Each element draws its own random permutation of the slots and hashes to each slot's rank in
    that permutation plus a random fraction; a slot keeps the minimum. Since an element uses each
    rank only once, slots are negatively correlated and estimates have lower variance than MinHash.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    # Batch sets of similar size together, since they need about the same number of ranks.
    by_size = np.argsort(sets.sizes)[np.count_nonzero(sets.sizes == 0) :]
    for batch in slice_by_weight(sets.sizes[by_size], _ELEMENTS_PER_BATCH):
        signatures[by_size[batch]] = _fill_slots(sets.take(by_size[batch]), n_slots)
    return signatures


def _fill_slots(sets: RaggedArray, n_slots: int) -> np.ndarray:
    """Advance each element's Fisher-Yates shuffle, rank by rank, until its set has no empty slot."""
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    rng_states, set_ids = sets.values, sets.owners()
    has_empty_slot = np.ones(len(sets), bool)
    permutations = None
    offsets = np.arange(len(rng_states))
    for rank in range(n_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_distances = (random_bits >> _FRACTION_BITS) * (n_slots - rank) >> (
            64 - _FRACTION_BITS
        )
        slots = swap_indices = swap_distances.view(np.int64) + rank
        if rank:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        hashes = (random_bits & (2**_FRACTION_BITS - 1)) | (rank << _FRACTION_BITS)
        np.minimum.at(signatures.ravel(), set_ids * n_slots + slots, hashes)

        # Later ranks only produce larger hashes, so a signature with no empty slot is final.
        has_empty_slot[has_empty_slot] = (
            signatures[has_empty_slot].max(axis=1) == _EMPTY_SLOT
        )
        if not has_empty_slot.any():
            break
        active = has_empty_slot[set_ids]
        rng_states = rng_states[active]
        set_ids = set_ids[active]
        offsets = offsets[active]
        if not rank:
            # Large sets finish after one rank, so their permutations never need to be allocated.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(rng_states)
            )
            offsets = np.arange(len(rng_states)) * n_slots
            permutations[offsets + swap_indices[active]] = 0
    return signatures


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters: words per shingle, bands per signature and slots per band.

    With the defaults, the false negative rate at similarity 0.8 is about three in a million.
    """

    shingle_words: int = 5
    bands: int = 42
    band_slots: int = 6

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return hash_shingles(hash_words(texts), self.shingle_words).distinct()

    def buckets(self, sets: RaggedArray) -> np.ndarray:
        """Return one bucket hash per band for each set."""
        signatures = super_minhash(sets, self.bands * self.band_slots)
        hashes = mix64(np.arange(self.bands, dtype=np.uint64))
        for slots in np.split(signatures, self.band_slots, axis=1):
            hashes = mix64(hashes ^ slots)
        return hashes.view(np.int64)

    def sketch(self, batches: BatchIterator) -> Iterator[Columns]:
        """Yield each document's id, shingle count, 128-bit shingle set digest and LSH buckets."""
        for batch in split_text_batches(batches):
            sets = self.shingle_sets(batch["text"])
            digests = [xxhash.xxh3_128_digest(row) for row in sets]
            buckets = RaggedArray.of_sizes(
                self.buckets(sets).ravel(), np.full(len(sets), self.bands)
            )
            yield batch["doc_id"], sets.sizes, digests, buckets.to_lists()


def find_near_duplicates(
    docs: DataFrame, lsh_config: LSHConfig = LSHConfig(), threshold: float = 0.8
) -> DataFrame:
    """Transitively group documents whose shingle sets have Jaccard similarity >= ``threshold``.

    Reads ``doc_id`` and ``text``, and ignores other columns. Returns one row per document with
    ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether it has that id). Identical sets are deduplicated before banding, and every
    link is verified against the full sets.

    Null or blank text has no shingles and is never linked. Rows with a null id are never linked
    either, and are kept with a null component. Rows that share an id are deduplicated to the
    greatest text. Texts are never truncated. Empty input produces empty output.
    """
    comparison = ComparisonConfig(
        lsh_config.shingle_sets, exact_threshold(threshold), spanning_links
    )
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    with Workspace(docs.sparkSession, "minhash") as workspace:
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        sketches = map_batches(docs, lsh_config.sketch, schema)
        sketches = workspace.keep(
            sketches.withColumn("digest", when(is_eligible, col("digest")))
        )
        distinct_sets = workspace.keep(
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("member"), any_value("buckets").alias("buckets"))
        )
        postings = distinct_sets.select(explode("buckets").alias("bucket"), "member")
        members = assign_buckets_to_hubs(postings, workspace).hint("shuffle_hash")
        members = members.join(docs.toDF("member", "text"), "member")
        components = _group(Neighbourhoods(members, comparison, workspace), workspace)

        components_by_digest = _with_component(
            distinct_sets.select("digest", "member"), components
        )
        component = coalesce("component", "doc_id")
        result = salted_lookup_join(
            sketches.drop("buckets"), components_by_digest, ["digest"]
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialise(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, lsh_config: LSHConfig = LSHConfig(), threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, one per component, with all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = (
        find_near_duplicates(docs, lsh_config, threshold)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _group(neighbourhoods: Neighbourhoods, workspace: Workspace) -> DataFrame:
    components = connected_components(neighbourhoods.compare_within_slices(), workspace)
    if not neighbourhoods.has_slices:
        return components
    # Links within a neighbourhood's largest component are redundant; only recheck members outside it.
    members = workspace.keep(
        _with_component(neighbourhoods.sliced_members(), components)
    )
    component_sizes = members.groupBy("hub", "component").count()
    largest = component_sizes.groupBy("hub").agg(
        max_by("component", struct("count", "component")).alias("component")
    )
    outside_largest = workspace.keep(
        salted_lookup_join(members, largest, ["hub", "component"], "left_anti")
    )
    if outside_largest.isEmpty():
        return components
    return connected_components(
        components.unionByName(neighbourhoods.compare_with_all(outside_largest)),
        workspace,
    )


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components.toDF("member", "component"), "member", "left")
    return joined.withColumn("component", coalesce("component", "member"))
