"""Best-fit packing of documents into training sequences, planned on a histogram of lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from shoptrail.llm.ragged import RaggedArray, concat_ranges
from shoptrail.llm.tables import materialise, text_or_empty
from shoptrail.llm.tasks import BatchIterator, Columns, map_batches
from shoptrail.llm.tokens import broadcast_vocabulary, build_text_encoder
from shoptrail.runtime import get_parallelism


class SlotRange(NamedTuple):
    """Slot assignment for the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` onwards holds ``per_sequence`` of these pieces, starting
    at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian int32). A document's first piece holds the remainder, and all others
    are full. A null or empty text yields one piece containing only ``end_id``. Rows with null or
    duplicate ids are processed too, and other columns are ignored.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: BatchIterator) -> Iterator[Columns]:
        encode = None
        for batch in batches:
            encode = encode or build_text_encoder(vocabulary_broadcast.value)
            tokens = encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
                "<i4", copy=False
            )
            num_full, remainders = np.divmod(tokens.sizes, capacity)
            row_idx = np.repeat(np.arange(len(num_full)), num_full + 1)
            piece_idx = concat_ranges(0, num_full + 1)
            ends = remainders[row_idx] + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            id_bytes = RaggedArray.of_sizes(ids, lengths).to_bytes()
            yield batch["doc_id"].take(
                row_idx
            ), piece_idx, ends - lengths, lengths, id_bytes

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout form a group that is filled in one step, so the cost depends only
    on ``capacity``. The plan uses the same number of sequences as packing the pieces one by one.
    """
    plan, num_sequences = [], 0
    groups: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = num_sequences
                group_size = -(-(count - rank) // (capacity // length))
                num_sequences += group_size
            # A sequence stays the best fit for this length until no further piece fits in it.
            per_sequence = min(free_space // length, count - rank)
            num_used = min(group_size, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + num_used, group_size - num_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequence ids are zero-based, and each sequence is filled contiguously from offset 0. Existing
    columns with those two names are overwritten, and all others are preserved. Duplicate rows each
    get a slot, and empty input returns an empty result. Slot assignment among pieces of equal
    length depends on the input partitioning. Raises ``ValueError`` if a length is null or outside
    1 to ``capacity``.
    """
    spark = pieces.sparkSession
    # Lengths are skewed towards full pieces, so rank within salted partitions and add offsets.
    salt = spark_partition_id() % get_parallelism(spark)
    salted = pieces.select(struct("*").alias("row"), "length", salt.alias("lane"))
    salted = materialise(salted, "pieces")
    counts = materialise(salted.groupBy("length", "lane").count(), "piece-counts")
    histogram = dict(
        counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}")

    # The plan is small enough to broadcast: each length creates at most four sequence groups,
    # each with fewer than sqrt(2 * capacity) distinct lengths.
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = broadcast(
        spark.createDataFrame(pa.table(list(plan.T), names=list(SlotRange._fields)))
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    rank_offsets = counts.select(
        "length", "lane", (running_count - col("count")).alias("before")
    )
    # Only identical rows tie, so ranks are deterministic across task retries.
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    ranked = salted.join(rank_offsets.hint("shuffle_hash"), ["length", "lane"])
    ranked = ranked.withColumn("rank", col("before") + local_rank)

    rank = col("rank")
    per_sequence = col("per_sequence")
    assigned = ranked.join(slots, "length").filter(
        (col("first_rank") <= rank) & (rank < col("end_rank"))
    )
    slot_idx = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function("div", slot_idx, per_sequence)
    offset = col("first_offset") + slot_idx % per_sequence * col("length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
