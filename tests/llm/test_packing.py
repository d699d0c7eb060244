"""Tests for tokenization against ``tokenizers``, and packing against best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import packing, plans, tokens
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, table, write_table

pytestmark = pytest.mark.usefixtures("few_partitions")

VOCABULARY_PATH = tokens.vocabulary_path(plans.PACKING_VOCABULARY)
TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = tokens.build_text_encoder(Path(VOCABULARY_PATH).read_bytes())

_TEXT_FRAGMENTS = [
    "a",
    "é",
    "日",
    "1",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x85",
    " ",
    "<|endoftext|>",
]
_TEXT = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


def get_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in bin_fills if fill + length <= capacity), default=0
        )
        if best_fill:
            bin_fills.remove(best_fill)
        bin_fills.append(best_fill + length)
    return sorted(bin_fills)


def check_contiguous_bin_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    bin_fills = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == bin_fills[sequence]
        bin_fills[sequence] += length
    return sorted(bin_fills.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(_TEXT, max_size=5))
def test_word_cache_preserves_token_ids(texts):
    encoded = ENCODER(pa.array(texts, pa.string()))
    assert [row.tolist() for row in encoded] == [get_token_ids(text) for text in texts]


@pytest.mark.parametrize("name", [plans.PACKING_VOCABULARY, "word_bpe_49k.json"])
def test_full_cache_preserves_token_ids_for_each_tokenizer(
    name, sample_texts, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(tokens.vocabulary_path(name)).read_bytes()
    encode = tokens.build_text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    for text in list(sample_texts.values())[:20]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(pa.array([text])).values.tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    placements, ranks = [], Counter()
    for slots in packing.plan_slots(histogram, 24):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] = slots.end_rank
        for i in range(slots.end_rank - slots.first_rank):
            sequence, position = divmod(i, slots.per_sequence)
            offset = slots.first_offset + position * slots.length
            placements.append((slots.first_sequence + sequence, offset, slots.length))
    assert ranks == Counter(histogram)
    assert check_contiguous_bin_fills(placements) == reference_best_fit(
        list(ranks.elements()), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**13 // length for length in range(1, 1025)}
    assert len(packing.plan_slots(histogram, 1024)) < 10_000


def test_every_token_is_packed_exactly_once(spark, tmp_path, sample_texts):
    boundary_texts = [" a" * size for size in (1022, 1023, 1024, 2047, 50_000)]
    texts = [*list(sample_texts.values())[:200], *EDGE_CASE_TEXTS, *boundary_texts]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*get_token_ids(text), 2], "<u4")
        for piece, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual = to_sorted_tuples(
        plans.packed_pieces(
            spark, write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
        )
    )
    assert [row[:5] for row in actual] == expected
    placements = [
        (sequence, offset, length) for _, _, _, length, _, sequence, offset in actual
    ]
    assert check_contiguous_bin_fills(placements) == reference_best_fit(
        [row[3] for row in expected], 1024
    )


def test_assembled_sequences_contain_piece_token_ids(spark):
    texts = ["a b c d e f", "g", "h", "i j", "k", "l", None]
    docs_df = table(spark, DOCUMENT_SCHEMA, enumerate(texts), "length", "ids")
    pieces_df = packing.tokenize_and_split(
        docs_df, VOCABULARY_PATH, end_id=0, capacity=4
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'x' AS lane", "'x' AS offset"), capacity=4
    )
    decoded_by_doc = defaultdict(list)
    for _, ids, doc_ids, lengths in (
        rows := to_sorted_tuples(packing.assemble_sequences(packed_df))
    ):
        for doc_id, token_ids in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        ):
            decoded_by_doc[doc_id].append(TOKENIZER.decode(token_ids.tolist()))
    assert len(rows) == 5
    assert decoded_by_doc.pop(0) == [" d e f!", "a b c"]
    assert decoded_by_doc == {
        key: [f"{text or ''}!"] for key, text in enumerate(texts) if key
    }


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 4"):
        packing.pack_pieces(table(spark, "length long", [(1,), (length,)]), capacity=4)
