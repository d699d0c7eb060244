"""Tests for streaming Viterbi search against ``sentencepiece`` and a non-streaming reference."""

from itertools import islice, repeat
from pathlib import Path
from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import plans
from shoptrail.llm.sentence_pieces import decode_pieces, encode_pieces, build_lattice
from shoptrail.llm.tokens import vocabulary_path
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, table, write_table

MODEL_PATH = vocabulary_path(plans.SENTENCEPIECE_MODEL)
MODEL = SentencePieceProcessor(model_file=MODEL_PATH)
# Reuse the vocabulary, appending a protobuf field that sets the model type to unigram. Whitespace
# piece scores are raised into a range that sentencepiece can sum in single precision.
UNIGRAM_MODEL = SentencePieceProcessor(
    model_proto=Path(MODEL_PATH)
    .read_bytes()
    .replace(pack("<f", -1e9), pack("<f", -40_000))
    + b"\x12\x02\x18\x01"
)
MERGES = build_lattice(MODEL)
UNIGRAMS = build_lattice(UNIGRAM_MODEL)

_TEXT_FRAGMENTS = ["the", "inter", "nation", "al", "a", "aaaa", " ", " " * 9]
_TEXT_FRAGMENTS += ["=", "=" * 7, "\n", "<s>", "梦"]
_TEXTS = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)


@settings(deadline=None, database=None, max_examples=400)
@given(_TEXTS)
def test_bpe_encoding_matches_sentencepiece(text):
    assert MERGES.encode(MODEL.normalize(text)) == MODEL.encode(text)


@settings(deadline=None, database=None, max_examples=200)
@given(_TEXTS)
def test_streaming_viterbi_matches_full_text_best_path(text):
    text, scores = MODEL.normalize(text), UNIGRAMS.scores
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        pieces = [
            text[start:end]
            for start in range(end)
            if text[start:end] in scores or start == end - 1
        ]
        paths = [(best_paths[-len(piece)], piece) for piece in pieces]
        paths = [
            (total + scores.get(piece, -40_010), [*path, piece])
            for (total, path), piece in paths
        ]
        best_paths.append(max(paths, key=lambda path: path[0]))
    assert [piece for chunk in UNIGRAMS.stream(text) for piece in chunk] == best_paths[
        -1
    ][1]


def test_unigram_encoding_matches_sentencepiece():
    text = "Internationalisation is the quickest way to nowhere"
    assert UNIGRAMS.encode(MODEL.normalize(text)) == UNIGRAM_MODEL.encode(text)
    assert UNIGRAM_MODEL.encode(text) != MODEL.encode(text)


@pytest.mark.parametrize("lattice", [MERGES, UNIGRAMS])
def test_unbounded_text_without_spaces_is_emitted_incrementally(lattice):
    chunks = list(islice(lattice.stream(repeat("unbroken")), 200))
    assert all(0 < len("".join(chunk)) <= 2 * lattice.longest for chunk in chunks)


def test_document_encoding_matches_sentencepiece_and_round_trips(
    spark, tmp_path, sample_texts
):
    samples = list(sample_texts.values())[:100]
    texts = [
        *samples,
        *EDGE_CASE_TEXTS,
        " ".join(samples * 3),
        " a" + " " * 50 + "b</s>",
        "marked▁space",
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded_df = plans.sentence_piece_ids(
        spark, write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
    )
    assert to_sorted_tuples(encoded_df, "doc_id", "ids", "round_trip") == [
        (doc_id, MODEL.encode(text or ""), text != "marked▁space")
        for doc_id, text in rows
    ]


def test_decodes_null_special_and_invalid_ids(spark):
    hello_ids = MODEL.encode("Hello")
    invalid_byte_id = MODEL.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None],
        [-1],
        [10**6],
        [*hello_ids, invalid_byte_id],
    ]
    ids_df = table(spark, "doc_id long, ids array<int>", enumerate(id_lists), "text")
    texts = [
        text
        for _, text in to_sorted_tuples(
            decode_pieces(ids_df, MODEL_PATH), "doc_id", "text"
        )
    ]
    assert texts == [
        "",
        "",
        "Hello",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        "Hello\N{REPLACEMENT CHARACTER}",
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_encode_decode_round_trip(spark, texts):
    encoded_df = encode_pieces(
        table(spark, DOCUMENT_SCHEMA, enumerate(texts), "ids"), MODEL_PATH
    )
    decoded_df = decode_pieces(encoded_df.drop("text"), MODEL_PATH)
    assert to_sorted_tuples(decoded_df, "doc_id", "text") == list(
        enumerate(text or "" for text in texts)
    )
