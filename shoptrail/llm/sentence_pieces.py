"""SentencePiece encoding (streaming Viterbi search) and decoding.

The ``sentencepiece`` package only loads the model and normalises text; the search is done here.
"""

import math
import re
import sys
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.ragged import RaggedArray, slice_by_weight
from shoptrail.llm.tables import text_or_empty
from shoptrail.llm.tasks import ArrayIterator, map_column
from shoptrail.llm.tokens import WordCache, broadcast_vocabulary

# SentencePiece's whitespace marker, and its penalty for unknown text relative to the lowest score.
SPACE = "▁"
_UNKNOWN_PENALTY = 10

_MAX_CACHE_ENTRIES = 500_000
# Number of bytes or token ids processed per chunk.
_CHUNK_SIZE = 256 * 1024


class _LazyCache(dict):
    """A dict that computes and caches missing values on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        self[key] = value = self._compute(key)
        return value


def _memoise_pairs(compute: Callable[[str, str], object]) -> _LazyCache:
    """Return a cache where ``cache[a][b] == compute(a, b)``. It is cleared when full."""
    size = 0

    def compute_entry(first: str, second: str) -> object:
        nonlocal size
        size = (size + 1) % _MAX_CACHE_ENTRIES
        if not size:
            cache.clear()
        return compute(first, second)

    cache = _LazyCache(lambda first: _LazyCache(partial(compute_entry, first)))
    return cache


class Lattice(ABC):
    """A lattice of a text's possible segmentations, searched incrementally by character.

    Each boundary's backpointer is the last piece on the best path to it. Lookback is limited to
    the longest piece, and backpointers are only retained until the candidate paths converge.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids: list[int] = []
        self._unknown_id = model.unk_id()
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                self._byte_ids.append(piece_id)
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                piece = sys.intern(model.id_to_piece(piece_id))
                self.scores[piece], self._ids[piece] = (
                    model.get_score(piece_id),
                    piece_id,
                )
        self.longest = max(map(len, self.scores))
        self._beginnings = {
            piece[:end] for piece in self.scores for end in range(len(piece))
        }
        self._steps = _memoise_pairs(self._read)

    def stream(self, chunks: Iterable[str]) -> Iterator[list[str]]:
        """Yield lists of pieces once all remaining candidate paths agree on them."""
        window = ""
        backpointers = [""]
        flush_threshold = self.longest
        path_scores = deque([0.0], self.longest)
        for chunk in chunks:
            window = self._advance(window, chunk, backpointers, path_scores)
            if len(backpointers) > flush_threshold:
                boundary = _find_common_boundary(backpointers, len(window))
                yield _backtrack(backpointers, boundary)
                del backpointers[:boundary]
                # Back off exponentially while paths diverge, to keep the running time linear.
                flush_threshold = max(self.longest, 2 * len(backpointers))
        yield _backtrack(backpointers, len(backpointers) - 1)

    def encode(self, text: str) -> list[int]:
        """Encode normalised text. Unknown spans use byte fallback, or else a single unknown id."""
        chunk_size = self.longest
        piece_to_id = self._ids
        ids = []
        for pieces in self.stream(
            [
                text[start : start + chunk_size]
                for start in range(0, len(text), chunk_size)
            ]
        ):
            for piece in pieces:
                if piece in piece_to_id:
                    ids.append(piece_to_id[piece])
                elif self._byte_ids:
                    ids += (self._byte_ids[byte] for byte in piece.encode())
                elif ids[-1:] != [self._unknown_id]:
                    ids.append(self._unknown_id)
        return ids

    def _read(self, window: str, character: str) -> tuple[str, tuple[str, ...]]:
        """Return the suffix a later piece could cover and the pieces ending here, longest first."""
        text = window + character
        suffixes = [sys.intern(text[start:]) for start in range(len(text) + 1)]
        pieces = (
            *(suffix for suffix in suffixes[:-2] if suffix in self.scores),
            suffixes[-2],
        )
        return next(suffix for suffix in suffixes if suffix in self._beginnings), pieces

    @abstractmethod
    def _advance(
        self, window: str, chunk: str, backpointers: list[str], path_scores: deque
    ) -> str:
        """Append a backpointer for each character, and return the new window."""


class UnigramLattice(Lattice):
    """Lattice that maximises the sum of piece scores. Ties go to the longer last piece."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        super().__init__(model)
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY

    def _advance(
        self, window: str, chunk: str, backpointers: list[str], path_scores: deque
    ) -> str:
        def score_path(piece: str) -> float:
            return path_scores[-len(piece)] + self.scores.get(
                piece, self._unknown_score
            )

        for character in chunk:
            window, pieces = self._steps[window][character]
            backpointers.append(max(pieces, key=score_path))
            path_scores.append(score_path(backpointers[-1]))
        return window


class BPELattice(Lattice):
    """Lattice for a BPE model, whose scores are merge priorities and cannot be summed.

    A sequence is the BPE encoding of its text if and only if every adjacent pair of pieces is the
    BPE encoding of that pair's text. Allowing only those transitions leaves a single path to each
    boundary and produces the ids the model was trained for.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        super().__init__(model)
        self._may_follow = _memoise_pairs(self._survive_merging)

    def _advance(
        self, window: str, chunk: str, backpointers: list[str], path_scores: deque
    ) -> str:
        transitions = self._steps
        is_valid_pair = self._may_follow
        for character in chunk:
            window, pieces = transitions[window][character]
            for piece in pieces:
                if (
                    piece == character
                    or is_valid_pair[backpointers[-len(piece)]][piece]
                ):
                    backpointers.append(piece)
                    break
        return window

    def _survive_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        get_score = self.scores.get
        merge_scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del merge_scores[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(merge_scores))
            ):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols[-1] == right


def build_lattice(model: SentencePieceProcessor) -> Lattice:
    """Build the lattice for the model's type. Only unigram models support n-best encoding."""
    try:
        model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return BPELattice(model)
    return UnigramLattice(model)


def encode_pieces(
    docs: DataFrame, model_path: str, output_col: str = "ids"
) -> DataFrame:
    """Encode ``text`` as token ids with a unigram or BPE model, without BOS or EOS tokens.

    All rows and other columns are preserved; an existing ``output_col`` is overwritten. Null or
    empty text gives an empty list, and long texts are never truncated. Control strings such as
    ``<s>`` are treated as plain text, and user-defined symbols as ordinary pieces.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode_batches(arrays: ArrayIterator) -> ArrayIterator:
        return map(_Codec(model_broadcast.value).encode, arrays)

    ids = map_column(docs.sparkSession, text_or_empty(), encode_batches, "array<int>")
    return docs.withColumn(output_col, ids)


def encode_and_check(docs: DataFrame, model_path: str) -> DataFrame:
    """Like ``encode_pieces``, but also add ``round_trip``: whether the ids decode to the input."""
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def check_round_trip(arrays: ArrayIterator) -> ArrayIterator:
        codec = _Codec(model_broadcast.value)
        for texts in arrays:
            ids = codec.encode(texts)
            yield pc.make_struct(
                ids, pc.equal(codec.decode(ids), texts), field_names=["ids", "ok"]
            )

    result = map_column(
        docs.sparkSession,
        text_or_empty(),
        check_round_trip,
        "ids array<int>, ok boolean",
    )
    encoded_df = docs.select(struct("*").alias("row"), result.alias("found"))
    row = (
        col("row")
        .withField("ids", encoded_df.found.ids)
        .withField("round_trip", encoded_df.found.ok)
    )
    return encoded_df.select(row.alias("row")).select("row.*")


def decode_pieces(
    df: DataFrame, model_path: str, input_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode each list of token ids to text, overwriting ``output_col`` if it exists.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids decode to the model's unknown marker, and invalid UTF-8 becomes U+FFFD.
    As in SentencePiece itself, a U+2581 in the original text decodes to a space.
    """
    model_broadcast = broadcast_vocabulary(df.sparkSession, model_path)

    def decode_batches(arrays: ArrayIterator) -> ArrayIterator:
        return map(_Codec(model_broadcast.value).decode, arrays)

    return df.withColumn(
        output_col,
        map_column(df.sparkSession, col(input_col), decode_batches, "string"),
    )


class _Codec:
    """Per-task model wrapper that builds its encoding and decoding tables lazily."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = slice_by_weight(RaggedArray.of_bytes(texts).sizes, _CHUNK_SIZE)
        normalised = [
            pa.array(self._model.normalize(texts[chunk].to_pylist()))
            for chunk in chunks
        ]
        normalised = pa.concat_arrays(normalised)
        return self._memory(normalised).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), _CHUNK_SIZE
        )
        return pa.concat_arrays([self._speller(id_lists[chunk]) for chunk in chunks])

    @cached_property
    def _memory(self) -> WordCache:
        return _build_word_cache(build_lattice(self._model))

    @cached_property
    def _speller(self) -> "_Speller":
        return _Speller(self._model)


class _Speller:
    def __init__(self, model: SentencePieceProcessor) -> None:
        def decode_piece(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return piece.replace(SPACE, " ").encode()

        piece_ids = list(range(len(model)))
        adds_prefix_space = model.normalize("a").startswith(SPACE)
        self._unknown_id = model.unk_id()
        self._spellings = pa.array(map(decode_piece, piece_ids), pa.binary())
        self._is_silent = model.is_control(piece_ids)
        self._added = [
            adds_prefix_space and piece[0] == SPACE
            for piece in model.id_to_piece(piece_ids)
        ]

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (0 <= flat_ids) & (flat_ids < len(self._spellings))
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = RaggedArray.of_sizes(
            np.where(is_known, flat_ids, self._unknown_id), sizes
        )
        pieces = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        texts = []
        for row, text_bytes in zip(
            ids, pc.binary_join(pieces, pa.scalar(b"")).to_pylist()
        ):
            prefix_length = next(
                (
                    self._added[piece_id]
                    for piece_id in row
                    if not self._is_silent[piece_id]
                ),
                0,
            )
            texts.append(text_bytes[prefix_length:].decode(errors="replace"))
        return pa.array(texts, pa.string())


def _build_word_cache(lattice: Lattice) -> WordCache:
    """Build a cache that splits at word starts, where paths converge, unless pieces span words."""
    spans_words = any(
        re.search(f"[^{SPACE}]{SPACE}", piece) for piece in lattice.scores
    )
    first_byte, second_byte, third_byte = SPACE.encode()

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero(data[:-2] == first_byte)
        offsets = offsets[
            (data[offsets + 1] == second_byte) & (data[offsets + 2] == third_byte)
        ]
        return (
            offsets[:0] if spans_words else offsets[np.diff(offsets, prepend=-4) != 3]
        )

    def encode_words(words: pa.Array) -> pa.Array:
        # Sort for CPU cache locality: words with a common prefix reuse the same transitions.
        order = pc.sort_indices(words)
        ids = []
        offsets = [0]
        for text in words.take(order).to_numpy(zero_copy_only=False):
            ids += lattice.encode(text)
            offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        return encoded.take(pc.sort_indices(order))

    return WordCache(find_boundaries, encode_words)


def _find_common_boundary(backpointers: list[str], window_length: int) -> int:
    """Return the last boundary shared by all paths that a later piece could extend."""
    heads = set(range(len(backpointers) - 1 - window_length, len(backpointers)))
    while len(heads) > 1:
        head = max(heads)
        heads.remove(head)
        heads.add(head - len(backpointers[head]))
    return heads.pop()


def _backtrack(backpointers: list[str], end: int) -> list[str]:
    pieces = []
    while end:
        pieces.append(backpointers[end])
        end -= len(backpointers[end])
    return pieces[::-1]
