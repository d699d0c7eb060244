"""Batch tokenization with a per-task cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm.ragged import RaggedArray, slice_by_weight

_REMEMBERED_WORDS = 600_000
_WORDS_PER_BATCH = 20_000
_WORDS_PER_STRING = 100
_BYTES_PER_BATCH = 256 * 1024


def vocabulary_path(name: str) -> str:
    """Return the path to ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass its path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast it to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class WordCache:
    """Encodes texts word by word, caching the token ids of a bounded number of words.

    ``find_boundaries`` returns the byte offsets that no token can span. ``encode`` returns the
    token ids for each word in a batch.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.Array],
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[self._find_cuts(text_bytes.values)] = is_boundary[
            text_bytes.offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(RaggedArray(text_bytes.values, boundaries).to_bytes())
        # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        offsets = ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_bytes.offsets)
        ]
        return RaggedArray(ids.values.to_numpy(), offsets.astype(np.int64))

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].cast(pa.string())
        batches = (
            new_words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._words, self._ids = (
            dict_encoded.dictionary[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        return ids.take(dict_encoded.indices[num_cached:])


def build_text_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], RaggedArray]:
    """Build a text-to-ids encoder from a ``tokenizers`` file. No special tokens are added."""
    # Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> RaggedArray:
        id_arrays = [pa.array([], pa.list_(pa.int32()))]
        for chunk in slice_by_weight(
            RaggedArray.of_bytes(texts).sizes, _BYTES_PER_BATCH
        ):
            encodings = tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
            )
        return RaggedArray.of_lists(pa.concat_arrays(id_arrays))

    if not _splits_at_spaces(tokenizer):
        return encode_texts
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: pa.Array) -> pa.Array:
        # Tokenizer calls are costly: join words at guaranteed boundaries, then split by byte length.
        word_bytes = RaggedArray.of_bytes(words)
        is_split = ~np.isin(
            word_bytes.offsets, _find_space_boundaries(word_bytes.values)
        )
        is_split[::_WORDS_PER_STRING] = True
        joined = (
            RaggedArray(word_bytes.values, word_bytes.offsets[is_split])
            .to_bytes()
            .cast(pa.string())
        )
        ids = encode_texts(joined).values
        token_ends = np.cumsum(token_lengths[ids])
        return RaggedArray(
            ids, np.searchsorted(token_ends, word_bytes.offsets, "right")
        ).to_lists()

    return WordCache(_find_space_boundaries, encode_words)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether tokens preserve the input bytes and a space after a word starts a new token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_space_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces after visible ASCII or U+00C0 to U+07FF (all non-whitespace)."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    return spaces[
        (0x20 < prev_byte) & (prev_byte < 0x7F)
        | (0xC3 <= lead_byte) & (lead_byte <= 0xDF)
    ]
