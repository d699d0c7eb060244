"""Tokenize a batch of texts and compute 64-bit word and shingle hashes.

Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.ragged import RaggedArray, concat_ranges

# Increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_words_with_lengths(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return ordered word hashes per text and each word's byte length. Null texts have no words."""
    # Pad with eight spaces to terminate each text's last word and keep 8-byte reads in bounds.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " " * 8
    )
    encoded = RaggedArray.of_bytes(padded)
    in_word = (encoded.values != ord(" ")) & (
        encoded.values - ord("\t") > ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    hashes = _hash_spans(encoded.values, starts, lengths)
    return RaggedArray(hashes, np.searchsorted(starts, encoded.offsets)), lengths


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    return hash_words_with_lengths(texts)[0]


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. Shorter rows yield one shingle, and empty rows none."""
    sizes = word_hashes.sizes
    shingle_counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = concat_ranges(word_hashes.offsets[:-1], shingle_counts)
    available_words = np.repeat(sizes, shingle_counts)
    hashes = word_hashes.values[starts]
    for offset in range(1, width):
        extended = mix64(hashes) + word_hashes.values.take(starts + offset, mode="clip")
        hashes = np.where(offset < available_words, extended, hashes)
    return RaggedArray.of_sizes(hashes, shingle_counts)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    u64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    first_chunks = u64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(first_chunks ^ lengths.view(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = u64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] :][: lengths[index]]
        )
    return hashes
