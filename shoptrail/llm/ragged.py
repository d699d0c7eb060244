"""Variable-length rows stored in one flat array, for vectorised NumPy operations on a batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Build from flat values and row sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from an Arrow array of numeric lists. Nulls become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build a zero-copy byte view of an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights`` by row, given one weight per value."""
        return np.diff(np.concatenate([[0], np.cumsum(weights)])[self.offsets])

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at ``indices``, in the given order."""
        sizes = self.sizes[indices]
        return self.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def heads(self, sizes: np.ndarray) -> Self:
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return self.of_sizes(
            self.values[concat_ranges(self.offsets[:-1], sizes)], sizes
        )

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        unique_idx = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            sorted_rows.values[unique_idx], np.searchsorted(unique_idx, self.offsets)
        )

    def padded(self, width: int) -> np.ndarray:
        """Return a dense matrix with each row right-padded with zeros to ``width``."""
        matrix = np.zeros((len(self), width), self.values.dtype)
        matrix[np.arange(width) < self.sizes[:, None]] = self.values
        return matrix

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])
