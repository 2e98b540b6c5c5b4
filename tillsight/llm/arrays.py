"""Vectorised NumPy helpers for the variable-length sequences in an Arrow batch."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order.

    Avoids ``np.unique``, whose hash table is much slower than a sort on large integer arrays.
    """
    values = np.sort(values)
    return values[run_starts(values)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Ragged:
    """A ragged array with flat storage: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """View an Arrow string or binary array as numeric rows. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self, arrow_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Convert to an Arrow array with one binary or string value per row."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        buffers = [None, *map(pa.py_buffer, buffers)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            arrow_type
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``values`` to row indices."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return a ragged array with one row per ``[start, end)`` span of ``values``."""
        lengths = ends - starts
        return Ragged(
            self.values[index_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.from_arrow(self.to_arrow().take(indices), self.values.dtype)

    def value_counts(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_start = run_starts(sorted_rows.values)
        is_start[self.offsets[:-1][self.lengths > 0]] = True
        starts = np.flatnonzero(is_start)
        distinct = Ragged(
            sorted_rows.values[starts], np.searchsorted(starts, self.offsets)
        )
        return distinct, np.diff(starts, append=len(is_start))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of True runs in ``mask``, split at row boundaries."""
        continues = np.zeros(len(mask) + 1, dtype=bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)
