"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorized batch processing."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds ``target_size`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given ``starts`` and ``lengths``."""
        offsets = lengths_to_offsets(lengths)
        return Ragged(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @staticmethod
    def from_bytes(
        column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Interpret the bytes of a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    def to_bytes(self) -> pa.Array:
        """Return an Arrow binary array containing the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's entry in ``row_values`` once per element of that row."""
        return np.repeat(row_values, self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def totals(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` (one per element) by row. Empty rows yield zero."""
        non_empty = self.lengths > 0
        reduced = reducer.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def pick(self, indices: np.ndarray) -> "Ragged":
        """Filter each row to the values at the given flat ``indices``, which must be in ascending order."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def rows(self, selection: np.ndarray) -> "Ragged":
        indices = Ragged.ranges(self.offsets[:-1][selection], self.lengths[selection])
        return indices.holding(self.values[indices.values])

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_boundary[self.offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        return self.holding(values).pick(run_offsets[:-1]), np.diff(run_offsets)


def cross_join_ranges(
    left_starts: np.ndarray,
    left_lengths: np.ndarray,
    right_starts: np.ndarray,
    right_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Cartesian product of the indices in each left range and its corresponding right range."""
    left = Ragged.ranges(left_starts, left_lengths)
    right = Ragged.ranges(left.spread(right_starts), left.spread(right_lengths))
    return right.spread(left.values), right.values
