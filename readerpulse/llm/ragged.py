"""Ragged arrays stored as flat values and offsets, for vectorizing NumPy calls across documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given ``starts`` and ``sizes``."""
        ends = np.cumsum(sizes, dtype=np.int64)
        values = np.repeat(starts - (ends - sizes), sizes)
        values += np.arange(len(values))
        return cls(values, np.concatenate([[0], ends]))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Return a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> "Ragged":
        return cls.of_sizes(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def to_bytes(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given ``values``."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        indices = Ragged.of_ranges(starts, self.offsets[rows + 1] - starts)
        return indices.holding(self.values[indices.values])

    def between(self, start: int, end: int) -> "Ragged":
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Return the first ``sizes[i]`` values of each row ``i``."""
        indices = Ragged.of_ranges(self.offsets[:-1], sizes)
        return indices.holding(self.values[indices.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of rows delimited by ``group_offsets`` into a single row."""
        return Ragged(self.values, self.offsets[group_offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sorted(self) -> "Ragged":
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def distinct(self) -> "Ragged":
        """Return each row sorted and deduplicated."""
        sorted_rows = self.sorted()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def sums(self, dtype: np.dtype | type = np.int64) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row. Values may be vectors."""
        non_empty = self.sizes > 0
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def counts(self, num_bins: int) -> np.ndarray:
        """Return a matrix of per-row counts of each integer in ``range(num_bins)``."""
        flat_indices = np.repeat(np.arange(len(self)) * num_bins, self.sizes)
        np.add(
            flat_indices,
            self.values,
            out=flat_indices,
            dtype=np.int64,
            casting="unsafe",
        )
        return np.bincount(flat_indices, minlength=len(self) * num_bins).reshape(
            len(self), num_bins
        )
