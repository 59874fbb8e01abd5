"""Ragged arrays stored as flat values plus offsets, for efficient use with NumPy and Arrow."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(offsets[-1])
    return values


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


class Ragged(NamedTuple):
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """Create a zero-copy view of an Arrow column's bytes as `dtype` values."""
        if not len(column):
            return cls(np.empty(0, dtype), counts_to_offsets([]))
        column = column.cast(pa.binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(column) + 1, 4 * column.offset
        ).astype(int)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per sequence."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def ended_by(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to each sequence."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))


def concat_ragged(parts: list[Ragged]) -> Ragged:
    """Concatenate ragged arrays, preserving the order of their sequences."""
    counts = np.concatenate([part.counts for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), counts_to_offsets(counts)
    )
