"""Ragged arrays: variable-length sequences stored in one flat array for vectorized NumPy operations."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def part(self, rows: slice) -> "Ragged":
        """Return a slice of consecutive rows without copying their values."""
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return self.cut(self.bounds[rows], self.bounds[rows + 1])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Build a ragged array with one row per ``values[start:end]`` range."""
        return Ragged(
            self.values[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )


def to_ragged_bytes(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow string or binary column to ragged bytes. NULLs become empty rows."""
    column = column.cast(pa.large_binary())
    column = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).fill_null(b"")
    if not len(column):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    all_rows = Ragged(
        np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
    )
    return all_rows.part(slice(column.offset, column.offset + len(column)))


def to_binary_array(rows: Ragged) -> pa.Array:
    """Convert ragged bytes to an Arrow binary array."""
    buffers = [None, pa.py_buffer(rows.bounds), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.bounds) - 1, buffers)


def to_list_array(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records by row index into one Arrow list of structs per row, preserving their order within each row."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(
        np.argsort(row_indices, kind="stable")
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
            np.int32
        ),
        records,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into consecutive batches of at most ``max_size`` values. An oversized row gets its own batch."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys in ascending order and return them with their original indices.

    When a key and its index fit in one int64, sorting the packed values is several times faster than ``argsort``.
    """
    index_bits = max(len(keys) - 1, 1).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
