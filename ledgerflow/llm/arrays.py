"""NumPy helpers for ragged arrays, stored as a flat array of values and row `offsets`.

Row `i` is `values[offsets[i]:offsets[i + 1]]`. This matches Arrow's layout, allowing zero-copy conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with one more value. The result is order-sensitive."""
    return mix64(hashes * _GOLDEN_GAMMA + values)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from columns of non-negative integers."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes = extend_hash(hashes, column.astype(np.uint64, copy=False))
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def representative_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each ID. IDs must cover a contiguous range from 0."""
    indices = np.empty(ids.max(initial=-1) + 1, np.int64)
    indices[ids] = np.arange(len(ids))
    return indices


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `queries` in the sorted `keys` and return the matching indices in `queries` and in `keys`."""
    key_indices = np.searchsorted(keys, queries)
    in_bounds = np.flatnonzero(key_indices < len(keys))
    match_indices = in_bounds[keys[key_indices[in_bounds]] == queries[in_bounds]]
    return match_indices, key_indices[match_indices]


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each row as one binary value. Without `offsets`, `values` must be a matrix."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Convert each row to an Arrow list. Without `offsets`, `values` must be a matrix."""
    if offsets is None:
        values, offsets = values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix. Every list must contain `width` numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
