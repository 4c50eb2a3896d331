"""NumPy utilities for processing batches within a Spark task.

A batch of variable-length rows is stored as one flat array and its row offsets, called *bounds*: row ``i`` is
``values[bounds[i]:bounds[i+1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine hashes with integers element-wise into new, order-sensitive hashes."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    positions = np.repeat(starts - bounds[:-1], sizes)
    positions += np.arange(bounds[-1])
    return positions


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(
        len(bounds) - 1,
        {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64),
    )
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    sums[non_empty_rows] = np.add.reduceat(
        values, bounds[non_empty_rows], dtype=sums.dtype
    )
    return sums


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode keys or matrix rows in order of appearance. Return the codes and each code's first index."""
    keys = np.ascontiguousarray(keys)
    byte_width = keys.itemsize * (keys.shape[1] if keys.ndim > 1 else 1)
    arrow_type = pa.uint64() if byte_width == 8 else pa.binary(byte_width)
    column = pa.Array.from_buffers(arrow_type, len(keys), [None, pa.py_buffer(keys)])
    codes = column.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing.

    Callers can append a default value to a parallel array so that -1 selects it.
    """
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack numeric rows into a binary column to avoid per-element serialization in Spark."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a numeric list column. Null lists are treated as empty."""
    return column.flatten().to_numpy(), sizes_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )
