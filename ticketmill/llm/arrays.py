"""NumPy and Arrow array helpers used inside Spark tasks.

Ragged arrays are stored flat with offsets: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys

import numpy as np
import pyarrow as pa
import xxhash


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, using the SplitMix64 constants."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return a deterministic odd multiplier per position, for order-sensitive sums of hashes."""
    return mix64(np.arange(count, dtype=np.uint64), seed) | np.uint64(1)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    digest = xxhash.xxh3_64_intdigest
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([digest(value, seed) for value in values], np.uint64)


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, treating booleans as 0 or 1. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    if non_empty.any():
        starts = offsets[:-1][non_empty]
        totals[non_empty] = np.add.reduceat(
            values[: offsets[-1]], starts, dtype=totals.dtype
        )
    return totals


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = bounds_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key changes value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the values that occur more than once, in ascending order."""
    sorted_values = np.sort(values)
    return distinct(sorted_values[~run_start_mask(sorted_values)])


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` present in ``sorted_values``, which must be ascending."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any ``[start, end)`` interval."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def find_true_runs(
    mask: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values within each segment."""
    edges = np.append(np.flatnonzero(run_start_mask(mask, segment_ids)), len(mask))
    is_set = mask[edges[:-1]]
    return edges[:-1][is_set], edges[1:][is_set]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value to avoid per-element serialization in Spark."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column without nulls."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow list-of-structs array from offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def release_memory() -> None:
    """Return freed memory to the OS so the process does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
