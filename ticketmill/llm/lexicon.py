"""A per-worker cache keyed by string, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm import arrays


class StringCache:
    """Cache of binary values for the first ``capacity`` strings of at most ``longest`` bytes.

    There is no eviction: frequent strings appear early, so those left uncached are rare. Flat arrays
    use a third of the memory of a dict. Lookups compare the stored string to detect hash collisions.
    """

    def __init__(self, capacity: int, longest: int):
        self._capacity, self._longest = capacity, longest
        self._strings = pa.array([], pa.large_string())
        self._values = pa.array([], pa.large_binary())
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._strings)

    def values(
        self, strings: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return values for the distinct ``strings``, calling ``compute`` on cache misses."""
        hashes = self._hash(strings)
        cached = self._find(strings, hashes)
        is_miss = cached.is_null()
        misses = strings.filter(is_miss)
        computed = compute(misses)
        self._remember(misses, hashes[is_miss.to_numpy(zero_copy_only=False)], computed)
        return pc.replace_with_mask(cached, is_miss, computed)

    def _find(self, strings: pa.Array, hashes: np.ndarray) -> pa.Array:
        if not len(self):
            return pa.nulls(len(strings), self._values.type)
        # Search in ascending order for CPU cache locality.
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int32)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        is_hit = pc.equal(self._strings.take(indices), strings)
        return self._values.take(pc.if_else(is_hit, indices, None))

    def _remember(
        self, strings: pa.Array, hashes: np.ndarray, values: pa.Array
    ) -> None:
        is_cacheable = pc.binary_length(strings).to_numpy() <= self._longest
        to_add = np.flatnonzero(is_cacheable)[: self._capacity - len(self)]
        if not len(to_add):
            return
        to_add = to_add[np.argsort(hashes[to_add])]
        insert_at = np.searchsorted(self._hashes, hashes[to_add])
        self._hashes = np.insert(self._hashes, insert_at, hashes[to_add])
        self._places = np.insert(
            self._places, insert_at, len(self) + np.arange(len(to_add))
        )
        self._strings = pa.concat_arrays([self._strings, strings.take(to_add)])
        self._values = pa.concat_arrays([self._values, values.take(to_add)])

    @staticmethod
    def _hash(strings: pa.Array) -> np.ndarray:
        """Hash each string's length and its first and last eight bytes."""
        data, offsets = arrays.unpack_binary(strings, np.uint8)
        sizes = np.diff(offsets)
        window_sizes = np.minimum(sizes, 8)
        windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
        shifts = (64 - 8 * window_sizes).astype(np.uint64)
        prefixes = windows[offsets[:-1]] << shifts
        suffixes = windows[offsets[1:] - window_sizes] << shifts
        return arrays.mix64(arrays.mix64(prefixes) + suffixes) + sizes.astype(np.uint64)
