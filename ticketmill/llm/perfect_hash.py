"""A minimal perfect hash function (Limasset et al., "Fast and Scalable Minimal Perfect Hashing").

It maps ``n`` keys to slots 0 to ``n - 1`` without storing them. Each level is a bitmap with two bits
per remaining key. A key with no collision sets its bit, and colliding keys move to the next level.
A key's slot is its rank: the number of set bits before its own. A lookup probes about 1.6 levels.
"""

from __future__ import annotations

import numpy as np

from ticketmill.llm import arrays

WORD_DTYPE = np.dtype("<u8")
WORD_BITS = 64
BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash, defined by its level sizes in words and the concatenated bitmaps."""

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self._levels = arrays.bounds_from_sizes(level_sizes.astype(np.int64))
        self._words = words
        self._set_before = arrays.bounds_from_sizes(
            np.bitwise_count(words).astype(np.int64)
        )

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(arrays.find_duplicates(keys)):
            raise ValueError("keys must be unique")
        levels = []
        while len(keys):
            n_bits = -(-BITS_PER_KEY * len(keys) // WORD_BITS) * WORD_BITS
            positions = _places(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(
                np.packbits(has_single_key, bitorder="little").view(WORD_DTYPE)
            )
            keys = keys[~has_single_key[positions]]
        level_sizes = np.array([len(level) for level in levels], WORD_DTYPE)
        return cls(level_sizes, np.concatenate([np.zeros(0, WORD_DTYPE), *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        words = np.frombuffer(data, WORD_DTYPE)
        n_levels = int(words[0])
        return cls(words[1 : 1 + n_levels], words[1 + n_levels :])

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bitmap words as 64-bit integers."""
        level_sizes = np.diff(self._levels)
        return (
            np.append(len(level_sizes), level_sizes).astype(WORD_DTYPE).tobytes()
            + self._words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self._levels[:-1], self._levels[1:])):
            if not len(pending):
                break
            positions = _places(keys[pending], level, (end - start) * WORD_BITS)
            word_index = start + positions // WORD_BITS
            bit_mask = np.uint64(1) << (positions % WORD_BITS).astype(WORD_DTYPE)
            is_set = self._words[word_index] & bit_mask != 0
            rank = self._set_before[word_index] + np.bitwise_count(
                self._words[word_index] & (bit_mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (arrays.mix64(keys.view(np.uint64), level) % np.uint64(n_bits)).astype(
        np.int64
    )
