"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a shingle's hash select a bucket. Each bucket stores its minimum hash in a 16-bit
register with a floating-point-style encoding: the leading zero count and the bits that follow.
Empty buckets are densified by copying and flagging another bucket's register, so short texts don't
collide in LSH bands just because they have many empty buckets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm import arrays
from ticketmill.llm.words import TokenizedWords, window_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS

# Register layout, high to low bits: densified flag, 5-bit leading zero count, mantissa.
REGISTER_DTYPE = np.dtype("<u2")
DENSIFIED_FLAG = 1 << 15
MAX_ZEROS = 31
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
FRACTION_BITS = 53


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text with no words yields none.
    """
    words = TokenizedWords(pc.ascii_lower(texts))
    # Short texts are padded with zeros, which add nothing to a window's hash.
    padded_counts = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    padded_offsets = arrays.bounds_from_sizes(padded_counts)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()

    counts = np.maximum(padded_counts - shingle_size + 1, 0)
    hashes = window_hashes(
        padded, arrays.concat_ranges(padded_offsets[:-1], counts), shingle_size
    )
    offsets = arrays.bounds_from_sizes(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = arrays.run_start_mask(hashes, arrays.parent_indices(offsets))
    return hashes[is_first], arrays.bounds_from_sizes(
        arrays.segment_sums(is_first, offsets)
    )


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each set returned by :func:`build_shingle_sets`."""
    flat_indices = arrays.parent_indices(offsets) * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(int)
    is_min = arrays.run_start_mask(flat_indices)
    remaining_bits = (hashes[is_min] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - FRACTION_BITS
    )
    fraction, exponent = np.frexp(np.maximum(remaining_bits, 1).astype(np.float64))
    leading_zeros = np.minimum(FRACTION_BITS - exponent, MAX_ZEROS)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(int)

    registers = np.full((len(offsets) - 1, BUCKETS), DENSIFIED_FLAG, REGISTER_DTYPE)
    registers.flat[flat_indices[is_min]] = leading_zeros << MANTISSA_BITS | mantissa
    _densify(registers)
    return registers


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other set and the number of buckets used."""
    is_filled = registers < DENSIFIED_FLAG
    matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_buckets = np.count_nonzero((other_registers < DENSIFIED_FLAG) | is_filled, axis=1)
    return (
        np.maximum(matches - expected_collisions(size, other_sizes), 0) / n_buckets,
        n_buckets,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima near ``x`` collide if
    they fall in the same mantissa step, whose mean width is ``x / 2**bits / (2 ln 2)``.
    """
    load = (size + other_sizes) / BUCKETS
    fraction = size / (size + other_sizes)
    step = 2.0**-MANTISSA_BITS / (2 * math.log(2))
    return BUCKETS * step * fraction * (1 - fraction) * (1 - np.exp(-load) * (1 + load))


def may_reach_threshold(
    estimates: np.ndarray, n_buckets: np.ndarray, threshold: float, miss_rate: float
) -> np.ndarray:
    """Return False where the Chernoff bound rules out a true similarity of ``threshold`` or more."""
    expected = min(threshold, 0.99)
    observed = np.clip(estimates, 1e-9, expected)
    divergence = observed * np.log(observed / expected) + (1 - observed) * np.log(
        (1 - observed) / (1 - expected)
    )
    return n_buckets * divergence <= -math.log(miss_rate)


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that stays within ``miss_rate`` for pairs at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def _densify(registers: np.ndarray) -> None:
    """Fill each empty bucket from the first non-empty one in its fixed pseudorandom probe order."""
    keys = arrays.mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    is_filled = registers < DENSIFIED_FLAG
    rows, empty = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in np.argsort(keys, axis=0):
        source = probes[empty]
        found = is_filled[rows, source]
        registers[rows[found], empty[found]] = (
            registers[rows[found], source[found]] | DENSIFIED_FLAG
        )
        rows, empty = rows[~found], empty[~found]
