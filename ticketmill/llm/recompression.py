"""Map identical word windows to identical high-level symbols using recompression (Jeż, 2013).

A text starts as one symbol per word and is compressed in steps. A *run step* replaces each run of a
repeated symbol with a new symbol. A *pair step* hash-partitions the symbols into left and right
sets, and merges each left symbol that is followed by a right symbol. A new symbol is the hash of
its parts, so all tasks derive the same symbols without sharing a dictionary, and all steps run in a
single pass.

Merges depend only on adjacent symbols, so a step can compress two occurrences of a window
differently only at their boundaries. Trimming the boundary symbols that could merge outwards leaves
the window's *interior*, which is identical in every occurrence regardless of context.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from ticketmill.llm import arrays

# Run steps are infrequent: runs of equal pairs are rare, and each run step trims two symbols from
# an interior.
STEPS_PER_RUN_STEP = 6


class CompressionStep(NamedTuple):
    """Result of a compression step. Gap ``i`` precedes symbol ``i``; a final gap marks the end."""

    names: np.ndarray
    # Indices of the input gaps that remain after the step.
    gaps: np.ndarray
    # For each input gap, the output gap that an interior starting (or ending) there maps to.
    begins: np.ndarray
    ends: np.ndarray


def compress_runs(symbols: np.ndarray) -> CompressionStep:
    is_boundary = np.append(arrays.run_start_mask(symbols), True)
    gaps = np.flatnonzero(is_boundary)
    merged = symbols[gaps[:-1]]
    run_lengths = np.diff(gaps).astype(np.uint64)
    is_run = run_lengths > 1
    merged[is_run] = _hash_pair(merged[is_run], run_lengths[is_run])
    next_gap = np.cumsum(is_boundary)
    begins = np.minimum(next_gap, len(merged))
    return CompressionStep(
        merged, gaps, begins, np.maximum(next_gap - is_boundary - 1, 0)
    )


def compress_pairs(symbols: np.ndarray, seed: int) -> CompressionStep:
    is_left = (symbols * arrays.hash_multipliers(1, seed)).view(np.int64) < 0
    after_left = np.append(False, is_left)
    before_right = np.append(~is_left, False)
    is_boundary = ~(after_left & before_right)
    gaps = np.flatnonzero(is_boundary)
    merged_gaps = np.flatnonzero(~is_boundary)
    new_gap = np.cumsum(is_boundary) - 1
    merged = symbols[gaps[:-1]]
    merged[new_gap[merged_gaps]] = _hash_pair(
        symbols[merged_gaps - 1], symbols[merged_gaps]
    )
    return CompressionStep(
        merged, gaps, new_gap + before_right, new_gap - (after_left & is_boundary)
    )


def interior_symbols(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the top-level symbol of the ``window`` word hashes at each offset in ``starts``.

    The symbol represents the window's interior after the last step at which it still covers at
    least half the window. Identical windows always share a symbol, and adjacent windows often do.
    """
    min_length = max(1, window // 2)
    top_symbols = np.zeros(len(starts), np.uint64)
    symbols = word_hashes
    word_offsets = np.arange(len(word_hashes) + 1)
    active = np.arange(len(starts))
    begin = starts
    end = starts + window
    for step_index in count():
        if not len(active):
            break
        is_run_step = step_index % STEPS_PER_RUN_STEP == 0
        step = (
            compress_runs(symbols)
            if is_run_step
            else compress_pairs(symbols, step_index)
        )
        word_offsets = word_offsets[step.gaps]
        next_begin = step.begins[begin]
        next_end = step.ends[end]
        is_long_enough = word_offsets[next_end] - word_offsets[next_begin] >= min_length
        finished = np.flatnonzero(~is_long_enough)
        pending = np.flatnonzero(is_long_enough)
        if len(finished):
            top_symbols[active[finished]] = _hash_sequences(
                symbols, begin[finished], end[finished]
            )
        symbols = step.names
        active = active[pending]
        begin = next_begin[pending]
        end = next_end[pending]
    return top_symbols


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return arrays.mix64(first * arrays.hash_multipliers(1) + second)


def _hash_sequences(
    symbols: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Hash each ``[begin, end)`` range of symbols from its first symbol and all adjacent pairs."""
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(_hash_pair(symbols[:-1], symbols[1:]))
    )
    return _hash_pair(symbols[begin], prefix_sums[end - 1] - prefix_sums[begin])
