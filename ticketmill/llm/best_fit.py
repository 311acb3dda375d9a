"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Items are placed longest first into the open bin with the least free space that fits them. A segment
tree indexed by free space finds that bin in logarithmic time (Ding et al., "Fewer Truncations
Improve Language Modeling"). Items of equal length are interchangeable, as are bins with equal free
space, so one lookup places a whole batch. The plan has a few rows per possible length, regardless
of the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``items`` equal-length items to consecutive bins.

    Items are indexed longest first, and this batch starts at ``first_item``. Each bin from
    ``first_bin`` onward holds ``per_bin`` of them, packed contiguously from ``offset``.
    """

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Bin ranges indexed by free space. Each segment tree node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._series: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._series[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting ``(free_space, bins)`` for ``length``, or return None if none fit."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bins = self._series[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._series[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute bin placements for all items, given the item count for each length."""
    if invalid := [
        length for length in counts if length is None or not 0 < length <= capacity
    ]:
        raise ValueError(
            f"lengths must lie between 1 and {capacity}, unlike {invalid[:5]}"
        )
    open_bins, plan = OpenBins(capacity), []
    n_placed = n_bins = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, bins = open_bins.take_tightest(length) or (
                capacity,
                range(n_bins, n_bins + remaining),
            )
            # A bin that just received an item remains the best fit as long as another one fits.
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            n_items = per_bin * len(used_bins)
            plan.append(
                Placement(
                    length,
                    n_placed,
                    n_items,
                    used_bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            if free_space < capacity:
                open_bins.add(free_space, bins[len(used_bins) :])
            open_bins.add(free_space - per_bin * length, used_bins)
            n_placed = n_placed + n_items
            remaining = remaining - n_items
            n_bins = max(n_bins, used_bins.stop)
    return plan
