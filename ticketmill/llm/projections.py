"""Random projections of unit vectors, with windows and collision counts tuned to a target recall.

Counting collisions in query-centred windows follows Huang et al., "Query-Aware Locality-Sensitive
Hashing for Approximate Nearest Neighbor Search". The Gaussian projections of two vectors differ by
their distance times a standard normal variable, so a pair's collision count is binomial and the
collision threshold can be derived from the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from ticketmill.llm import binomial

# Window radius, as a multiple of the maximum distance between matching vectors.
WINDOW_DISTANCES = 1.8

# Positions are quantized to one byte. This step size covers four standard deviations on each side.
POSITION_DTYPE = np.int8
MIN_STEP = 1 / 32


@dataclass(frozen=True)
class ProjectionConfig:
    """LSH parameters for finding pairs with a cosine similarity of at least ``cosine``.

    A pair is verified if it collides on at least ``min_collisions`` of the ``lines`` projections. A
    window covers a fixed fraction of all vectors, so searching the whole table would be quadratic.
    Windows are therefore limited to *cells*: vectors with the same signs on ``sign_bits`` additional
    projections. There are ``cuts`` such hash tables, and a pair only needs to share a cell in one.
    """

    cosine: float
    lines: int
    reach: float
    min_collisions: int
    sign_bits: int
    cuts: int
    seed: int

    @classmethod
    def calibrated(
        cls, cosine: float, recall: float, lines: int, cells: float, seed: int = 0
    ) -> ProjectionConfig:
        """Tune for about ``cells`` cells. Bucketing and counting may each lose half of ``1 - recall``."""
        if not (0 < cosine <= 1 and 0 < recall < 1 and 0 < lines < 256):
            raise ValueError(
                "cosine and recall must lie between 0 and 1, and lines from 1 to 255"
            )
        miss_rate = (1 - recall) / 2
        collision_prob = math.erf(WINDOW_DISTANCES / math.sqrt(2))
        min_collisions = next(
            k
            for k in count()
            if binomial.binomial_cdf(k, lines, collision_prob) > miss_rate
        )
        radius = WINDOW_DISTANCES * max(math.sqrt(2 - 2 * cosine), 1e-6)

        sign_bits = math.ceil(math.log2(max(cells, 1)))
        same_cell_prob = (1 - math.acos(cosine) / math.pi) ** sign_bits
        n_tables = (
            math.ceil(math.log(miss_rate) / math.log1p(-same_cell_prob))
            if same_cell_prob < 1
            else 1
        )
        return cls(cosine, lines, radius, min_collisions, sign_bits, n_tables, seed)

    @property
    def cell_bytes(self) -> int:
        return math.ceil(self.sign_bits / 8)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's concatenated cell keys, ``cell_bytes`` bytes per hash table."""
        directions = self._directions(vectors.shape[1], self.cuts * self.sign_bits, 0)
        signs = (vectors @ directions > 0).reshape(
            len(vectors), self.cuts, self.sign_bits
        )
        return np.packbits(signs, axis=2).reshape(len(vectors), -1)

    def cell_numbers(self, cells: np.ndarray) -> np.ndarray:
        """Convert keys from :meth:`cells` to one integer id for each hash table in the input."""
        cell_ids = cells[:, :: self.cell_bytes or 1]
        cell_ids = cell_ids.astype(np.min_scalar_type(256**self.cell_bytes - 1))
        for byte in range(1, self.cell_bytes):
            cell_ids = cell_ids << 8 | cells[:, byte :: self.cell_bytes]
        return cell_ids

    def positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's quantized position on every projection."""
        quantized = np.floor(
            unit_vectors
            @ self._directions(unit_vectors.shape[1], self.lines, 1)
            / self._step
        )
        return quantized.clip(
            np.iinfo(POSITION_DTYPE).min, np.iinfo(POSITION_DTYPE).max
        ).astype(POSITION_DTYPE)

    def windows(self, positions: np.ndarray) -> CollisionWindows:
        """Build quantized windows. They contain the exact ones, so rounding loses no collisions."""
        return CollisionWindows(
            positions.T.astype(np.int16, order="C"), self._steps_in_reach
        )

    @property
    def _steps_in_reach(self) -> int:
        return max(math.floor(self.reach / MIN_STEP), 1)

    @property
    def _step(self) -> float:
        return max(self.reach / self._steps_in_reach, MIN_STEP)

    def _directions(
        self, dimensions: int, n_directions: int, stream_id: int
    ) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, n_directions)
        )


class CollisionWindows:
    """Per-projection index of each vector's rank and the range of ranks inside its window."""

    def __init__(self, positions: np.ndarray, radius: float):
        rank_dtype = np.min_scalar_type(2 * positions.shape[1])
        self._ranks, self._firsts, self._widths = np.empty(
            (3, *positions.shape), rank_dtype
        )
        for line, values in enumerate(positions):
            order = np.argsort(values, kind="stable")
            sorted_values = values[order]
            starts = np.searchsorted(sorted_values, sorted_values - radius)
            self._ranks[line, order] = np.arange(len(order))
            self._firsts[line, order] = starts
            self._widths[line, order] = (
                np.searchsorted(sorted_values, sorted_values + radius, "right") - starts
            )

    def collisions(self, queries: slice, candidates: slice) -> np.ndarray:
        """Count the projections on which each candidate falls inside each query's window."""
        counts = np.zeros(
            (queries.stop - queries.start, candidates.stop - candidates.start), np.uint8
        )
        for ranks, starts, widths in zip(self._ranks, self._firsts, self._widths):
            # Ranks are unsigned, so one below the window start wraps around and fails the width check.
            counts += (
                ranks[candidates] - starts[queries, None] < widths[queries, None]
            ).view(np.uint8)
        return counts
