"""A two-state linear-chain conditional random field (CRF), vectorized across sequences.

Sequences are concatenated, and ``is_first`` marks the first item of each. An item's ``score`` is
the log-odds of state 1 based on its own features, and ``transitions[a, b]`` is the log-weight of
the transition from state ``a`` to state ``b``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np

from ticketmill.llm import arrays

# Clip scores to this magnitude: larger ones add no information and could overflow weight products.
MAX_SCORE = 30.0

# Process sequences in blocks of about this many items so the arrays fit in the CPU cache.
BLOCK_ITEMS = 1 << 15


class FeatureMatrix(Protocol):
    """A matrix with one row per item, in any storage format."""

    shape: tuple[int, int]

    def __matmul__(self, weights: np.ndarray) -> np.ndarray: ...

    def __rmatmul__(self, residuals: np.ndarray) -> np.ndarray: ...


def marginals(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each item's marginal probability of state 1, given its whole sequence."""
    probs = np.empty(len(scores))
    for block in _iter_blocks(is_first):
        emissions, forward, backward = _forward_backward(
            scores[block], is_first[block], transitions
        )
        probs[block] = 1 / (1 + emissions / (forward * backward))
    return probs


def fit(
    features: FeatureMatrix,
    labels: np.ndarray,
    is_first: np.ndarray,
    l2_penalty: float,
    n_iter: int,
    rests_in_0: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions by L2-regularized maximum likelihood.

    With ``rests_in_0``, each sequence is assumed to be in state 0 before its first item and after
    its last. Entering and leaving state 1 then cost the same at any position, so only the 1-to-1
    transition weight is learned.
    """
    is_trainable = np.array([not rests_in_0] * 3 + [True])
    successors = np.flatnonzero(~is_first)
    observed = np.bincount(
        2 * labels[successors - 1].astype(int) + labels[successors], minlength=4
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        scores = features @ parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        probs, expected = _compute_expectations(scores, is_first, transitions)
        gradient = np.append(
            (probs - labels) @ features, (expected - observed) * is_trainable
        )
        return gradient + l2_penalty * parameters

    parameters = minimize(compute_gradient, features.shape[1] + 4, n_iter)
    return parameters[:-4], parameters[-4:].reshape(2, 2)


def fit_logistic_regression(
    features: FeatureMatrix, labels: np.ndarray, l2_penalty: float, n_iter: int
) -> np.ndarray:
    """Fit logistic regression weights by treating each item as a sequence of length one."""
    return fit(features, labels, np.ones(len(labels), bool), l2_penalty, n_iter)[0]


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray], n_params: int, n_iter: int
) -> np.ndarray:
    """Minimize with Rprop. Per-parameter step sizes let rare features train as fast as others."""
    parameters = np.zeros(n_params)
    step_sizes = np.full(n_params, 0.3)
    prev_direction = np.zeros(n_params)
    for _ in range(n_iter):
        direction = np.sign(gradient(parameters))
        agreement = direction * prev_direction
        step_sizes *= np.where(agreement > 0, 1.2, np.where(agreement < 0, 0.5, 1))
        prev_direction = np.where(agreement < 0, 0, direction)
        parameters -= prev_direction * step_sizes.clip(max=2, out=step_sizes)
    return parameters


def _iter_blocks(is_first: np.ndarray) -> Iterator[slice]:
    """Iterate over consecutive block slices aligned to sequence boundaries."""
    starts = np.flatnonzero(is_first)
    starts = starts[arrays.run_start_mask(starts // BLOCK_ITEMS)]
    return map(slice, starts, [*starts[1:], len(is_first)])


def _compute_expectations(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`marginals` and the expected counts of the four transitions."""
    probs = np.empty(len(scores))
    expected = np.zeros(4)
    for block in _iter_blocks(is_first):
        emissions, forward, backward = _forward_backward(
            scores[block], is_first[block], transitions
        )
        probs[block] = 1 / (1 + emissions / (forward * backward))
        prev_odds, next_odds = forward[:-1], backward[1:]
        odds = [np.ones(len(prev_odds)), next_odds, prev_odds, prev_odds * next_odds]
        pair_weights = np.exp(transitions).reshape(4, 1) * odds
        expected += pair_weights @ (~is_first[block][1:] / pair_weights.sum(axis=0))
    return probs, expected


def _forward_backward(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's emission, forward and backward odds of state 1.

    Both the forward and backward odds include the item's own emission.
    """
    emissions = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    weights = np.exp(transitions)
    is_last = np.roll(is_first, -1)
    forward = _prefix_scan(_build_step_matrices(emissions, is_first, weights))
    backward = _prefix_scan(
        _build_step_matrices(emissions[::-1], is_last[::-1], weights.T)
    )[::-1]
    return emissions, forward, backward


def _build_step_matrices(
    emissions: np.ndarray, is_first: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build matrices where ``[a, b, i]`` is the weight of moving from ``a`` to ``b`` at item ``i``."""
    steps = np.where(is_first, 1.0, weights[:, :, None])
    steps[:, 1] *= emissions
    return steps


def _prefix_scan(steps: np.ndarray) -> np.ndarray:
    """Return the odds of state 1 after each step. The first step must start a sequence.

    Adjacent step matrices are multiplied pairwise and scanned recursively, so even a sequence of a
    million items needs only twenty levels of vectorized operations.
    """
    odds = np.ones(steps.shape[2])
    if len(odds) > 1:
        left = steps[:, :, 0:-1:2]
        right = steps[:, :, 1::2]
        products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        odds[1::2] = _prefix_scan(products / products[0, 0])
    prev_odds = np.append(1.0, odds[1:-1:2])
    even = steps[:, :, 0::2]
    odds[0::2] = (even[0, 1] + prev_odds * even[1, 1]) / (
        even[0, 0] + prev_odds * even[1, 0]
    )
    return odds
