"""Exact binomial tail probabilities and confidence bounds."""

from __future__ import annotations

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, rate)``."""
    if successes < 0:
        return 0.0
    if successes >= trials:
        return 1.0
    if successes > (trials + 1) * rate:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - rate)
    failures = trials - successes
    log_comb = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    last_term = math.exp(
        log_comb + successes * math.log(rate) + failures * math.log1p(-rate)
    )
    # Terms decrease from the last one down; truncate where they fall below double precision.
    n_terms = min(successes, 50 + int(10 * math.sqrt(successes)))
    counts = np.arange(successes, successes - n_terms, -1)
    ratios = counts / (trials - counts + 1) * (1 - rate) / rate
    return min(1.0, last_term * (1 + float(np.cumprod(ratios).sum())))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
