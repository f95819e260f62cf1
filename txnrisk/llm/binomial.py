"""Exact binomial tail probabilities and confidence bounds."""

import bisect
import math

import numpy as np


def lower_tail_probability(events: int, trials: int, rate: float) -> float:
    """Return the binomial CDF, P(X <= events). `events` must not exceed the mean."""
    if rate >= 1:
        return float(events >= trials)
    log_binomial_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    pmf = math.exp(
        log_binomial_coeff
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    # Truncate the sum: terms more than 40 standard deviations below `events` underflow a double.
    counts = np.arange(events, max(events - 20 * math.isqrt(trials) - 20, 0), -1)
    pmf_ratios = counts * (1 - rate) / ((trials - counts + 1) * rate)
    return pmf * (1 + float(np.cumprod(pmf_ratios).sum()))


def find_critical_value(trials: int, rate: float, alpha: float) -> int:
    """Return the largest event count k, up to the mean, with P(X <= k) <= `alpha`, or -1 if there is none."""
    candidates = range(int(trials * rate) + 1)
    return (
        bisect.bisect_right(
            candidates,
            alpha,
            key=lambda events: lower_tail_probability(events, trials, rate),
        )
        - 1
    )


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the event rate, at confidence level `1 - alpha`."""
    low = events / trials if trials else 1.0
    high = 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if lower_tail_probability(events, trials, mid) > alpha
            else (low, mid)
        )
    return high
