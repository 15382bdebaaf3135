"""Shrink the missing rates of stations with few rows toward the network-wide rate using a beta-binomial model.

The likelihood depends only on the histograms of missing, present and total row counts per station. These are
aggregated in Spark and are the only data collected to the driver. With N rows there are fewer than
sqrt(2 N) + 1 distinct counts, so each histogram stays below 1.5 million entries for a trillion rows.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import percentage
from gaugelake.operators.metrics import missing_counts
from gaugelake.sources.scratch import materialize

MIN_PARAMETER = 0.001
MAX_PARAMETER = 100_000.0


class Histogram(NamedTuple):
    """Distinct row counts and the number of stations with each count."""

    counts: np.ndarray
    stations: np.ndarray

    def log_rising(self, x: float) -> float:
        """Sum the log rising factorial, log(x * (x + 1) * ... * (x + count - 1)), over all stations."""
        return self.stations @ (
            np.fromiter(map(math.lgamma, x + self.counts), float) - math.lgamma(x)
        )

    def slope(self, x: float) -> float:
        """Return the derivative of ``log_rising`` at ``x``."""
        return self.stations @ (_digamma(x + self.counts) - _digamma(x))


def shrink_rates(raw: DataFrame) -> DataFrame:
    """Return each station's counts and ``smoothed_percentage``, with the network-wide ``alpha`` and ``beta``."""
    renames = {"total_new": "total_observations", "missing_new": "missing_observations"}
    counts = materialize(
        missing_counts(raw).withColumnsRenamed(renames), "station-counts"
    )
    total = F.col("total_observations")
    missing = F.col("missing_observations")
    histograms = (
        counts.select(F.posexplode(F.array(missing, total - missing, total)))
        .groupBy("pos", "col")
        .count()
    )
    bins = np.array(sorted(histograms.collect()), dtype=float).reshape(-1, 3)
    alpha, beta = fit_beta_binomial(
        *(Histogram(*bins[bins[:, 0] == pos, 1:].T) for pos in range(3))
    )
    smoothed = percentage(missing + alpha, total + alpha + beta)
    return counts.withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta), "smoothed_percentage": smoothed}
    )


def fit_beta_binomial(
    missing: Histogram, present: Histogram, total: Histogram
) -> tuple[float, float]:
    """Return the maximum likelihood estimates of ``alpha`` and ``beta`` within the parameter bounds.

    Each alpha has a unique optimal beta. A coarse grid search brackets the optimal alpha, and bisection
    on the derivative refines it. This also works when the optimum lies on a boundary.
    """

    def fit_beta(alpha: float) -> float:
        return _find_maximum(
            lambda beta: present.slope(beta) - total.slope(alpha + beta)
        )

    def profile_log_likelihood(alpha: float) -> float:
        beta = fit_beta(alpha)
        return (
            missing.log_rising(alpha)
            + present.log_rising(beta)
            - total.log_rising(alpha + beta)
        )

    grid = np.geomspace(MIN_PARAMETER, MAX_PARAMETER, 25).tolist()
    best_index = grid.index(max(grid, key=profile_log_likelihood))
    bracket = grid[max(best_index - 1, 0) : best_index + 2]
    alpha = _find_maximum(
        lambda alpha: missing.slope(alpha) - total.slope(alpha + fit_beta(alpha)),
        bracket[0],
        bracket[-1],
    )
    return alpha, fit_beta(alpha)


def _find_maximum(
    derivative: Callable[[float], float],
    low: float = MIN_PARAMETER,
    high: float = MAX_PARAMETER,
) -> float:
    """Bisect to find where ``derivative`` changes from positive to negative, or return a bound if it never does."""
    if derivative(high) > 0:
        return high
    while high > low * (1 + 1e-11):
        mid = math.sqrt(low * high)
        low, high = (mid, high) if derivative(mid) > 0 else (low, mid)
    return low


def _digamma(x):
    """Approximate the derivative of log-gamma using its asymptotic series at x + 10 and the recurrence relation."""
    z = x + 10
    r = 1 / (z * z)
    series = (
        np.log(z)
        - 0.5 / z
        - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    )
    return series - sum(1 / (x + step) for step in range(10))
