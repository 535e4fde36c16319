"""Lanczos convergence checks for a graph's principal eigenvector, independent of where the vectors are stored.

A small residual is not sufficient: with two hubs of almost equal weight, any combination of their vectors has a small
residual. The error is bounded by the residual divided by the spectral gap, so the gap is confirmed by a second
iteration from a random vector (van Dorsselaer et al., "Computing probabilistic bounds for extreme eigenvalues of
symmetric matrices with the Lanczos method", 2000). An estimate that fails this check is never returned.

If one node dominates, a few passes prove the gap and the second iteration is skipped. The second eigenvalue is at most
the largest eigenvalue of the graph without that node (Cauchy interlacing), which is at most the largest factor by which
a pass scales an entry of any positive vector (Collatz-Wielandt bound).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The diagonal (alpha) and off-diagonal (beta) entry of each step. The first pair is the start vector's Rayleigh
# quotient and residual norm.
LanczosSteps = Iterator[tuple[float, float]]

# Maximum Euclidean distance between a confirmed estimate and the true eigenvector.
TOLERANCE = 1e-5

# Number of passes spent trying to prove the spectral gap before falling back to the second iteration.
GAP_CHECK_PASSES = 6

# Probability of a false positive because the random vector is nearly orthogonal to the second eigenvector.
_FAILURE_PROBABILITY = 1e-5


class ConvergenceCriteria(NamedTuple):
    """The target residual relative to the eigenvalue (``aim``) and the gap check's step limit (``patience``)."""

    aim: float
    patience: int | None


# Most rings have a wide spectral gap. Narrow gaps need a residual near machine precision and a longer check.
QUICK = ConvergenceCriteria(1e-9, 100)
THOROUGH = ConvergenceCriteria(1e-14, None)


class NotConverged(RuntimeError):
    """Raised when a ring's scores do not converge within the allowed steps or the limits of double precision."""

    def __str__(self) -> str:
        return "Eigenvector centrality did not settle: too few steps, or the two largest eigenvalues are too close."


def find_converged_weights(steps: LanczosSteps, rel_tol: float) -> list[float] | None:
    """Return basis vector weights whose residual meets ``rel_tol``, or ``None`` if the steps run out first."""
    diagonal, off_diagonal, next_check = [], [], 1
    for alpha, beta in steps:
        diagonal.append(alpha)
        if len(diagonal) >= next_check or beta <= math.sqrt(rel_tol) * diagonal[0]:
            eigenvalue, weights = _top_eigenpair(diagonal, off_diagonal)
            if beta * abs(weights[-1]) <= rel_tol * eigenvalue:
                return weights
            next_check = 1.05 * len(diagonal)
        off_diagonal.append(beta)
    return None


def second_eigenvalue_bound(eigenvalue: float, residual: float) -> float:
    """Return the bound that the second eigenvalue must stay below for the estimate to be within tolerance."""
    return eigenvalue - max(residual, math.ulp(eigenvalue)) / TOLERANCE


def check_spectral_gap(
    steps: LanczosSteps,
    eigenvalue: float,
    residual: float,
    node_count: int,
    max_steps: int | None,
) -> bool | None:
    """Return whether the estimate is within tolerance, or ``None`` if ``steps`` is exhausted first.

    The steps start from a random vector, on the matrix deflated by ``eigenvalue`` times the projection onto the
    estimate. All its eigenvalues must be below an upper bound. The component along any eigenvector whose eigenvalue
    exceeds that bound would be amplified by at least ``growth``.
    """
    upper_bound = second_eigenvalue_bound(eigenvalue, residual)
    previous_growth = 0.0
    growth = 1.0
    previous_beta = 0.0
    for step_count, (alpha, beta) in enumerate(steps, start=1):
        unscaled_growth = (
            upper_bound - alpha
        ) * growth - previous_beta * previous_growth
        if (
            unscaled_growth <= 0
            or unscaled_growth * _FAILURE_PROBABILITY > beta * math.sqrt(node_count)
        ):
            return unscaled_growth > 0
        if step_count == max_steps:
            return False
        previous_growth = growth
        growth = unscaled_growth / beta
        previous_beta = beta
    return None


def _top_eigenpair(
    diagonal: list[float], off_diagonal: list[float]
) -> tuple[float, list[float]]:
    """Compute the largest eigenpair of a tridiagonal matrix by bisection and inverse iteration.

    For long chains, the matrix is too large to store in dense form.
    """

    def compute_pivots(shift: float) -> list[float]:
        """Return the pivots of ``shift * I - matrix``. All are positive iff ``shift`` exceeds every eigenvalue."""
        pivots = [shift - diagonal[0]]
        for alpha, beta in zip(diagonal[1:], off_diagonal, strict=True):
            if pivots[-1] <= 0:
                break
            pivots.append(shift - alpha - beta * beta / pivots[-1])
        return pivots

    low = max(diagonal)
    high = max(diagonal) + 2 * max(off_diagonal, default=0) + 1
    while low < (middle := (low + high) / 2) < high:
        low, high = (low, middle) if compute_pivots(middle)[-1] > 0 else (middle, high)

    factors, weights = compute_pivots(high), [1.0] + [0.0] * len(off_diagonal)
    for _ in range(3):
        for i, beta in enumerate(off_diagonal):
            weights[i + 1] += weights[i] * beta / factors[i]
        weights[-1] /= factors[-1]
        for i in reversed(range(len(off_diagonal))):
            weights[i] = (weights[i] + off_diagonal[i] * weights[i + 1]) / factors[i]
        norm = math.hypot(*weights)
        weights = [weight / norm for weight in weights]
    return high, weights
