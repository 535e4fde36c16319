"""Column expressions for flags, ratios, binning, scaling and sample moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, kurtosis, skewness, sqrt, try_divide, when

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers (Tukey's fences).
IQR_MULTIPLIER = 1.5


def as_flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` from ``[low, high]`` to ``[0, 1]``. A zero-width range maps to 0."""
    return (value - low) / when(high > low, high - low).otherwise(1.0)


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the index ``i`` such that ``edges[i - 1] < value <= edges[i]``, or null if out of range."""
    index = when(value <= edges[0], None)
    for i, edge in enumerate(edges[1:], start=1):
        index = index.when(value <= edge, i)
    return index


def interquartile_range(quartiles: Column) -> Column:
    """Return Q3 - Q1 from an array of the three quartiles."""
    return quartiles[2] - quartiles[0]


def iqr_bounds(
    quartiles: Column, multiplier: float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the outlier bounds ``Q1 - multiplier * IQR`` and ``Q3 + multiplier * IQR``."""
    margin = multiplier * interquartile_range(quartiles)
    return quartiles[0] - margin, quartiles[2] + margin


def sample_skewness(value: Column) -> Column:
    """Return an aggregate for bias-corrected skewness: null for fewer than 3 values, 0 if all are equal."""
    n = count(value).cast("double")
    return _guard_degenerate_moment(
        value, 3, skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    )


def sample_kurtosis(value: Column) -> Column:
    """Return an aggregate for bias-corrected excess kurtosis: null for fewer than 4 values, 0 if all are equal."""
    n = count(value).cast("double")
    return _guard_degenerate_moment(
        value, 4, ((n + 1) * kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
    )


def _guard_degenerate_moment(value: Column, min_count: int, moment: Column) -> Column:
    return (
        when(count(value) < min_count, None)
        .when(F.min(value) == F.max(value), 0.0)
        .otherwise(moment)
    )
