"""Exact quantiles for columns too large to fit in a single task.

Spark's ``percentile`` collects all distinct values of a group in one task. Clamping the values to bounds around
the quantile preserves the result and leaves few distinct values. The bounds are found with quantile sketches.
Each pass narrows them by a factor of at least 200 without shuffling rows, so three passes cover 10^12 rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    percentile,
    when,
)

from paysift.session import max_group_rows
from paysift.skew.joins import join_hot_key_table
from paysift.sources.workspace import checkpoint_and_count

QUARTILES = (0.25, 0.5, 0.75)

Aggregates = Mapping[str, Column]

# Each pass splits the values between the bounds into this many buckets and keeps the target bucket and its neighbours.
_QUANTILE_BUCKETS = 1000
# The sketch's rank error is at most a quarter of a bucket, well within the retained neighbouring buckets.
_ACCURACY = 4 * _QUANTILE_BUCKETS
_NARROWING_FACTOR = _QUANTILE_BUCKETS // 5
# A single delimited string parses much faster than a thousand separate literals.
_CUT_POINTS_SQL = f"CAST(split('{' '.join(str(i / _QUANTILE_BUCKETS) for i in range(_QUANTILE_BUCKETS + 1))}', ' ') AS ARRAY<DOUBLE>)"


class Distribution:
    """A checkpointed copy of ``table`` for computing summary statistics, either globally or per large group."""

    def __init__(self, table: DataFrame, keys: Sequence[str] = ()):
        self.keys = list(keys)
        self.rows, row_count = checkpoint_and_count(table)
        size_ratio = max(row_count / max_group_rows(table.sparkSession), 1)
        self._passes = math.ceil(math.log(size_ratio, _NARROWING_FACTOR))

    def quantile(self, column: str, probability: float) -> float | None:
        """Return a quantile of ``column`` over the whole table, or ``None`` if it has no non-null values."""
        quantiles_df = self._aggregate({}, {"quantiles": (column, [probability])})
        return quantiles_df.select(col("quantiles")[0]).first()[0]

    def summary(self, aggregates: Aggregates, quartiles: Sequence[str]) -> DataFrame:
        """Return one row per group with the aggregates and the ``<column>_quartiles`` arrays."""
        return self._aggregate(
            aggregates,
            {f"{column}_quartiles": (column, QUARTILES) for column in quartiles},
        )

    def with_summary(
        self, aggregates: Aggregates, quartiles: Sequence[str]
    ) -> DataFrame:
        """Join each group's ``summary`` back onto its rows."""
        return join_hot_key_table(
            self.rows, self.summary(aggregates, quartiles), self.keys
        )

    def _aggregate(
        self,
        aggregates: Aggregates,
        quantile_specs: Mapping[str, tuple[str, Sequence[float]]],
    ) -> DataFrame:
        """Compute the aggregates per group, plus an array of quantiles for each entry in ``quantile_specs``."""
        if not self._passes:
            percentile_exprs = {
                name: percentile(column, list(probabilities))
                for name, (column, probabilities) in quantile_specs.items()
            }
            return self._measured(self.rows, {**aggregates, **percentile_exprs})
        bounds_by_name = {
            name: [
                _QuantileBounds(f"_{name}_{index}", column, p)
                for index, p in enumerate(probabilities)
            ]
            for name, (column, probabilities) in quantile_specs.items()
        }
        all_bounds = [
            bounds
            for column_bounds in bounds_by_name.values()
            for bounds in column_bounds
        ]
        df = self.rows.withColumns(
            {bounds.name: lit([-math.inf, math.inf]) for bounds in all_bounds}
        )
        for _ in range(self._passes if all_bounds else 0):
            bounds_df = df.groupBy(self.keys).agg(
                *(bounds.narrowed() for bounds in all_bounds)
            )
            df = join_hot_key_table(self.rows, bounds_df, self.keys)
        agg_exprs = dict(aggregates)
        for name, (column, _) in quantile_specs.items():
            quantiles = array(*(bounds.quantile() for bounds in bounds_by_name[name]))
            agg_exprs[name] = when(count(column) > 0, array_compact(quantiles))
        return self._measured(df, agg_exprs)

    def _measured(self, df: DataFrame, agg_exprs: Aggregates) -> DataFrame:
        return df.groupBy(self.keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )


class _QuantileBounds:
    """Lower and upper bounds, stored in array column ``name``, on the two values a quantile is interpolated from."""

    def __init__(self, name: str, column: str, probability: float):
        self.name = name
        self._probability = f"{float(probability)}D"
        self._value = f"`{column}`"
        self._low = f"`{name}`[0]"
        self._high = f"`{name}`[1]"
        self._position = f"(count({self._value}) - 1) * {self._probability}"

    def narrowed(self) -> Column:
        """Return an aggregate expression for tighter bounds.

        Values equal to a bound are counted but excluded from the sketch, so any number of ties is supported.
        """
        value = self._value
        low = self._low
        high = self._high
        in_range_value = (
            f"CASE WHEN {value} > {low} AND {value} < {high} THEN {value} END"
        )
        cut_points = (
            f"percentile_approx({in_range_value}, {_CUT_POINTS_SQL}, {_ACCURACY})"
        )

        def rank_to_bucket(rank: str) -> str:
            return f"({rank} - count_if({value} <= {low})) * {_QUANTILE_BUCKETS} / nullif(count({in_range_value}), 0)"

        # The sketch has no estimate beyond its outermost cut points, so keep the previous bound in that case.
        lower_index = f"floor({rank_to_bucket(f'floor({self._position})')}) - 1"
        upper_index = f"ceil({rank_to_bucket(f'ceil({self._position}) + 1')}) + 1"
        return F.expr(f"""array(
            CASE WHEN {lower_index} >= 0 THEN {cut_points}[least({lower_index}, {_QUANTILE_BUCKETS})] ELSE max({low}) END,
            CASE WHEN {upper_index} <= {_QUANTILE_BUCKETS} THEN {cut_points}[greatest({upper_index}, 0)] ELSE max({high}) END
        )""").alias(self.name)

    def quantile(self) -> Column:
        """Return an aggregate expression for the exact, linearly interpolated quantile.

        The expression uses row counts to verify that the bounds contain the quantile, and raises an error otherwise.
        """
        value = self._value
        low = self._low
        high = self._high
        clamped = f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
        return F.expr(f"""
            CASE WHEN count_if({value} < {low}) <= floor({self._position})
                  AND count_if({value} <= {high}) > ceil({self._position})
                 THEN percentile({clamped}, {self._probability})
                 ELSE raise_error('A quantile sketch was outside its error bound.') END
        """)
