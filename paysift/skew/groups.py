"""Skew-aware window functions and aggregations for groups of any size.

A Spark window processes each group in a single task. That is the fastest plan for ordinary groups, but does not
scale to a buyer with a third of all payments. ``SinglePartitionGroups`` and ``RangePartitionedGroups`` implement
the same operations with identical results, and ``apply_per_group`` routes each group to the appropriate one.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    percentile,
    spark_partition_id,
    struct,
    when,
)

from paysift.session import max_group_rows, shuffle_partitions
from paysift.skew.distribution import QUARTILES, Aggregates, Distribution
from paysift.skew.hot_keys import HotKeys, find_hot_keys
from paysift.skew.joins import Lookup, join_lookups, join_hot_key_table
from paysift.sources.workspace import checkpoint, checkpoint_and_count

Order = Sequence[Column | str]
# Hot keys previously detected on the same rows, per set of key columns; ``None`` if the set has no hot keys.
KnownHotKeys = Mapping[tuple[str, ...], HotKeys | None]

_SLICE = "_slice"
_CARRIED = "_carried"


def apply_per_group(
    table: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    known_hot: KnownHotKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` to ordinary and hot groups separately, then union the results.

    Detecting hot keys requires a scan unless ``known_hot`` has an entry for ``keys``. With no keys, the table is a
    single group, which is checkpointed and counted to choose the strategy.
    """
    if not keys:
        checkpointed_df, row_count = checkpoint_and_count(table)
        return transform(
            checkpointed_df,
            (
                RangePartitionedGroups([])
                if row_count > max_group_rows(table.sparkSession)
                else SinglePartitionGroups([])
            ),
        )
    if known_hot and tuple(keys) in known_hot:
        hot_keys = known_hot[tuple(keys)]
    else:
        [hot_keys] = find_hot_keys(table, keys)
    if hot_keys is None:
        return transform(table, SinglePartitionGroups(keys))
    ordinary_df, hot_df = hot_keys.split(table)
    return transform(ordinary_df, SinglePartitionGroups(keys)).unionByName(
        transform(hot_df, RangePartitionedGroups(keys))
    )


class Groups(ABC):
    """Window and aggregate operations over rows grouped by ``keys``. Null is treated as a regular key value."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def with_previous(
        self, table: DataFrame, column: str, tie_breakers: Order, name: str
    ) -> DataFrame:
        """Add the previous row's ``column`` (lag), in ascending order of ``column`` and then ``tie_breakers``."""

    @abstractmethod
    def with_total_before(
        self, table: DataFrame, order: Order, weight: Column, name: str
    ) -> DataFrame:
        """Add the group's running sum of ``weight``, excluding the current row; 0 for the first row."""

    @abstractmethod
    def with_largest_so_far(
        self, table: DataFrame, order: Order, value: Column, name: str
    ) -> DataFrame:
        """Add the group's running maximum of ``value``, including the current row."""

    @abstractmethod
    def with_rank(self, table: DataFrame, column: str, name: str) -> DataFrame:
        """Add the rank within the group by descending ``column``, with gaps after ties; null for null values."""

    @abstractmethod
    def summary(
        self, table: DataFrame, aggregates: Aggregates, quartiles: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per group with ``group_size``, the aggregates and ``<column>_quartiles`` arrays.

        Quartiles are exact and linearly interpolated, and null if the column has no values in the group.
        """

    @abstractmethod
    def with_summary(
        self, table: DataFrame, aggregates: Aggregates, quartiles: Sequence[str] = ()
    ) -> DataFrame:
        """Add the columns of ``summary`` to every row."""

    def with_position(self, table: DataFrame, order: Order, name: str) -> DataFrame:
        """Add the 1-based row number within the group."""
        return self.with_total_before(table, order, lit(1), name).withColumn(
            name, col(name) + 1
        )


class SinglePartitionGroups(Groups):
    """Strategy for groups that fit in one task. Chained operations share a single shuffle."""

    def with_previous(self, table, column, tie_breakers, name):
        return table.withColumn(
            name, lag(column).over(self._ordered(column, *tie_breakers))
        )

    def with_total_before(self, table, order, weight, name):
        return table.withColumn(
            name, _exclusive_running_sum(weight, self._ordered(*order))
        )

    def with_largest_so_far(self, table, order, value, name):
        return table.withColumn(
            name, F.max(value).over(_cumulative_window(self._ordered(*order)))
        )

    def with_rank(self, table, column, name):
        rank = F.rank().over(self._ordered(desc(column))).cast("long")
        return table.withColumn(name, when(col(column).isNotNull(), rank))

    def summary(self, table, aggregates, quartiles=()):
        agg_exprs = self._measures(aggregates, quartiles)
        return table.groupBy(self.keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )

    def with_summary(self, table, aggregates, quartiles=()):
        group_window = Window.partitionBy(self.keys)
        agg_exprs = self._measures(aggregates, quartiles)
        return table.withColumns(
            {name: expr.over(group_window) for name, expr in agg_exprs.items()}
        )

    def _ordered(self, *order: Column | str) -> WindowSpec:
        return Window.partitionBy(self.keys).orderBy(*order)

    @staticmethod
    def _measures(aggregates: Aggregates, quartiles: Sequence[str]) -> Aggregates:
        quartile_exprs = {
            f"{column}_quartiles": percentile(column, list(QUARTILES))
            for column in quartiles
        }
        return {**_with_group_size(aggregates), **quartile_exprs}


class RangePartitionedGroups(Groups):
    """Strategy for hot groups of any size.

    Range partitioning splits the ordered rows into slices of roughly equal size. Windows run within each slice,
    and a carry-over table with one row per slice supplies the state of the preceding slices. Its row count is at
    most the number of groups plus the number of shuffle partitions.
    """

    def with_previous(self, table, column, tie_breakers, name):
        order = [column, *tie_breakers]
        sliced_df = self._sliced(
            table,
            order,
            F.max(column),
            lambda slice_max, window: lag(slice_max).over(window),
        )
        previous = coalesce(lag(column).over(self._within_slice(order)), _CARRIED)
        return sliced_df.select(*table.columns, previous.alias(name))

    def with_total_before(self, table, order, weight, name):
        sliced_df = self._sliced(table, order, F.sum(weight), _exclusive_running_sum)
        running_sum = col(_CARRIED) + _exclusive_running_sum(
            weight, self._within_slice(order)
        )
        return sliced_df.select(*table.columns, running_sum.alias(name))

    def with_largest_so_far(self, table, order, value, name):
        def exclusive_running_max(slice_max: Column, window: WindowSpec) -> Column:
            return F.max(slice_max).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        running_max = greatest(
            _CARRIED, F.max(value).over(_cumulative_window(self._within_slice(order)))
        )
        return self._sliced(table, order, F.max(value), exclusive_running_max).select(
            *table.columns, running_max.alias(name)
        )

    def with_rank(self, table, column, name):
        # Rank distinct values so that ties, however many, do not inflate the windows.
        join_key = struct(*self.keys, column).alias("_value")
        counts_df = (
            table.where(col(column).isNotNull()).groupBy(*self.keys, column).count()
        )
        running_counts_df = self.with_total_before(
            counts_df, [desc(column)], col("count"), name
        )
        rank_lookup = Lookup.of(
            running_counts_df.select(join_key, (col(name) + 1).alias(name)), "_value"
        )
        return join_lookups(table.select("*", join_key), rank_lookup).drop("_value")

    def summary(self, table, aggregates, quartiles=()):
        return Distribution(table, self.keys).summary(
            _with_group_size(aggregates), quartiles
        )

    def with_summary(self, table, aggregates, quartiles=()):
        return Distribution(table, self.keys).with_summary(
            _with_group_size(aggregates), quartiles
        )

    def _sliced(
        self,
        table: DataFrame,
        order: Order,
        aggregate: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add each row's slice ID and carry-over: ``carry_fn`` over the ``aggregate`` of its group's earlier slices."""
        # Range boundaries vary between executions. Checkpoint so that both consumers see the same slices.
        partitioned_df = table.repartitionByRange(*self.keys, *order)
        sliced_df = checkpoint(partitioned_df.withColumn(_SLICE, spark_partition_id()))
        slice_aggs_df = sliced_df.groupBy(*self.keys, _SLICE).agg(
            aggregate.alias(_CARRIED)
        )
        carry_df = slice_aggs_df.withColumn(
            _CARRIED,
            carry_fn(col(_CARRIED), Window.partitionBy(self.keys).orderBy(_SLICE)),
        )
        # The checkpoint loses its partitioning metadata, and hash partitioning would put several slices in one task.
        repartitioned_df = sliced_df.repartitionById(
            shuffle_partitions(table.sparkSession), _SLICE
        )
        return join_hot_key_table(repartitioned_df, carry_df, [*self.keys, _SLICE])

    def _within_slice(self, order: Order) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*order)


def _exclusive_running_sum(weight: Column, ordered: WindowSpec) -> Column:
    return F.sum(weight).over(_cumulative_window(ordered)) - weight


def _cumulative_window(ordered: WindowSpec) -> WindowSpec:
    return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_group_size(aggregates: Aggregates) -> Aggregates:
    return {"group_size": count("*"), **aggregates}
