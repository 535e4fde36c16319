"""Joins a large, skewed fact table to lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from paysift.session import broadcast_threshold
from paysift.skew.hot_keys import (
    HotKeys,
    HotKeyTable,
    find_hot_keys,
    may_have_duplicates,
)
from paysift.sources.workspace import checkpoint_measuring, estimate_size_in_bytes

Transform = Callable[[DataFrame], DataFrame]

_SALT = "_salt"


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with one row per key, and its measured size in bytes."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Lookup:
        """Checkpoint ``table`` for reuse across joins, measuring its size in the same pass."""
        checkpointed_df, metrics = checkpoint_measuring(
            table, size=estimate_size_in_bytes(table)
        )
        return cls(checkpointed_df, keys, metrics["size"])

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= broadcast_threshold(self.table.sparkSession)

    def renamed(self, column_mapping: Mapping[str, str]) -> Lookup:
        """Return this lookup with renamed columns, so that it can be joined in another role."""
        keys = tuple(column_mapping.get(key, key) for key in self.keys)
        return replace(
            self, table=self.table.withColumnsRenamed(dict(column_mapping)), keys=keys
        )


@dataclass(frozen=True)
class Salting:
    """Distributes hot-key fact rows across partitions, replicating lookup rows only for those keys."""

    keys: Sequence[str]
    hot: HotKeys | None

    @classmethod
    def plan(cls, facts_df: DataFrame, *key_sets: Sequence[str]) -> list[Salting]:
        """Build a ``Salting`` for each set of key columns from one sample of ``facts_df``."""
        return [
            cls(keys, hot_keys)
            for keys, hot_keys in zip(
                key_sets, find_hot_keys(facts_df, *key_sets), strict=True
            )
        ]

    @property
    def join_keys(self) -> list[str]:
        return list(self.keys) if self.hot is None else [*self.keys, _SALT]

    def spread(self, facts_df: DataFrame, row_hash: Column) -> DataFrame:
        """Salt the fact rows by a content hash, which is deterministic across task retries."""
        return self._salted(
            facts_df, lambda num_salts: pmod(row_hash, num_salts).cast("int")
        )

    def join(
        self,
        salted_facts_df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        strategy: str = "merge",
    ) -> DataFrame:
        """Join the output of ``spread`` to a table with one row per key, using a shuffle join hint."""
        lookup_df = self._salted(
            lookup_df, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )
        return salted_facts_df.join(lookup_df.hint(strategy), self.join_keys, how).drop(
            _SALT
        )

    def _salted(
        self, table: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot is None:
            return table
        return self.hot.mark(table, _SALT).withColumn(
            _SALT, salt_fn(coalesce(_SALT, lit(1)))
        )


def join_lookups(
    facts_df: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    before_shuffle: Transform | None = None,
) -> DataFrame:
    """Join each lookup to ``facts_df`` on the lookup's key columns.

    Lookups within ``spark.sql.autoBroadcastJoinThreshold`` are broadcast; larger ones use a shuffle join with
    ``Salting``. ``before_shuffle`` is applied to the facts only in the latter case. Pass ``checkpoint`` if they are
    too expensive to recompute for hot-key detection, or a transform that drops unneeded duplicates.
    """
    shuffle_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast]
    joined_df = facts_df
    if shuffle_lookups:
        joined_df = _join_lookups_salted(
            before_shuffle(facts_df) if before_shuffle else facts_df,
            shuffle_lookups,
            how,
        )
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = joined_df.join(broadcast(lookup.table), list(lookup.keys), how)
    fact_columns = facts_df.columns
    return joined_df.select(
        *fact_columns, *(name for name in joined_df.columns if name not in fact_columns)
    )


def _join_lookups_salted(
    facts_df: DataFrame, lookups: Sequence[Lookup], how: str
) -> DataFrame:
    full_row_key_sets = [facts_df.columns] if may_have_duplicates(facts_df) else []
    salting_plans = Salting.plan(
        facts_df, *(lookup.keys for lookup in lookups), *full_row_key_sets
    )
    # Hashing once, up front, lets Spark prune unused columns before the first shuffle.
    joined_df = facts_df.withColumn("_row_hash", xxhash64(*facts_df.columns))
    if full_row_key_sets and salting_plans.pop().hot:
        # Duplicates of a hot row share a hash, so salt by position. Sorting keeps positions stable across task retries.
        joined_df = joined_df.sortWithinPartitions("_row_hash").withColumn(
            "_row_hash", monotonically_increasing_id()
        )
    for lookup, salting in zip(lookups, salting_plans, strict=True):
        joined_df = salting.join(
            salting.spread(joined_df, col("_row_hash")), lookup.table, how
        )
    return joined_df.drop("_row_hash")


def join_hot_key_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a table with one row for each of a few large groups in ``df``; see ``HotKeyTable``.

    The join is null-safe. With no keys, the table has a single row and is attached as a scalar subquery.
    """
    if not keys:
        scalar_subquery = lookup_df.select(struct("*")).scalar()
        return df.withColumn("_only_row", scalar_subquery).select(
            *df.columns, "_only_row.*"
        )
    return HotKeyTable.of(lookup_df, keys).attach_to(df)
