"""Detects hot keys (keys with too many rows for one task). Scales to any number of hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from paysift.session import max_hot_table_bytes, max_group_rows, shuffle_partitions
from paysift.sources.workspace import (
    checkpoint_measuring,
    estimated_bytes,
    estimate_size_in_bytes,
)

# Expected sample size for a key exactly at the row limit, which makes the estimate accurate to about 10%.
_SAMPLED_ROWS_AT_LIMIT = 100
# A key smaller than a quarter of an average shuffle partition does not cause stragglers.
_KEYS_PER_PARTITION = 4
# Above this multiple of the limit, a key is hot regardless of partition size. This bounds task memory.
_ALWAYS_HOT_FACTOR = 10
# Approximate minimum bytes per value in Parquet, used to rule out small tables by their size.
_STORED_BYTES_PER_COLUMN = 6
_DEDUPLICATED_METADATA_KEY = "paysift.withoutCopies"


@dataclass(frozen=True)
class HotKeyTable:
    """A checkpointed table with one row per hot key or hot-key slice, and its measured size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> HotKeyTable:
        checkpointed_df, metrics = checkpoint_measuring(
            table, size=estimate_size_in_bytes(table)
        )
        return cls(checkpointed_df, keys, metrics["size"])

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join this table to ``df`` using null-safe key equality.

        The table is broadcast if it fits within ``spark.paysift.maxHotTableBytes``. Otherwise all rows are salted
        and each key is replicated per salt. The overhead is small, as a hot key has more rows than there are salts.
        """
        aliases = {key: f"_matched_{key}" for key in self.keys}
        lookup_df = self.table.withColumnsRenamed(aliases)
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        if self.size <= max_hot_table_bytes(df.sparkSession):
            return df.join(broadcast(lookup_df), join_conditions, how).drop(
                *aliases.values()
            )
        num_salts = shuffle_partitions(df.sparkSession)
        lookup_df = lookup_df.withColumn(
            "_matched_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        join_conditions.append(
            pmod(F.hash(*df.columns), num_salts) == col("_matched_salt")
        )
        return df.join(lookup_df.hint("merge"), join_conditions, how).drop(
            *aliases.values(), "_matched_salt"
        )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the ``keys`` columns, kept in a table and never collected to the driver."""

    keys: Sequence[str]
    hashes: HotKeyTable

    def mark(self, table: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the number of tasks to distribute each hot key across; null for other keys."""
        return self._joined(table, "left").withColumnRenamed("_ways", name)

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ordinary-key rows and the hot-key rows. Spark pushes both filters below earlier shuffles."""
        return self._joined(table, "left_anti"), self._joined(table, "left_semi")

    def _joined(self, table: DataFrame, how: str) -> DataFrame:
        return self.hashes.attach_to(
            table.withColumn("_key_hash", xxhash64(*self.keys)), how
        ).drop("_key_hash")


def note_no_copies(table: DataFrame) -> DataFrame:
    """Flag the table as deduplicated in its first column's metadata. The flag propagates with that column."""
    return table.withMetadata(
        table.columns[0], {**table.schema[0].metadata, _DEDUPLICATED_METADATA_KEY: True}
    )


def may_have_duplicates(table: DataFrame) -> bool:
    return not any(
        _DEDUPLICATED_METADATA_KEY in field.metadata for field in table.schema
    )


def estimate_max_distinct_rows(table: DataFrame) -> int:
    """Estimate an upper bound on the number of distinct rows from the table's size."""
    return -(-estimated_bytes(table) // (_STORED_BYTES_PER_COLUMN * len(table.columns)))


def find_hot_keys(table: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys | None]:
    """Detect the hot keys for each set of key columns from one sample of ``table``; ``None`` for sets without any.

    A key is hot if its row count exceeds ``spark.paysift.maxGroupRows`` and also either ten times that limit or a
    quarter of an average shuffle partition. Null is treated as a regular key value, and duplicate rows are counted.

    Row counts are estimates. They only decide which of two exact plans processes a key's rows.
    """
    spark = table.sparkSession
    row_limit = max_group_rows(spark)
    num_partitions = shuffle_partitions(spark)
    if _is_small(table, row_limit):
        return [None] * len(key_sets)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / row_limit)
    key_hashes = array(*(xxhash64(*keys) for keys in key_sets))

    sample_df = _sample_rows(table, fraction).select(
        posexplode(key_hashes).alias("key_set", "_key_hash")
    )
    sizes_df = sample_df.groupingSets([sample_df.columns, []], *sample_df.columns).agg(
        count("*").alias("size")
    )
    size, key_set = col("size"), col("key_set")
    max_sizes = {
        str(index): F.max(when(key_set == index, size))
        for index in range(len(key_sets))
    }
    candidates_df = sizes_df.where(size > row_limit * fraction)
    candidates_df, metrics = checkpoint_measuring(
        candidates_df, all=F.max(size), keys=count("*"), **max_sizes
    )

    # The largest count is the grand total, which includes every sampled row once per key set.
    sample_size = (metrics["all"] or 0) / len(key_sets)
    threshold = min(
        sample_size / (_KEYS_PER_PARTITION * num_partitions),
        _ALWAYS_HOT_FACTOR * row_limit * fraction,
    )
    num_salts = (
        least(
            ceil(size * _KEYS_PER_PARTITION / (row_limit * fraction)),
            lit(num_partitions),
        )
        .cast("int")
        .alias("_ways")
    )

    def build_hot_keys(index: int) -> HotKeys | None:
        if (metrics[str(index)] or 0) <= threshold:
            return None
        hot_df = candidates_df.where((key_set == index) & (size > threshold)).select(
            "_key_hash", num_salts
        )
        return HotKeys(
            key_sets[index],
            HotKeyTable(
                hot_df, ["_key_hash"], 8 * (1 + len(hot_df.columns)) * metrics["keys"]
            ),
        )

    return [build_hot_keys(index) for index in range(len(key_sets))]


def _is_small(table: DataFrame, row_limit: int) -> bool:
    # Millions of duplicates compress to almost nothing, so a table that is small on disk also needs a row count.
    return estimate_max_distinct_rows(table) <= row_limit and not (
        may_have_duplicates(table) and table.count() > _ALWAYS_HOT_FACTOR * row_limit
    )


def _sample_rows(table: DataFrame, fraction: float) -> DataFrame:
    """Sample a fraction of the rows, by position if duplicates are possible (a hash would keep all or none of them)."""
    if may_have_duplicates(table):
        return table.sample(fraction=fraction, seed=0)
    # Unlike ``sample``, this hash filter is pushed below the deduplication shuffle.
    return table.where(xxhash64(*table.columns) / 2.0**64 + 0.5 <= fraction)
