"""Data skipping for key lookups in large Parquet tables, using page-level min/max statistics.

Files have small pages and are sorted by a key hash, which is stored as an extra column. Filtering on hashes then
reads about one page per column per hash. A Bloom filter could only skip entire row groups, and a lookup of hundreds
of keys would match nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import array_contains, expr, isnotnull

from paysift.session import max_pushed_keys
from paysift.skew.hot_keys import estimate_max_distinct_rows

KEY_HASH = "_key_hash"

_PAGE_ROWS = 128
# Parquet checks IN lists of up to ten values individually, but longer lists only by their min/max range.
_KEYS_PER_LIST = 10
# The generated code of a longer filter would be too large to compile.
_KEYS_PER_SCAN = 200


def sorted_writer(
    rows: DataFrame, key_hash: Column, folder_column: str
) -> DataFrameWriter:
    """Return a writer partitioned by ``folder_column`` and sorted so that ``filter_by_hashes`` can skip pages."""
    sorted_df = rows.withColumn(KEY_HASH, key_hash).sortWithinPartitions(
        folder_column, KEY_HASH
    )
    return sorted_df.write.partitionBy(folder_column).option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )


def should_push_down_keys(df: DataFrame, keys: int) -> bool:
    """Return whether the key count is nonzero and within both the pushdown limit and the estimated page count."""
    return (
        0
        < keys
        <= min(
            max_pushed_keys(df.sparkSession),
            estimate_max_distinct_rows(df) / _PAGE_ROWS,
        )
    )


def chunk_hashes(hashes: Sequence[int]) -> Iterator[Sequence[int]]:
    """Split ``hashes`` into chunks small enough for a single ``filter_by_hashes`` call."""
    return (
        hashes[start : start + _KEYS_PER_SCAN]
        for start in range(0, len(hashes), _KEYS_PER_SCAN)
    )


def filter_by_hashes(
    df: DataFrame, key_hash: Column, hashes: Sequence[int]
) -> DataFrame:
    """Return the rows whose ``key_hash`` is in ``hashes``. Files without the hash column are fully scanned."""
    literals = [f"{value}L" for value in hashes]
    in_lists = (
        ", ".join(literals[start : start + _KEYS_PER_LIST])
        for start in range(0, len(hashes), _KEYS_PER_LIST)
    )
    page_filter = " OR ".join(
        [f"{KEY_HASH} IS NULL", *(f"{KEY_HASH} IN ({values})" for values in in_lists)]
    )
    matches_hash = array_contains(expr(f"array({', '.join(literals)})"), key_hash)
    return df.where(page_filter).where(isnotnull(KEY_HASH) | matches_hash)
