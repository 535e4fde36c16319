"""Deduplication and missing-value handling for the four raw tables.

Rows are deduplicated before nulls are filled, so rows that only become identical after filling are all retained.
Nothing is trimmed, and no payment is dropped because of its amount or parties, since the analysis is looking
for outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64

from paysift.columns import (
    COMPANY_TYPE,
    NO_PROMOTION,
    PROMOTION,
    PROMOTION_CODE,
    PROMOTION_NAME,
    UNKNOWN,
)
from paysift.skew.hot_keys import note_no_copies
from paysift.sources.schemas import COMPANIES, PROMOTIONS, REQUESTS, TRANSACTIONS


def drop_duplicate_rows(table: DataFrame) -> DataFrame:
    """Drop exact duplicates. Rows that share an id but differ in another column are retained."""
    return note_no_copies(table.distinct())


def approx_deduplicate_and_select(table: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate and select ``columns``, shuffling a 64-bit hash instead of the other columns. For estimates only."""
    other_columns = [name for name in table.columns if name not in columns]
    # Spark's hash skips nulls, so include null indicators to distinguish their positions.
    row_hash = xxhash64(*other_columns, *map(isnull, other_columns))
    return drop_duplicate_rows(table.select(*columns, row_hash.alias("_rest"))).select(
        *columns
    )


def fill_promotion_id(payments: DataFrame) -> DataFrame:
    """Fill null promotion ids with ``no promotion``."""
    return payments.fillna({PROMOTION: NO_PROMOTION})


def fill_company_type(companies: DataFrame) -> DataFrame:
    """Fill null company types with ``unknown``."""
    return companies.fillna({COMPANY_TYPE: UNKNOWN})


def drop_null_promotions(promotions: DataFrame) -> DataFrame:
    """Drop promotions with a null id, since no payment can reference them."""
    return promotions.dropna(subset=[PROMOTION])


def impute_promotion_labels(promotions: DataFrame) -> DataFrame:
    """Set the placeholder row's code and name to ``no promotion``; fill other null codes and names with ``unknown``."""

    def impute_label(column: str) -> Column:
        filled = coalesce(column, lit(UNKNOWN))
        return when(col(PROMOTION) == NO_PROMOTION, NO_PROMOTION).otherwise(filled)

    return promotions.withColumns(
        {column: impute_label(column) for column in (PROMOTION_CODE, PROMOTION_NAME)}
    )


_MISSING_VALUE_STEPS = {
    TRANSACTIONS: [fill_promotion_id],
    REQUESTS: [],
    PROMOTIONS: [drop_null_promotions, impute_promotion_labels],
    COMPANIES: [fill_company_type],
}


def handle_missing_values(table: DataFrame, name: str) -> DataFrame:
    """Apply the missing-value steps registered for table ``name``."""
    for step in _MISSING_VALUE_STEPS[name]:
        table = step(table)
    return table


def clean(raw: DataFrame, name: str) -> DataFrame:
    """Deduplicate the raw table ``name``, then handle its missing values."""
    return handle_missing_values(drop_duplicate_rows(raw), name)
