"""Data profiling: row counts, missing values, key conflicts and distribution statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from paysift.columns import AMOUNT, CREATED_AT, PAIR_KEYS
from paysift.functions.clock import epoch_seconds
from paysift.functions.numeric import sample_kurtosis, sample_skewness
from paysift.functions.payments import has_both_parties
from paysift.operators.cleaning import drop_duplicate_rows, handle_missing_values
from paysift.operators.frames import union_with_label


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each named DataFrame."""
    return union_with_label(
        {name: df.agg(count("*").alias("row_count")) for name, df in dfs.items()},
        label_col,
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count of every column in a single scan."""
    column_names, data_types = map(list, zip(*df.dtypes, strict=True))
    profile = df.agg(
        lit(column_names).alias("column_name"),
        lit(data_types).alias("data_type"),
        array_repeat(count("*"), len(column_names)).alias("row_count"),
        array(*map(count, column_names)).alias("non_null_count"),
    )
    return profile.select(inline(arrays_zip(*profile.columns)))


def profile_cleaning(raw_df: DataFrame, name: str) -> DataFrame:
    """Profile a table at each cleaning stage: raw, deduplicated and fully cleaned."""
    deduplicated = drop_duplicate_rows(raw_df)
    stages = {
        "raw": raw_df,
        "deduplicated": deduplicated,
        "cleaned": handle_missing_values(deduplicated, name),
    }
    return union_with_label(
        {stage: profile_table(df) for stage, df in stages.items()}, "stage_name"
    )


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows where ``key`` is null, without the key column."""
    return df.where(col(key).isNull()).drop(key)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each distinct value of ``column``, including null."""
    return df.groupBy(column).agg(count("*").alias("row_count"))


def find_key_conflicts(raw_df: DataFrame, key: str) -> DataFrame:
    """Find keys with multiple distinct rows. Cleaning keeps them, so a plain join would fan out and inflate amounts."""
    distinct_rows = raw_df.where(col(key).isNotNull()).groupBy(raw_df.columns).count()
    return (
        distinct_rows.groupBy(col(key).alias("key_value"))
        .agg(F.sum("count").alias("raw_rows"), count("*").alias("distinct_rows"))
        .where(col("distinct_rows") > 1)
    )


def compute_shape_stats(df: DataFrame, **measures: Column) -> DataFrame:
    """Compute the non-null count, sample skewness and excess kurtosis of each named measure."""
    stat_structs = [
        struct(
            lit(name).alias("measure_name"),
            count(name).alias("value_count"),
            sample_skewness(col(name)).alias("sample_skewness"),
            sample_kurtosis(col(name)).alias("excess_kurtosis"),
        )
        for name in measures
    ]
    return (
        df.withColumns(measures)
        .agg(array(*stat_structs).alias("shapes"))
        .select(inline("shapes"))
    )


def distribution_shape(payments: DataFrame) -> DataFrame:
    """Compute shape statistics for pair frequencies, amounts and timestamps to show which need a log scale."""
    # Incomplete pairs are set to null instead of filtered out, so that all three measures share one upstream shuffle.
    pair_stats = compute_shape_stats(
        payments.groupBy(*PAIR_KEYS).count(),
        pair_count=when(has_both_parties(), col("count")),
    )
    payment_stats = compute_shape_stats(
        payments, amount=col(AMOUNT), epoch_seconds=epoch_seconds(col(CREATED_AT))
    )
    return pair_stats.unionByName(payment_stats)
