"""Read and write the cleaned tables in a data directory.

Raw tables are cleaned lazily in the query plan, which preserves predicate pushdown. Tables written by a cleaning
job have a marker file and are read as is, so downstream jobs skip their largest shuffle. Payments stored as Parquet
are also bucketed by buyer, which avoids the remaining shuffle in per-buyer and per-pair operations.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from paysift.columns import BUYER, CREATED_AT
from paysift.operators.cleaning import clean, approx_deduplicate_and_select
from paysift.operators.frames import union_all
from paysift.skew.hot_keys import note_no_copies
from paysift.skew.joins import Transform
from paysift.sources.buckets import BucketSpec
from paysift.sources.folders import Folder
from paysift.sources.schemas import COMPANIES, SCHEMAS, TRANSACTIONS
from paysift.sources.tables import locate_table, read_table
from paysift.sources.workspace import staged

_CLEANED_MARKER = "_CLEANED"
# A task that also deduplicates holds its rows in memory more than once, so raw input uses smaller buckets.
_RAW_BUCKETS_PER_SPLIT = 4


def load_cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table, cleaning it if needed."""
    return union_all(_load_cleaned_parts(spark, data_dir, name))


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir, TRANSACTIONS)


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir, COMPANIES)


def load_payment_parts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load cleaned payments as DataFrames with disjoint buyers. A union would lose the first one's bucketing."""
    return _load_cleaned_parts(spark, data_dir, TRANSACTIONS)


def apply_per_buyer(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that processes each buyer independently, without shuffling bucketed payments."""
    return union_all(map(transform, load_payment_parts(spark, data_dir)))


def load_payments_for_estimates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``columns`` with one row per payment, deduplicating raw input approximately to avoid shuffling full rows.

    Use only for columns whose nulls are not filled during cleaning.
    """
    payments = read_table(spark, data_dir, TRANSACTIONS)
    if is_cleaned(locate_table(spark, data_dir, TRANSACTIONS)):
        return payments.select(*columns)
    return approx_deduplicate_and_select(payments, *columns)


def staged_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> AbstractContextManager[DataFrame]:
    """Provide ``columns`` of the cleaned payments for repeated scans, staging them as Parquet if needed."""
    source = locate_table(spark, data_dir, TRANSACTIONS)
    payments = load_payments(spark, data_dir).select(*columns)
    return (
        nullcontext(payments)
        if is_cleaned(source) and not source.is_csv
        else staged(payments)
    )


def store_cleaned(
    df: DataFrame, target: Folder, clean_fn: Transform | None = None
) -> DataFrame:
    """Apply ``clean_fn`` if given, write the table, mark it as cleaned and read it back.

    Payments stored as Parquet are bucketed by buyer, one bucket per file. Files are sorted by time so that day and
    month filters skip most pages.
    """
    if target.is_csv or BUYER not in df.columns:
        written = target.write(clean_fn(df) if clean_fn else df)
        spec_json = ""
    else:
        spec = BucketSpec.sized_for(
            df, BUYER, CREATED_AT, _RAW_BUCKETS_PER_SPLIT if clean_fn else 1
        )
        spec.write(df, target, clean_fn)
        written = union_all(spec.read(target, df.schema.toNullable()))
        spec_json = json.dumps(asdict(spec))
    (target / _CLEANED_MARKER).write_text(spec_json)
    return note_no_copies(written)


def is_cleaned(source: Folder) -> bool:
    """Return whether the table was written by ``store_cleaned``."""
    return source.is_folder() and (source / _CLEANED_MARKER).exists()


def _load_cleaned_parts(
    spark: SparkSession, data_dir: str, name: str
) -> list[DataFrame]:
    source = locate_table(spark, data_dir, name)
    if not is_cleaned(source):
        return [clean(read_table(spark, data_dir, name), name)]
    spec_json = (source / _CLEANED_MARKER).read_text()
    parts = (
        BucketSpec(**json.loads(spec_json)).read(source, SCHEMAS[name])
        if spec_json
        else [read_table(spark, data_dir, name)]
    )
    return list(map(note_no_copies, parts))
