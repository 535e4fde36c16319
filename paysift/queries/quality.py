"""Data quality queries for missing values, key conflicts and inconsistent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.columns import COMPANY_TYPE, PROMOTION
from paysift.dataset import load_cleaned, load_companies, load_payments
from paysift.operators import audits, profiling
from paysift.operators.cleaning import drop_duplicate_rows
from paysift.operators.frames import union_with_label
from paysift.sources.csv_records import parse_export
from paysift.sources.schemas import (
    COMPANIES,
    EXPORT_LINES,
    ID_COLUMNS,
    PROMOTIONS,
    SCHEMAS,
    TRANSACTIONS,
)
from paysift.sources.tables import read_payment_tables, read_table


def read_transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payments CSV export into typed columns, with an ``is_valid`` flag on each record."""
    records = parse_export(read_table(spark, data_dir, EXPORT_LINES), TRANSACTIONS)
    return records.select("line_id", "is_valid", *SCHEMAS[TRANSACTIONS].names)


def clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate promotions, drop rows with a null ID, and fill missing codes and names."""
    return load_cleaned(spark, data_dir, PROMOTIONS)


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate companies and fill missing company types."""
    return load_companies(spark, data_dir)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, row count and non-null count at the raw, deduplicated and cleaned stages."""
    raw_dfs = read_payment_tables(spark, data_dir)
    return union_with_label(
        {name: profiling.profile_cleaning(df, name) for name, df in raw_dfs.items()},
        "table_name",
    )


def promotions_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion rows dropped during cleaning because their ID is null."""
    return profiling.null_key_rows(
        drop_duplicate_rows(read_table(spark, data_dir, PROMOTIONS)), PROMOTION
    )


def company_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per company type, including null, before missing values are filled."""
    return profiling.value_counts(
        drop_duplicate_rows(read_table(spark, data_dir, COMPANIES)), COMPANY_TYPE
    )


def key_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that have conflicting rows in each table."""
    raw_dfs = read_payment_tables(spark, data_dir)
    return union_with_label(
        {
            name: profiling.find_key_conflicts(raw_dfs[name], key)
            for name, key in ID_COLUMNS.items()
        },
        "table_name",
    )


def unregistered_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers and sellers that have payments but no matching company record."""
    return audits.unregistered_parties(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )


def fraud_flag_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud-flagged companies that are not blacklisted or not frozen."""
    return audits.fraud_flag_inconsistencies(load_companies(spark, data_dir))


def unverified_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company records of non-test accounts that have not passed any verification check."""
    return audits.unverified_companies(load_companies(spark, data_dir))


def unverified_company_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments made and received by each non-test account that has not passed any verification check."""
    return audits.unverified_exposure(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )
