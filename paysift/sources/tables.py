"""Reads raw tables from a data folder, where each is stored as ``<table>.parquet`` or ``<table>.csv``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from paysift.sources.csv_files import read_csv_table
from paysift.sources.folders import Folder
from paysift.sources.schemas import PAYMENT_TABLES, SCHEMAS


class SchemaError(ValueError):
    """An input table is missing or does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    source = locate_table(spark, data_dir, name)
    return (
        read_csv_table(source, SCHEMAS[name])
        if source.is_raw_csv
        else source.read(SCHEMAS[name])
    )


def read_payment_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw payments, requests, promotions and companies, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in PAYMENT_TABLES}


def check_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = PAYMENT_TABLES
) -> None:
    """Validate tables against their declared schemas, raising a ``SchemaError`` that lists all mismatches.

    A missing Parquet column is read as nulls, which could be mistaken for a period with no findings.
    """
    errors = [
        f"{name}: {error}"
        for name in table_names
        for error in _find_schema_mismatches(locate_table(spark, data_dir, name), name)
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def _find_schema_mismatches(source: Folder, name: str) -> list[str]:
    expected = SCHEMAS[name]
    if not source.exists():
        return [f"nothing at {source.path}"]
    if source.is_csv:
        header = source.spark.read.csv(source.path, header=True).columns
        return (
            []
            if header == expected.names
            else [f"the header is {header}, expected {expected.names}"]
        )
    actual_types = dict(source.read().dtypes)
    return [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the table's location, preferring Parquet if both formats exist."""
    parquet, csv = (
        Folder(spark, str(data_dir)) / f"{name}.{suffix}"
        for suffix in ("parquet", "csv")
    )
    return parquet if parquet.exists() or not csv.exists() else csv
