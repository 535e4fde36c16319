"""Ingestion jobs that parse raw CSV exports into typed tables and clean them."""

from __future__ import annotations

import logging
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
    zeroifnull,
)

from paysift.dataset import is_cleaned, store_cleaned
from paysift.operators.cleaning import clean
from paysift.operators.frames import create_literal_df, union_all
from paysift.session import run_concurrently
from paysift.sources.csv_files import assemble_records
from paysift.sources.csv_lines import read_lines
from paysift.sources.csv_records import HEADER_LINE, parse_export
from paysift.sources.folders import Folder
from paysift.sources.schemas import EXPORT_LINES, PAYMENT_TABLES, SCHEMAS, TRANSACTIONS
from paysift.sources.tables import (
    check_schemas,
    locate_table,
    read_payment_tables,
    read_table,
)
from paysift.sources.workspace import checkpoint, resolve_separate_output_folder

log = logging.getLogger(__name__)

_FILE_KEYS = ("source_table", "file_name")


def load_raw_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV export into a typed table and return a line count reconciliation per file.

    Records that do not match their table's schema, or belong to an unknown table, go to ``rejected_records``.
    The output can be used as the ``data_dir`` of other jobs.
    """
    output = resolve_separate_output_folder(spark, data_dir, output_dir, "exports")
    return _load(read_table(spark, data_dir, EXPORT_LINES), lit(1), output)[
        "line_account"
    ]


def load_csv_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load raw CSV files of any size like ``load_raw_exports``, and return each record's validation status.

    A table is read from ``<table>.csv``, or from a folder named ``<table>``, ``<table>.csv`` or ``<key>=<table>``.
    Multiline records are supported. If no valid record starts at a line, only that line is rejected and parsing
    continues.
    """
    output = resolve_separate_output_folder(spark, data_dir, output_dir, "exports")
    source = Folder(spark, str(data_dir))
    source_depth = len(PurePosixPath(source.absolute_path()).parts) - 1
    decoded_path = url_decode(replace("file_name", lit("+"), lit("%2B")))
    relative_path = regexp_replace(
        decoded_path, rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{source_depth}}}/", ""
    )
    source_table = regexp_extract(
        "file_name", r"^(?:[^/=]*=)?([^/]*?)(?:\.csv)?(?:/|$)", 1
    )
    lines = (
        read_lines(source)
        .withColumn("file_name", relative_path)
        .withColumn("source_table", source_table)
    )
    records = assemble_records(lines, {name: SCHEMAS[name] for name in PAYMENT_TABLES})
    _load(records, col("line_count"), output)

    # Revalidating the records is cheaper than joining their text to the stored validation results.
    validated = union_all(
        [
            _unparsed_records(records),
            *(parse_export(records, table) for table in PAYMENT_TABLES),
        ]
    )
    status = (
        when(col("is_valid") == 1, "accepted")
        .when(col("is_valid") == 0, "rejected")
        .otherwise("header")
    )
    columns = ("first_line", "line_count", "verdict", "record_text")
    return validated.select(
        *_FILE_KEYS, "line_no", "line_count", status, "line_text"
    ).toDF(*_FILE_KEYS, *columns)


def _unparsed_records(lines: DataFrame) -> DataFrame:
    """Return header rows, with a null ``is_valid``, and records from unknown tables, marked invalid."""
    is_header = col("line_no") == HEADER_LINE
    unparsed = lines.where(is_header | ~col("source_table").isin(*PAYMENT_TABLES))
    return unparsed.withColumn("is_valid", when(~is_header, 0))


def _load(
    lines: DataFrame, lines_per_record: Column, output: Folder
) -> dict[str, DataFrame]:
    """Write the typed tables, rejected records and line count reconciliation. ``lines`` has one record per row."""
    parse_tasks = {
        table: partial(_parse_and_validate_records, lines, table)
        for table in PAYMENT_TABLES
    }
    validated = run_concurrently(lines.sparkSession, parse_tasks)
    is_header = col("line_no") == HEADER_LINE
    validation_results = (
        records.drop(*SCHEMAS[table].names) for table, records in validated.items()
    )
    all_records = union_all([checkpoint(_unparsed_records(lines)), *validation_results])
    is_accepted = col("is_valid") == 1
    is_rejected = col("is_valid") == 0

    def select_accepted_records(table: str) -> DataFrame:
        return validated[table].where(is_accepted).select(SCHEMAS[table].names)

    def aggregate_line_counts() -> DataFrame:
        return all_records.groupBy(*_FILE_KEYS).agg(
            F.sum(lines_per_record).alias("line_count"),
            count_if(is_header).alias("header_lines"),
            count_if(is_accepted).alias("accepted_rows"),
            count_if(is_rejected).alias("rejected_rows"),
            zeroifnull(F.sum("null_fields")).alias("null_fields"),
        )

    builders = {
        **{table: partial(select_accepted_records, table) for table in PAYMENT_TABLES},
        "rejected_records": lambda: all_records.where(is_rejected).select(
            lines.columns
        ),
        "line_account": aggregate_line_counts,
    }
    return output.write_tables(builders)


def _parse_and_validate_records(lines: DataFrame, table: str) -> DataFrame:
    """Parse a table's records and checkpoint them for all outputs. Only rejected records keep their raw text."""
    is_valid = col("is_valid") == 1
    null_count = sum(col(name).isNull().cast("int") for name in SCHEMAS[table].names)
    audit_columns = {
        "null_fields": when(is_valid, null_count),
        "line_text": when(~is_valid, col("line_text")),
    }
    return checkpoint(parse_export(lines, table).withColumns(audit_columns))


def clean_payment_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_parquet: bool = False,
) -> DataFrame:
    """Clean the four tables, write them as CSV or Parquet, and return the payments read back from the output.

    Other jobs can use the output as their ``data_dir`` without cleaning it again. Its ``cleaning_report`` holds
    each table's row count before and after cleaning.
    """
    check_schemas(spark, data_dir)
    output = resolve_separate_output_folder(spark, data_dir, output_dir, "cleaned")
    raw_tables = read_payment_tables(spark, data_dir)
    targets = {
        name: output / (f"{name}.parquet" if as_parquet else f"{name}.csv")
        for name in raw_tables
    }

    def write_cleaned_table(name: str) -> tuple[str, int, int]:
        cleaned = (
            raw_tables[name]
            if is_cleaned(locate_table(spark, data_dir, name))
            else clean(raw_tables[name], name)
        )
        row_counts = (
            name,
            raw_tables[name].count(),
            store_cleaned(cleaned, targets[name]).count(),
        )
        log.info("%s: %d rows before cleaning, %d after", *row_counts)
        return row_counts

    row_counts = run_concurrently(
        spark, {name: partial(write_cleaned_table, name) for name in raw_tables}
    )
    report = create_literal_df(
        spark,
        row_counts.values(),
        "table_name string, raw_rows long, cleaned_rows long",
    )
    (output / "cleaning_report.parquet").write(report)
    return targets[TRANSACTIONS].read(SCHEMAS[TRANSACTIONS])
