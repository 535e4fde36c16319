"""Publish the cleaned tables, features, fraud views and reports for SQL analysts.

The published folder contains the tables and ``open.sql``, a plain Spark SQL script that registers them and defines the
views and report functions. The folder is self-contained: later sessions need no metastore, server or Python worker.
"""

from __future__ import annotations

from functools import partial
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysift.columns import CREATED_AT, NO_PROMOTION
from paysift.dataset import is_cleaned, load_cleaned, load_payment_parts, store_cleaned
from paysift.operators import cleaning
from paysift.operators.parties import company_flags
from paysift.operators.promotions import MISUSE_REASON
from paysift.operators.rules import flagged_user_transactions
from paysift.plans.analysis import write_feature_tables
from paysift.session import run_concurrently, session_settings
from paysift.sources.feature_tables import (
    CREATED_MONTH,
    FEATURE_SCHEMAS,
    read_features,
    store_features,
)
from paysift.sources.folders import Folder
from paysift.sources.schemas import COMPANIES, SCHEMAS, TRANSACTIONS
from paysift.sources.tables import check_schemas, locate_table, read_table
from paysift.sources.workspace import checkpoint, resolve_separate_output_folder

SCRIPT = "open.sql"

# The month before the platform's exports begin. Its empty report shows that the report function accepts any month.
QUIET_MONTH = "2022-12"

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CLEANED_NAMES = {TRANSACTIONS: "cleaned_transactions", COMPANIES: "cleaned_companies"}
_MONTH = f"date_format(date({CREATED_AT}), 'yyyy-MM') AS month"
_MONTHLY_COUNTS = f"""
WITH uses AS (
    SELECT {_MONTH}, buyer_id, dpt_promotion_id, count(*) AS payments FROM cleaned_transactions GROUP BY ALL
),
listed (month, scaled, flagged, misuse) AS (
    SELECT {_MONTH}, nvl2(normalized_transaction_amount, 1, 0), 0, 0 FROM transaction_scaled
    UNION ALL
    SELECT {_MONTH}, 0, 1, 0 FROM flagged_users_transactions
    UNION ALL
    SELECT month, 0, 0, payments FROM uses SEMI JOIN promo_misuse_report() USING (buyer_id, dpt_promotion_id)
    UNION ALL
    SELECT '{QUIET_MONTH}', 0, 0, 0
)
SELECT month, sum(scaled) AS scaled_payments, sum(flagged) AS flagged_payments, sum(misuse) AS misuse_payments
FROM listed GROUP BY month
"""
_MONTHLY_OVERVIEW = """
SELECT report.*, scaled_payments, flagged_payments, misuse_payments
FROM {months} months, LATERAL monthly_fraud_report(months.month) report
"""


def sql_analyst_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a folder for SQL analysts and return a monthly summary queried from it.

    The summary has each month's fraud report and its counts of scaled, flagged and promotion misuse payments.
    Features are also exported as CSV under ``export`` for other databases, and the published feature tables are
    loaded from that export.
    """
    check_schemas(spark, data_dir, _CLEANED_NAMES)
    output = resolve_separate_output_folder(spark, data_dir, output_dir, "handover")
    # ID columns account for most of the data and compress poorly with Spark's default codec.
    with session_settings(
        spark, {_CODEC_SETTING: spark.conf.get(_CODEC_SETTING, "zstd")}
    ):
        _publish(data_dir, output)
    open_handover(output)
    # Spark duplicates the left side of a lateral join into the subquery. Checkpoint to avoid recomputing the counts.
    return spark.sql(_MONTHLY_OVERVIEW, months=checkpoint(spark.sql(_MONTHLY_COUNTS)))


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement on the tables, views and reports that ``sql_analyst_handover`` published in ``data_dir``."""
    open_handover(Folder(spark, str(data_dir)))
    return spark.sql(statement)


def open_handover(folder: Folder) -> None:
    """Register a published folder's tables, views and report functions in the session, replacing existing ones."""
    script = (folder / SCRIPT).read_text()
    if not script:
        raise FileNotFoundError(
            f"Nothing has been published in {folder.path}, or publishing did not finish."
        )
    for statement in filter(str.strip, script.split(";\n")):
        folder.spark.sql(statement.replace("${folder}", folder.in_sql()))


def _publish(data_dir: str, output: Folder) -> None:
    """Write the tables and the SQL script that registers them.

    The script is cleared first and written last, so readers cannot open a mix of old and new tables.
    """
    spark = output.spark
    export_folder = output / "export"

    def write_cleaned_table(name: str) -> DataFrame:
        target = output / f"{name}.parquet"
        if is_cleaned(locate_table(spark, data_dir, name)):
            return store_cleaned(load_cleaned(spark, data_dir, name), target)
        return store_cleaned(
            read_table(spark, data_dir, name),
            target,
            partial(cleaning.clean, name=name),
        )

    def import_features(name: str) -> None:
        store_features(read_features(export_folder, name), output / f"{name}.parquet")

    (output / SCRIPT).write_text()
    cleaned = run_concurrently(
        spark, {name: partial(write_cleaned_table, name) for name in _CLEANED_NAMES}
    )
    # Materialize these two. As views, they would rejoin all payments on every query, without salting hot seller keys.
    materialized = output.write_tables(
        {
            "company_flags": partial(company_flags, cleaned[COMPANIES]),
            "flagged_users_transactions": partial(
                flagged_user_transactions, cleaned[TRANSACTIONS], cleaned[COMPANIES]
            ),
        }
    )
    write_feature_tables(
        load_payment_parts(spark, output.path),
        export_folder,
        as_csv=True,
        bucketed=True,
    )
    run_concurrently(
        spark, {name: partial(import_features, name) for name in FEATURE_SCHEMAS}
    )

    ddl_statements = [
        *(
            _build_view_ddl(view, table, SCHEMAS[table])
            for table, view in _CLEANED_NAMES.items()
        ),
        *(
            _build_view_ddl(name, name, df.schema.toNullable())
            for name, df in materialized.items()
        ),
        *(
            _build_view_ddl(name, name, schema, CREATED_AT in schema.names)
            for name, schema in FEATURE_SCHEMAS.items()
        ),
    ]
    template = Template(
        files(__package__).joinpath("analyst_definitions.sql").read_text()
    )
    definitions_sql = template.substitute(
        misuse_reason=MISUSE_REASON, no_promotion=NO_PROMOTION
    )
    (output / SCRIPT).write_text("\n".join([*ddl_statements, definitions_sql]))


def _build_view_ddl(
    view: str, table: str, schema: StructType, partitioned_by_month: bool = False
) -> str:
    """Build DDL for ``view``, with only the schema's columns, and ``stored_<view>``, which adds any partition column."""
    columns_ddl = schema.toDDL() + (
        f",{CREATED_MONTH} STRING" if partitioned_by_month else ""
    )
    return (
        f"CREATE OR REPLACE TEMPORARY VIEW stored_{view} ({columns_ddl})\n"
        f"USING parquet OPTIONS (path '${{folder}}/{table}.parquet');\n"
        f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT {', '.join(schema.names)} FROM stored_{view};\n"
    )
