"""Schemas, reader and writer for the four feature tables.

In Parquet, the two payment-level tables are partitioned by month, so a report reads only the partition it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from paysift.columns import CREATED_AT, PAIR_KEYS, PAYMENT_DETAIL_COLUMNS
from paysift.functions.clock import truncate_to_day, format_month
from paysift.sources.folders import Folder
from paysift.sources.schemas import SCHEMAS, TRANSACTIONS
from paysift.sources.tables import locate_table

CREATED_MONTH = "created_month"


def _build_feature_schema(
    *payment_columns: str, **feature_types: DataType
) -> StructType:
    feature_fields = (
        StructField(name, data_type) for name, data_type in feature_types.items()
    )
    return StructType(
        [*(SCHEMAS[TRANSACTIONS][name] for name in payment_columns), *feature_fields]
    )


FEATURE_SCHEMAS = {
    "relationship_score": _build_feature_schema(
        *PAIR_KEYS, relationship_score=IntegerType()
    ),
    "transaction_frequency_metrics": _build_feature_schema(
        *PAYMENT_DETAIL_COLUMNS,
        time_diff=DoubleType(),
        burst_activity=IntegerType(),
        unusual_gap=IntegerType(),
        burst_amount=IntegerType(),
    ),
    "promotion_exploitation": _build_feature_schema(
        company_id=StringType(), is_promotion_exploitation=IntegerType()
    ),
    "transaction_scaled": _build_feature_schema(
        *SCHEMAS[TRANSACTIONS].names,
        normalized_transaction_amount=DoubleType(),
        normalized_transaction_time=DoubleType(),
    ),
}


def store_features(table: DataFrame, target: Folder, gzip: bool = False) -> DataFrame:
    """Overwrite a feature table, including all month partitions, and return it as read back from ``target``."""
    if target.is_csv or CREATED_AT not in table.columns:
        return target.write(table, gzip=gzip)
    with_month_df = table.withColumn(
        CREATED_MONTH, format_month(truncate_to_day(col(CREATED_AT)))
    )
    return target.write(with_month_df, partition_by=[CREATED_MONTH], gzip=gzip).drop(
        CREATED_MONTH
    )


def read_features(folder: Folder, name: str, month: str | None = None) -> DataFrame:
    """Read a Parquet or CSV feature table, optionally filtered to the payments of one ``YYYY-MM`` month."""
    source = locate_table(folder.spark, folder.path, name)
    schema = FEATURE_SCHEMAS[name]
    if month is None:
        return source.read(schema)
    if not any(entry.startswith(f"{CREATED_MONTH}=") for entry in source.names()):
        return source.read(schema).where(
            format_month(truncate_to_day(col(CREATED_AT))) == month
        )
    partitioned_df = source.read(
        StructType(list(schema)).add(CREATED_MONTH, StringType())
    )
    return partitioned_df.where(col(CREATED_MONTH) == month).drop(CREATED_MONTH)
