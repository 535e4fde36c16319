"""DataFrame helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, inline, lit, row_number, struct
from pyspark.sql.types import ArrayType, StructType

from paysift.skew.groups import Order
from paysift.skew.joins import join_hot_key_table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column that holds each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Cross join single-row DataFrames into one row."""
    return reduce(lambda left, right: join_hot_key_table(left, right, keys=()), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, without starting a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(ArrayType(StructType.fromDDL(schema))))
    )


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the top ``k`` rows with their ``top_rank``. Each task keeps its own top ``k``, avoiding a global sort."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("top_rank"), "*"
    )


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in row-level expressions."""
    return df.agg(agg_expr).scalar()
