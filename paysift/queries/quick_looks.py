"""Approximate queries with known error bounds, for use when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.columns import AMOUNT, BUYER, CREATED_AT, PAIR_KEYS
from paysift.dataset import load_companies, load_payments_for_estimates
from paysift.operators import estimates
from paysift.sources.schemas import TRANSACTIONS
from paysift.sources.tables import read_table


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of payment amounts, by month and overall."""
    return estimates.approx_amount_quantiles(
        load_payments_for_estimates(spark, data_dir, CREATED_AT, AMOUNT)
    )


def approx_buyer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount quartiles for each buyer with at least five payments."""
    return estimates.approx_buyer_baselines(
        load_payments_for_estimates(spark, data_dir, BUYER, AMOUNT)
    )


def approx_monthly_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of buyers, sellers, pairs and fraud pairs, by month and overall."""
    raw_payments = read_table(spark, data_dir, TRANSACTIONS)
    return estimates.approx_monthly_fraud_counts(
        raw_payments, load_companies(spark, data_dir)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which buyers, sellers and pairs account for at least 0.1% of all payments."""
    return estimates.approx_heavy_hitters(
        load_payments_for_estimates(spark, data_dir, *PAIR_KEYS)
    )
