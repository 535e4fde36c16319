"""Behavioural feature queries for payments, buyers and buyer-seller pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.columns import PAYMENT_DETAIL_COLUMNS
from paysift.dataset import apply_per_buyer, load_companies, load_payments
from paysift.operators import behaviour, parties, scaling


def relationship_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the strength of each buyer-seller relationship from 1 to 5."""
    return scaling.relationship_score(load_payments(spark, data_dir))


def inter_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between each payment and the same buyer's previous payment."""
    return apply_per_buyer(
        spark,
        data_dir,
        lambda payments: behaviour.inter_arrival_times(
            payments.select(*PAYMENT_DETAIL_COLUMNS)
        ),
    )


def buyer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and interquartile range of each buyer's inter-arrival times and amounts."""
    return apply_per_buyer(spark, data_dir, behaviour.buyer_baselines).drop(
        "last_payment"
    )


def transaction_frequency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, flagging those whose inter-arrival time or amount is an outlier for the buyer."""
    return apply_per_buyer(spark, data_dir, behaviour.transaction_frequency_metrics)


def transaction_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its amount and time scaled to [0, 1]."""
    return scaling.transaction_scaled(load_payments(spark, data_dir))


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with the fraud flag, blacklist flag and KYC status of its buyer and seller."""
    return parties.enrich_transactions(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )
