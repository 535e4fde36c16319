"""Fraud detection queries and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.dataset import apply_per_buyer, load_cleaned, load_companies, load_payments
from paysift.operators import parties, reports, rules
from paysift.operators.behaviour import transaction_frequency_metrics
from paysift.sources.schemas import REQUESTS, TRANSACTIONS
from paysift.sources.tables import read_table


def flagged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch list of fraud-flagged or blacklisted companies."""
    return parties.flagged_companies(load_companies(spark, data_dir))


def pair_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose amount is an outlier for their buyer-seller pair."""
    return apply_per_buyer(spark, data_dir, rules.pair_amount_outliers)


def pair_relationship_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, maximum amount and number of high outliers per buyer-seller pair."""
    return apply_per_buyer(spark, data_dir, rules.pair_relationship_stats)


def off_hours_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly windows outside business hours with at least 12 payments across the platform."""
    return rules.off_hours_bursts(load_payments(spark, data_dir))


def off_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average payment count of off-hours bursts by hour of day."""
    return rules.off_hours_profile(load_payments(spark, data_dir))


def high_value_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return off-hours payments with an amount above the 99th percentile."""
    return rules.high_value_off_hours(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )


def rapid_repeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer-seller pairs with at least 12 payments in a 60-minute sliding window."""
    return apply_per_buyer(spark, data_dir, rules.rapid_repeat_pairs)


def flagged_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer-seller pairs where either party is fraud-flagged or blacklisted."""
    return rules.flagged_connections(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )


def flagged_user_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made or received by a fraud-flagged or blacklisted company."""
    return rules.flagged_user_transactions(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )


def suspicious_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer-seller pairs with payments that are anomalous in both amount and timing."""
    return rules.suspicious_pairs(
        apply_per_buyer(spark, data_dir, transaction_frequency_metrics)
    )


def fraud_after_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made after 30 or more inactive days with an anomalous amount or a fraud-flagged party."""
    metrics = apply_per_buyer(spark, data_dir, transaction_frequency_metrics)
    return rules.fraud_after_dormancy(metrics, load_companies(spark, data_dir))


def verification_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged accounts that show fraud signals and need re-verification."""
    payments = load_payments(spark, data_dir)
    companies = load_companies(spark, data_dir)
    return reports.verification_review_queue(
        payments, transaction_frequency_metrics(payments), companies
    )


def fraud_fee_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee revenue by document type and by whether the payment involves a fraud-flagged company."""
    requests = load_cleaned(spark, data_dir, REQUESTS)
    raw_payments = read_table(spark, data_dir, TRANSACTIONS)
    return reports.fraud_fee_impact(
        requests, raw_payments, load_companies(spark, data_dir)
    )
