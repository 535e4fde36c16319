"""Payment activity queries: amounts, frequencies, self-payments and trends."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysift.dataset import load_payments
from paysift.operators import amounts, audits, exploration, profiling, reports

# Dates in 2023 on which the daily payment amount and count spike.
SPIKE_DAYS = (dt.date(2023, 4, 14), dt.date(2023, 6, 18))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, exact quartiles, min and max of payment amounts."""
    return amounts.amount_summary(load_payments(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for payment amounts: quartiles, whiskers and outlier count."""
    return amounts.amount_box_stats(load_payments(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin payment amounts by order of magnitude, with the share of self-payments in each bin."""
    return exploration.amount_histogram(load_payments(spark, data_dir))


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments above the 99th percentile of all amounts, ranked by amount."""
    return amounts.largest_transactions(load_payments(spark, data_dir))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of pair frequencies, amounts and timestamps."""
    return profiling.distribution_shape(load_payments(spark, data_dir))


def frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers with more than 100 payments."""
    return audits.frequent_buyers(load_payments(spark, data_dir))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer-seller pairs with more than 100 payments."""
    return audits.frequent_pairs(load_payments(spark, data_dir))


def frequent_pair_self_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of frequent pairs in which the buyer is also the seller."""
    return exploration.frequent_pair_self_share(load_payments(spark, data_dir))


def pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per buyer-seller pair."""
    return exploration.pair_frequency(load_payments(spark, data_dir))


def pair_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of payment counts per buyer-seller pair."""
    return exploration.pair_frequency_histogram(load_payments(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent buyer-seller pairs."""
    return exploration.top_pairs(load_payments(spark, data_dir))


def self_transactions_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count self-payments per buyer and rank the top 25."""
    return audits.self_transactions_by_buyer(load_payments(spark, data_dir))


def self_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of self-payments, with and without a promotion."""
    return audits.self_transaction_summary(load_payments(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount per day."""
    return exploration.daily_volume(load_payments(spark, data_dir))


def spike_day_transactions(
    spark: SparkSession, data_dir: str, days: Sequence[dt.date] = SPIKE_DAYS
) -> DataFrame:
    """Return the payments on each spike day, ranked by amount."""
    return amounts.day_transactions(load_payments(spark, data_dir), days)


def spike_day_summary(
    spark: SparkSession, data_dir: str, days: Sequence[dt.date] = SPIKE_DAYS
) -> DataFrame:
    """Return amount statistics and the timestamp range for each spike day."""
    return amounts.day_summary(load_payments(spark, data_dir), days)


def cohort_activity(
    spark: SparkSession, data_dir: str, period: str = "month"
) -> DataFrame:
    """Compute buyer retention per cohort by month, week or day."""
    return reports.cohort_activity(load_payments(spark, data_dir), period)
