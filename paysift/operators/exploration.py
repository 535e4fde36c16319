"""Aggregate tables for the exploratory charts: pair frequency, amount distribution and daily volume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from paysift.columns import AMOUNT, CREATED_AT, DATE, PAIR_KEYS
from paysift.functions.clock import truncate_to_day
from paysift.functions.numeric import bin_index, percent
from paysift.functions.payments import (
    has_both_parties,
    is_self_payment,
    self_payment_flag,
)
from paysift.operators.frames import top_k

# Bin edges of the two histograms. A bin excludes its lower edge and includes its upper one.
AMOUNT_EDGES = (0.0, 1e3, 1e4, 1e5, 1e6, 1e7, 1e8, 1e9, 1e10, 3e10)
PAIR_FREQUENCY_EDGES = (
    0,
    5,
    10,
    20,
    30,
    40,
    50,
    100,
    150,
    200,
    250,
    300,
    350,
    1250,
    1300,
)

# A buyer or pair is considered frequent when its payment count exceeds this threshold.
FREQUENT_THRESHOLD = 100


def pair_frequency(payments: DataFrame) -> DataFrame:
    """Count payments per directed buyer-seller pair as ``frequency``, including self pairs."""
    return (
        payments.where(has_both_parties())
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("frequency"))
    )


def top_pairs(payments: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent pairs with a self-payment flag."""
    return top_k(pair_frequency(payments), k, [desc("frequency"), *PAIR_KEYS]).select(
        "*", self_payment_flag()
    )


def frequent_pair_self_share(
    payments: DataFrame, threshold: int = FREQUENT_THRESHOLD
) -> DataFrame:
    """Count all pairs, frequent pairs and frequent self pairs, with the self-pair percentage of frequent pairs."""
    is_frequent = col("frequency") > threshold
    frequent_count = count_if(is_frequent)
    frequent_self_count = count_if(is_frequent & is_self_payment())
    return pair_frequency(payments).agg(
        count("*").alias("pair_count"),
        frequent_count.alias("frequent_pairs"),
        frequent_self_count.alias("frequent_self_pairs"),
        percent(frequent_self_count, frequent_count).alias("frequent_self_percent"),
    )


def amount_histogram(
    payments: DataFrame, edges: Sequence[float] = AMOUNT_EDGES
) -> DataFrame:
    """Build a histogram of payment amounts, with the percentage of self-payments in each bin.

    Bin 0 holds amounts equal to the first edge. Payments outside all bins still count towards the total.
    """
    amount, row_count = col(AMOUNT), col("rows")
    bin_expr = when(amount == edges[0], 0).otherwise(bin_index(amount, edges))
    bins = dict(enumerate(pairwise([edges[0], *edges])))
    return _build_histogram(
        payments, bin_expr, bins, self_count=is_self_payment()
    ).select(
        "bin_index",
        "lower_edge",
        "upper_edge",
        row_count.alias("transaction_count"),
        col("percent").alias("percent_of_all"),
        "self_count",
        zeroifnull(percent(col("self_count"), row_count)).alias("self_percent"),
    )


def pair_frequency_histogram(
    payments: DataFrame, edges: Sequence[int] = PAIR_FREQUENCY_EDGES
) -> DataFrame:
    """Build a histogram of pair frequencies. Pairs above the last edge still count towards the total."""
    bins = dict(enumerate(pairwise(edges), start=1))
    histogram = _build_histogram(
        pair_frequency(payments), bin_index(col("frequency"), edges), bins
    )
    return histogram.withColumnsRenamed(
        {"rows": "pair_count", "percent": "percent_of_pairs"}
    )


def daily_volume(payments: DataFrame) -> DataFrame:
    """Return the total amount and payment count per day, omitting days without payments."""
    return _daily_totals(payments).fillna({"total_transaction_amount": 0.0})


def peak_days(payments: DataFrame) -> DataFrame:
    """Return the dates with the highest payment count and the highest total amount. Ties go to the earliest date."""

    def peak_date(measure: str) -> Column:
        return F.min(when(col(measure).isNotNull(), struct(-col(measure), DATE)))[DATE]

    return _daily_totals(payments).agg(
        peak_date("transaction_count").alias("peak_count_date"),
        peak_date("total_transaction_amount").alias("peak_amount_date"),
    )


def _daily_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy(truncate_to_day(col(CREATED_AT)).alias(DATE)).agg(
        F.sum(AMOUNT).alias("total_transaction_amount"),
        count("*").alias("transaction_count"),
    )


def _build_histogram(
    df: DataFrame,
    bin_expr: Column,
    bins: Mapping[int, tuple[float, float]],
    **conditions: Column,
) -> DataFrame:
    """Return the row count, percentage of total and count per condition for each bin, including empty bins."""
    counts = df.groupBy(bin_expr.alias("bin_index")).agg(
        count("*").alias("rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    bin_stats = counts.withColumn(
        "percent", percent(col("rows"), F.sum("rows").over(Window.partitionBy()))
    )
    bin_literals = [
        lit(value) for index, edges in bins.items() for value in (index, *edges)
    ]
    all_bins = df.sparkSession.range(1).select(
        stack(lit(len(bins)), *bin_literals).alias(
            "bin_index", "lower_edge", "upper_edge"
        )
    )
    return all_bins.join(broadcast(bin_stats), "bin_index", "left").fillna(0)
