"""Promotion usage metrics and misuse detection.

Three similar thresholds differ intentionally. Exploitation is more than three uses by one buyer.
Repeated use is at least three uses by one buyer. Short-window misuse is at least three uses with one seller
within 30 days. Uses need not be consecutive: other payments in between never reset a count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    format_string,
    lit,
    when,
)

from paysift.columns import (
    BUYER,
    CASHBACK,
    COMPANY,
    CREATED_AT,
    DATE,
    NO_PROMOTION,
    PAIR_KEYS,
    PAYMENT_ID,
    PROMOTION,
)
from paysift.functions.clock import truncate_to_day, days_between, whole_days_between
from paysift.functions.numeric import as_flag, percent
from paysift.functions.payments import has_buyer, uses_promotion
from paysift.operators.frames import scalar_aggregate, top_k
from paysift.skew.groups import Groups, apply_per_group

MIN_USES = 3
MAX_DAYS = 30

# Reason text written to the misuse log. In English: "Repeated promotion use exceeds the threshold".
MISUSE_REASON = "Penggunaan promosi berulang melebihi ambang batas"

_USE_NUMBER = "consecutive_promo_count"


def promo_share(payments: DataFrame) -> DataFrame:
    """Return the count and percentage of payments that use a promotion, and their distinct buyer count."""
    total_count = count("*")
    promo_count = count_if(uses_promotion())
    return payments.agg(
        total_count.alias("transaction_count"),
        promo_count.alias("promo_count"),
        percent(promo_count, total_count).alias("promo_percent"),
        count_distinct(when(uses_promotion(), col(BUYER))).alias("promo_buyers"),
    )


def top_promotions(payments: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most used promotions."""
    counts = (
        payments.where(uses_promotion())
        .groupBy(PROMOTION)
        .agg(count("*").alias("usage_count"))
    )
    return top_k(counts, k, [desc("usage_count"), PROMOTION])


def daily_promo_activity(payments: DataFrame) -> DataFrame:
    """Count promotion uses per day, omitting days without any."""
    by_day = payments.where(uses_promotion()).groupBy(
        truncate_to_day(col(CREATED_AT)).alias(DATE)
    )
    return by_day.agg(count("*").alias("promo_count"))


def promo_usage(payments: DataFrame, one_scan: bool = False) -> DataFrame:
    """Count uses per buyer and promotion. A buyer's payments without a promotion yield one row with a count of 0.

    Use ``one_scan`` for cleaned, materialized payments. If deduplication is still pending, two scans are cheaper.
    """
    if one_scan:
        grouped = payments.where(has_buyer()).groupBy(
            BUYER, coalesce(PROMOTION, lit(NO_PROMOTION))
        )
        return grouped.agg(count_if(uses_promotion())).toDF(
            COMPANY, PROMOTION, "promo_usage_count"
        )
    promo_counts = (
        _filter_buyer_promo_payments(payments).groupBy(BUYER, PROMOTION).count()
    )
    # Most payments have no promotion. As they are not counted, Spark skips deduplicating them.
    non_promo = (
        payments.where(has_buyer() & ~uses_promotion())
        .select(BUYER, lit(NO_PROMOTION), lit(0))
        .distinct()
    )
    return promo_counts.union(non_promo).toDF(COMPANY, PROMOTION, "promo_usage_count")


def promotion_exploitation(
    payments: DataFrame, above: int = 3, one_scan: bool = False
) -> DataFrame:
    """Return all buyers, flagging those that used any one promotion more than ``above`` times. See ``promo_usage``."""
    exploitation_flag = as_flag(F.max("promo_usage_count") > above)
    return (
        promo_usage(payments, one_scan)
        .groupBy(COMPANY)
        .agg(exploitation_flag.alias("is_promotion_exploitation"))
    )


def buyers_by_promo_usage(payments: DataFrame) -> DataFrame:
    """Return the distribution of buyers by total promotion usage count."""
    per_buyer = _filter_buyer_promo_payments(payments).groupBy(BUYER).count()
    return _count_histogram(per_buyer).toDF(
        "promo_usage", "buyer_count", "percent_of_buyers"
    )


def same_promo_usage_distribution(payments: DataFrame) -> DataFrame:
    """Return the distribution of buyer-promotion combinations by usage count."""
    per_buyer_promo = (
        _filter_buyer_promo_payments(payments).groupBy(BUYER, PROMOTION).count()
    )
    return _count_histogram(per_buyer_promo).toDF(
        "promo_transaction_count", "pair_count", "percent_of_pairs"
    )


def repeated_promo_transactions(
    payments: DataFrame, min_uses: int = MIN_USES
) -> DataFrame:
    """Return repeated-use payments, numbered chronologically, with each group's size and duration in whole days."""
    return _number_promo_uses(payments, min_uses).select(
        BUYER,
        PROMOTION,
        _USE_NUMBER,
        PAYMENT_ID,
        CREATED_AT,
        col("group_size").alias("max_consecutive_count"),
        _usage_duration(whole_days_between).alias("transaction_duration_days"),
    )


def repeated_promo_spans(payments: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """Build the repeated-use stacked chart data: a legend label per group and a count per label and use number."""
    duration_days = _usage_duration(days_between)
    spans = _number_promo_uses(payments, min_uses).select(
        BUYER,
        PROMOTION,
        _USE_NUMBER,
        col("first_usage").alias("first_transaction_time"),
        col("last_usage").alias("last_transaction_time"),
        duration_days.alias("time_diff_days"),
        format_string("%s (Period: %.1f days)", BUYER, bround(duration_days, 1)).alias(
            "legend_label"
        ),
    )
    # The label includes the buyer id, so each window partition has at most one row per promotion.
    return spans.withColumn(
        "label_count", count("*").over(Window.partitionBy("legend_label", _USE_NUMBER))
    )


def promo_misuse_report(payments: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """Build the misuse log: each case of repeated use with its usage count and duration in calendar days."""
    spans = usage_spans(_filter_buyer_promo_payments(payments), BUYER, PROMOTION).where(
        col("uses") >= min_uses
    )
    return spans.select(
        BUYER,
        PROMOTION,
        col("uses").alias("consecutive_count"),
        datediff("last_usage", "first_usage").alias("transaction_duration_days"),
        lit(MISUSE_REASON).alias("misuse_reason"),
    )


def usage_spans(payments: DataFrame, *keys: str) -> DataFrame:
    """Return the number of ``uses`` and the ``first_usage`` and ``last_usage`` timestamps per group."""
    time_bounds = (
        expr.alias(name) for name, expr in _first_last_usage_aggregates().items()
    )
    return payments.groupBy(*keys).agg(count("*").alias("uses"), *time_bounds)


def seller_usage(payments: DataFrame) -> DataFrame:
    """Return the usage count and duration in whole days per buyer, seller and promotion."""
    spans = usage_spans(payments.where(uses_promotion()), *PAIR_KEYS, PROMOTION)
    usage = spans.withColumnRenamed("uses", "count_promotion_usage")
    return usage.withColumn("duration", _usage_duration(whole_days_between))


def is_short_window_misuse(
    min_uses: int = MIN_USES, max_days: int = MAX_DAYS
) -> Column:
    """Return whether a ``seller_usage`` row has at least ``min_uses`` uses and spans at most ``max_days`` days."""
    return (col("count_promotion_usage") >= min_uses) & (col("duration") <= max_days)


def short_window_promo_misuse(
    payments: DataFrame, min_uses: int = MIN_USES, max_days: int = MAX_DAYS
) -> DataFrame:
    """Find repeated promotion use with one seller within ``max_days``. Any use after that window excludes the case."""
    cases = seller_usage(payments).where(is_short_window_misuse(min_uses, max_days))
    return cases.drop("first_usage", "last_usage")


def promo_cashback_exposure(
    payments: DataFrame, promotions: DataFrame, min_uses: int = MIN_USES
) -> DataFrame:
    """Compute each promotion's total cashback cost and the amount attributable to repeated use.

    If a promotion is listed with several cashback amounts, the maximum is used.
    """
    usage_count = col("count")
    cashback = col("cashback_per_use")
    is_misuse = has_buyer() & (usage_count >= min_uses)
    per_buyer = payments.where(uses_promotion()).groupBy(PROMOTION, BUYER).count()
    usage = per_buyer.groupBy(PROMOTION).agg(
        F.sum(usage_count).alias("usage_count"),
        count(BUYER).alias("buyer_count"),
        count_if(is_misuse).alias("misuse_buyers"),
        F.sum(when(is_misuse, usage_count).otherwise(0)).alias("misuse_count"),
    )
    cashback_by_promo = promotions.groupBy(PROMOTION).agg(
        F.max(CASHBACK).alias("cashback_per_use")
    )
    costs = {
        "total_cashback": cashback * col("usage_count"),
        "misuse_cashback": cashback * col("misuse_count"),
    }
    return usage.join(cashback_by_promo, PROMOTION, "left").withColumns(costs)


def _filter_buyer_promo_payments(payments: DataFrame) -> DataFrame:
    return payments.where(uses_promotion() & has_buyer())


def _first_last_usage_aggregates() -> dict[str, Column]:
    return {"first_usage": F.min(CREATED_AT), "last_usage": F.max(CREATED_AT)}


def _usage_duration(duration_fn: Callable[[Column, Column], Column]) -> Column:
    return duration_fn(col("first_usage"), col("last_usage"))


def _count_histogram(group_counts: DataFrame) -> DataFrame:
    histogram = group_counts.groupBy("count").agg(count("*").alias("groups"))
    return histogram.select(
        "*", percent(col("groups"), scalar_aggregate(histogram, F.sum("groups")))
    )


def _number_promo_uses(payments: DataFrame, min_uses: int) -> DataFrame:
    def add_use_number(df: DataFrame, groups: Groups) -> DataFrame:
        with_stats = groups.with_summary(
            df.select(BUYER, PROMOTION, CREATED_AT, PAYMENT_ID),
            _first_last_usage_aggregates(),
        )
        return groups.with_position(
            with_stats.where(col("group_size") >= min_uses),
            [CREATED_AT, PAYMENT_ID],
            _USE_NUMBER,
        )

    return apply_per_group(
        _filter_buyer_promo_payments(payments), [BUYER, PROMOTION], add_use_number
    )
