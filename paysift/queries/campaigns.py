"""Promotion usage and misuse queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.dataset import load_cleaned, load_payments
from paysift.operators import promotions
from paysift.sources.schemas import PROMOTIONS


def promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of payments that use a promotion, and their distinct buyer count."""
    return promotions.promo_share(load_payments(spark, data_dir))


def top_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most used promotions."""
    return promotions.top_promotions(load_payments(spark, data_dir))


def daily_promo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion uses per day."""
    return promotions.daily_promo_activity(load_payments(spark, data_dir))


def promo_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage count per buyer and promotion."""
    return promotions.promo_usage(load_payments(spark, data_dir))


def promotion_exploitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers, flagging those that used any single promotion more than three times."""
    return promotions.promotion_exploitation(load_payments(spark, data_dir))


def buyers_by_promo_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of buyers by total promotion usage count."""
    return promotions.buyers_by_promo_usage(load_payments(spark, data_dir))


def same_promo_usage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of usage counts across buyer-promotion pairs."""
    return promotions.same_promo_usage_distribution(load_payments(spark, data_dir))


def repeated_promo_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments, with sequence numbers, for buyer-promotion pairs with at least three uses."""
    return promotions.repeated_promo_transactions(load_payments(spark, data_dir))


def repeated_promo_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled time spans and stacked counts for the repeated promotion usage chart."""
    return promotions.repeated_promo_spans(load_payments(spark, data_dir))


def short_window_promo_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers that used one promotion at least three times with the same seller, all within 30 days."""
    return promotions.short_window_promo_misuse(load_payments(spark, data_dir))


def promo_cashback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's total cashback cost and the portion paid to buyers who misuse it."""
    promotions_df = load_cleaned(spark, data_dir, PROMOTIONS)
    return promotions.promo_cashback_exposure(
        load_payments(spark, data_dir), promotions_df
    )
