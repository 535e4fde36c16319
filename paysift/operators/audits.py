"""Data integrity audits that report findings without removing any rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    try_divide,
    when,
    zeroifnull,
)

from paysift import columns as c
from paysift.functions.numeric import as_flag
from paysift.functions.payments import has_buyer, is_self_payment, uses_promotion
from paysift.operators.amounts import filter_above_quantile
from paysift.operators.exploration import FREQUENT_THRESHOLD, pair_frequency
from paysift.operators.frames import scalar_aggregate, top_k, union_all
from paysift.operators.parties import unpivot_parties
from paysift.skew.joins import join_hot_key_table


def frequent_buyers(payments: DataFrame, above: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Return buyers with more than ``above`` payments."""
    counts = (
        payments.where(has_buyer())
        .groupBy(c.BUYER)
        .agg(F.count("*").alias("transaction_count"))
    )
    return counts.where(col("transaction_count") > above)


def frequent_pairs(payments: DataFrame, above: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Return directed buyer-seller pairs with more than ``above`` payments."""
    frequent = pair_frequency(payments).where(col("frequency") > above)
    return frequent.withColumnRenamed("frequency", "transaction_count")


def unregistered_parties(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Return buyers and sellers that have no company record, with their payment count per role."""
    party_id = col("party_id")
    counts = (
        unpivot_parties(payments)
        .groupBy("party_role", "party_id")
        .agg(F.count("*").alias("transaction_count"))
    )
    registered = companies.select(c.COMPANY).distinct()
    # Avoid an anti join: Spark would push it below the aggregation, where a hot seller would skew the join.
    joined = counts.where(party_id.isNotNull()).join(
        registered, party_id == col(c.COMPANY), "left"
    )
    return joined.where(col(c.COMPANY).isNull()).drop(c.COMPANY)


def fraud_flag_inconsistencies(companies: DataFrame) -> DataFrame:
    """Return company rows that are flagged as fraud but are not blacklisted or not frozen."""
    fraud_companies = companies.where(col(c.FRAUD_FLAG) == 1).select(
        c.COMPANY,
        c.KYC_STATUS,
        c.BLACKLIST_FLAG,
        as_flag(col(c.BLACKLIST_FLAG) == 0).alias("not_blacklisted"),
        as_flag(~col(c.KYC_STATUS).eqNullSafe(c.FROZEN)).alias("not_frozen"),
    )
    return fraud_companies.where(
        (col("not_blacklisted") == 1) | (col("not_frozen") == 1)
    )


def unverified_companies(companies: DataFrame) -> DataFrame:
    """Return non-test company rows that passed none of the phone, email, KYC and KYB checks."""
    return companies.where(
        (col(c.PHONE_FLAG) == 0)
        & (col(c.EMAIL_FLAG) == 0)
        & (col(c.KYC_STATUS) == c.NOT_VALIDATED)
        & (col(c.KYB_STATUS) == c.NOT_VALIDATED)
        & (col(c.TESTING_FLAG) == 0)
    )


def unverified_exposure(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each unverified company's payment counts as buyer and seller, and its seller share of all payments."""
    role = col("party_role")
    counts = (
        unpivot_parties(payments)
        .groupBy(col("party_id").alias(c.COMPANY))
        .agg(
            count_if(role == "buyer").alias("buyer_transactions"),
            count_if(role == "seller").alias("seller_transactions"),
        )
    )
    unverified = unverified_companies(companies).select(c.COMPANY).distinct()
    share = try_divide("seller_transactions", scalar_aggregate(payments, F.count("*")))
    return (
        unverified.join(counts, c.COMPANY, "left")
        .fillna(0)
        .withColumn("seller_share", share)
    )


def self_transactions_by_buyer(payments: DataFrame, k: int = 25) -> DataFrame:
    """Count self-payments per buyer, and assign a ``top_rank`` to the top ``k`` buyers."""
    counts = (
        payments.where(is_self_payment())
        .groupBy(c.BUYER)
        .agg(F.count("*").alias("self_count"))
    )
    top_buyers = top_k(counts, k, [desc("self_count"), c.BUYER]).drop("self_count")
    return join_hot_key_table(counts, top_buyers, [c.BUYER])


def self_transaction_summary(payments: DataFrame) -> DataFrame:
    """Return self-payment counts and their share of all payments, overall and split by promotion use."""
    is_self, total = is_self_payment(), F.count("*")
    conditions = {
        "self": is_self,
        "self_promo": is_self & uses_promotion(),
        "self_no_promo": is_self & ~uses_promotion(),
    }
    aggregates = [total.alias("transaction_count")]
    for name, condition in conditions.items():
        count = count_if(condition)
        aggregates += [
            count.alias(f"{name}_count"),
            try_divide(count, total).alias(f"{name}_share"),
        ]
    buyer_count = count_distinct(when(conditions["self_promo"], col(c.BUYER)))
    return payments.agg(*aggregates, buyer_count.alias("self_promo_buyers"))


def integrity_findings(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Run all audits and return the ``finding_count`` for each ``check_name``."""
    row_count = F.count("*")
    role = col("party_role")
    checks = [
        _count_findings(filter_above_quantile(payments), amounts_above_p99=row_count),
        _count_findings(frequent_buyers(payments), frequent_buyers=row_count),
        _count_findings(frequent_pairs(payments), frequent_pairs=row_count),
        _count_findings(
            unregistered_parties(payments, companies),
            unregistered_buyers=count_if(role == "buyer"),
            unregistered_sellers=count_if(role == "seller"),
        ),
        _count_findings(
            fraud_flag_inconsistencies(companies),
            fraud_not_blacklisted=F.sum("not_blacklisted"),
            fraud_not_frozen=F.sum("not_frozen"),
        ),
        _count_findings(
            unverified_companies(companies), unverified_companies=row_count
        ),
        _count_findings(
            unverified_exposure(payments, companies),
            unverified_buyer_payments=F.sum("buyer_transactions"),
            unverified_seller_payments=F.sum("seller_transactions"),
        ),
        _count_findings(
            self_transaction_summary(payments), self_payments=F.sum("self_count")
        ),
    ]
    return union_all(checks)


def _count_findings(audit_df: DataFrame, **counts: Column) -> DataFrame:
    totals = audit_df.agg(
        *(zeroifnull(count).alias(name) for name, count in counts.items())
    )
    return totals.unpivot([], list(counts), "check_name", "finding_count")
