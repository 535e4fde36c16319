"""Periodic reports and dashboard tables.

``metrics`` is the output of ``paysift.operators.behaviour.transaction_frequency_metrics``. A fraud payment has
a fraud-flagged buyer or seller; the blacklist flag is not part of this definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    lit,
    months_between,
    rint,
    when,
)

from paysift import columns as c
from paysift.functions.clock import (
    is_in_months,
    format_month,
    truncate_to_month,
    parse_month,
    period_start,
)
from paysift.functions.numeric import as_flag
from paysift.functions.payments import has_both_parties, has_buyer, uses_promotion
from paysift.graph.edges import NEIGHBOUR, symmetrize_edges, trade_edges
from paysift.operators.behaviour import is_suspicious
from paysift.operators.cleaning import drop_duplicate_rows
from paysift.operators.frames import create_literal_df, union_all
from paysift.operators.parties import (
    company_flags,
    flagged_companies,
    has_fraud_party,
    is_flagged,
    is_fraud_party,
    with_positive_party_flags,
)
from paysift.operators.promotions import promo_misuse_report
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint

MONTH = "report_month"


def monthly_fraud_reports(
    metrics: DataFrame, companies: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Build the fraud report for each given ``YYYY-MM`` month in a single pass.

    ``fraud_transaction_amounts`` is the rounded total of the fraud payments, or null if there are none.
    ``fraud_users`` sums the distinct fraud-flagged buyer and seller counts, so a company can be counted twice.
    ``fraud_transactions`` counts the pairs with a fraud payment, and ``suspicious_buyer_seller_pairs`` counts the
    remaining pairs with a suspicious payment.
    """
    month_starts = [parse_month(month) for month in months]
    monthly_pairs = (
        metrics.where(is_in_months(col(c.CREATED_AT), month_starts))
        .groupBy(truncate_to_month(col(c.CREATED_AT)).alias("month"), *c.PAIR_KEYS)
        .agg(
            F.sum(c.AMOUNT).alias("amount"),
            bool_or(is_suspicious()).alias("is_suspicious"),
        )
    )
    # Add a placeholder row per month so that months without payments still appear in the report.
    placeholders = create_literal_df(
        metrics.sparkSession, zip(month_starts), "month date"
    )

    def count_fraud_parties(role: str, id_col: str) -> Column:
        return count_distinct(when(is_fraud_party(role), col(id_col)))

    is_fraud = has_fraud_party()
    is_complete_pair = has_both_parties()
    flagged = with_positive_party_flags(
        monthly_pairs, companies, before_shuffle=checkpoint
    )
    return (
        union_all([flagged.where(is_fraud | col("is_suspicious")), placeholders])
        .groupBy(format_month(col("month")).alias(MONTH))
        .agg(
            rint(F.sum(when(is_fraud, col("amount"))))
            .cast("long")
            .alias("fraud_transaction_amounts"),
            (
                count_fraud_parties("buyer", c.BUYER)
                + count_fraud_parties("seller", c.SELLER)
            ).alias("fraud_users"),
            count_if(is_complete_pair & is_fraud).alias("fraud_transactions"),
            count_if(is_complete_pair & ~is_fraud).alias(
                "suspicious_buyer_seller_pairs"
            ),
        )
    )


def active_months(payments: DataFrame) -> list[str]:
    """Return the sorted months in which at least one payment was created."""
    months = payments.select(
        truncate_to_month(col(c.CREATED_AT)).alias("month")
    ).distinct()
    return sorted(row[0] for row in months.select(format_month(col("month"))).collect())


def cohort_activity(payments: DataFrame, period: str = "month") -> DataFrame:
    """Compute buyer retention per period, with cohorts defined by the day, week or month of the first payment."""
    start, cohort = col("start"), col("cohort")
    # Deduplicating by buyer and period bounds both windows' partitions by the number of periods, regardless of skew.
    activity = payments.where(has_buyer()).select(
        c.BUYER, period_start(col(c.CREATED_AT), period).alias("start")
    )
    cohort_counts = (
        activity.distinct()
        .withColumn("cohort", F.min(start).over(Window.partitionBy(c.BUYER)))
        .groupBy(cohort, start)
        .agg(count("*").alias("active_buyers"))
        .withColumn(
            "cohort_size", F.max("active_buyers").over(Window.partitionBy(cohort))
        )
    )
    elapsed_days = datediff(start, cohort)
    offset = {
        "day": elapsed_days,
        "week": elapsed_days / 7,
        "month": months_between(start, cohort),
    }[period]
    return cohort_counts.select(
        (format_month(cohort) if period == "month" else cohort.cast("string")).alias(
            f"cohort_{period}"
        ),
        offset.cast("int").alias(f"{period}_offset"),
        "active_buyers",
        "cohort_size",
        (col("active_buyers") / col("cohort_size")).alias("retention"),
    )


def fraud_trend_cube(
    payments: DataFrame, companies: DataFrame, period: str = "day"
) -> DataFrame:
    """Aggregate payment counts, amounts and promotion uses by period, method and fraud flag, with all subtotals.

    A period is identified by its start date. ``subtotal_level`` is a bitmask of the rolled-up dimensions: 4 for the
    period, 2 for the method and 1 for the fraud flag.
    """
    measures = {
        "transaction_count": count("*"),
        "total_amount": F.sum(c.AMOUNT),
        "promo_count": count_if(uses_promotion()),
    }
    # The cube expands each input row eightfold, so pre-aggregate the payments to the finest grain first.
    start = period_start(col(c.CREATED_AT), period)
    pre_aggregated = (
        with_positive_party_flags(payments, companies)
        .groupBy(
            start.alias(c.DATE), c.METHOD, as_flag(has_fraud_party()).alias("is_fraud")
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    dimensions = (c.DATE, c.METHOD, "is_fraud")
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("subtotal_level"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select("subtotal_level", *dimensions, *measures)


def fraud_fee_impact(
    requests: DataFrame, payments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate request fee revenue by document type and payment class (fraud, other or unmatched).

    Duplicate payments do not affect the result, so raw payments are valid input.
    """
    payment_classes = (
        with_positive_party_flags(
            payments.select(c.PAYMENT_ID, *c.PAIR_KEYS),
            companies,
            before_shuffle=drop_duplicate_rows,
        )
        .groupBy(c.PAYMENT_ID)
        .agg(
            when(bool_or(has_fraud_party()), "fraud")
            .otherwise("other")
            .alias("payment_class")
        )
    )
    # Pre-aggregate to avoid join skew: a null or hot payment id is reduced to one row per document type.
    fees = requests.groupBy(c.PAYMENT_ID, c.DOCUMENT_TYPE).agg(
        count("*").alias("requests"), F.sum(c.FEE).alias("fee")
    )
    return (
        fees.join(payment_classes, c.PAYMENT_ID, "left")
        .fillna({"payment_class": "unmatched"})
        .groupBy(c.DOCUMENT_TYPE, "payment_class")
        .agg(F.sum("requests").alias("request_count"), F.sum("fee").alias("total_fee"))
    )


def verification_review_queue(
    payments: DataFrame, metrics: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return registered, unflagged companies that show a fraud signal and need re-verification.

    The signals are suspicious payments, repeatedly used promotions and flagged counterparties.
    """
    watch_list = Lookup.of(
        flagged_companies(companies).select(col(c.COMPANY).alias(NEIGHBOUR)), NEIGHBOUR
    )
    buyer = col(c.BUYER).alias(c.COMPANY)
    events_by_signal = {
        "suspicious_payments": metrics.where(is_suspicious()).select(buyer),
        "misused_promotions": promo_misuse_report(payments).select(buyer),
        "flagged_counterparties": join_lookups(
            symmetrize_edges(trade_edges(payments)), watch_list, how="inner"
        ),
    }
    signal_counts = (
        union_all(
            df.select(c.COMPANY, lit(1).alias(signal))
            for signal, df in events_by_signal.items()
        )
        .groupBy(c.COMPANY)
        .agg(
            *(count(signal).alias(signal) for signal in events_by_signal),
            sum(as_flag(count(signal) > 0) for signal in events_by_signal).alias(
                "signal_count"
            ),
        )
    )
    is_unvalidated = (col(c.KYC_STATUS) == c.NOT_VALIDATED) | (
        col(c.KYB_STATUS) == c.NOT_VALIDATED
    )
    company_attributes = company_flags(
        companies, F.max(as_flag(is_unvalidated)).alias("not_validated")
    )
    unflagged = company_attributes.where(as_flag(is_flagged()) == 0).select(
        c.COMPANY, "not_validated"
    )
    return signal_counts.join(unflagged, c.COMPANY)
