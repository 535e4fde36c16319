"""Rank fraud rule findings by severity and evaluate the rules against known fraud."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paysift.columns import BUYER, COMPANY, FRAUD_FLAG, PAIR_KEYS, PROMOTION
from paysift.operators.frames import union_with_label, union_all
from paysift.operators.parties import company_flags
from paysift.skew.groups import apply_per_group
from paysift.sources.workspace import checkpoint

ANY_RULE = "any_rule"

_SUBJECT = (*PAIR_KEYS, PROMOTION, "time_range")


@dataclass(frozen=True)
class Severity:
    """Severity ordering by the ``first`` measure, then ``second``. Larger is more severe; null sorts as largest."""

    first: str
    second: str | None = None
    smaller_second_is_worse: bool = False

    def measures(self) -> tuple[Column, Column]:
        second = col(self.second) if self.second else lit(None)
        return col(self.first).cast("long"), second.cast("double")

    def key(self) -> Column:
        """Return a sort key that increases with severity and is equal for tied findings."""
        (first, second), sign = self.measures(), (
            -1 if self.smaller_second_is_worse else 1
        )
        fields = (
            first.isNull(),
            first,
            sign * second.isNull().cast("int"),
            sign * second,
        )
        return struct(
            *(field.alias(f"part_{index}") for index, field in enumerate(fields))
        )


SEVERITIES = {
    "pair_relationship_stats": Severity("transaction_count", "max_amount"),
    "short_window_promo_misuse": Severity("count_promotion_usage", "duration"),
    "flagged_connections": Severity("total_transactions", "total_amount"),
    "promo_misuse_report": Severity(
        "consecutive_count", "transaction_duration_days", smaller_second_is_worse=True
    ),
    "suspicious_pairs": Severity("suspicious_transaction_freq"),
    "off_hours_profile": Severity("avg_daily_transaction_frequency"),
    "fraud_ring_summary": Severity("node_count", "total_amount"),
    "verification_review_queue": Severity("signal_count", "suspicious_payments"),
}


def rank_findings(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports named in ``SEVERITIES`` and add a ``severity_rank`` within each report. Ties share a rank."""

    def align_schema(report: DataFrame, severity: Severity) -> DataFrame:
        subject_cols = (
            col(name) if name in report.columns else lit(None).cast("string")
            for name in _SUBJECT
        )
        projected = report.select(*subject_cols, *severity.measures(), severity.key())
        return projected.toDF(*_SUBJECT, "first_measure", "second_measure", "severity")

    findings = union_with_label(
        {
            name: align_schema(report, SEVERITIES[name])
            for name, report in reports.items()
        },
        "report_name",
    )
    ranked = apply_per_group(
        checkpoint(findings),
        ["report_name"],
        lambda df, groups: groups.with_rank(df, "severity", "severity_rank"),
    )
    return ranked.drop("severity")


def rule_effectiveness(
    findings: Mapping[str, DataFrame], companies: DataFrame
) -> DataFrame:
    """Compute match counts, precision, recall and lift for the buyers matched by each rule and by any rule.

    Only companies whose fraud flag is 0 or 1 are included. A ratio is null when its denominator is 0.
    """
    masks = {name: 1 << index for index, name in enumerate(findings)}
    matches = union_all(
        df.select(BUYER, lit(masks[name])).toDF(COMPANY, "rules")
        for name, df in findings.items()
    )
    matches = matches.groupBy(COMPANY).agg(bit_or("rules").alias("rules"))
    labelled = (
        company_flags(companies)
        .where(col(FRAUD_FLAG).isin(0, 1))
        .join(matches, COMPANY, "left")
    )
    is_fraud = col(FRAUD_FLAG) == 1
    matched_rules = zeroifnull("rules")

    def build_metrics(name: str, mask: int) -> Column:
        is_match = matched_rules.bitwiseAND(mask) != 0
        match_count = count_if(is_match)
        true_positives = count_if(is_match & is_fraud)
        fraud_count = count_if(is_fraud)
        return struct(
            lit(name).alias("rule_name"),
            match_count.alias("marked_companies"),
            true_positives.alias("caught_fraud"),
            (fraud_count - true_positives).alias("missed_fraud"),
            when(
                lit(name != ANY_RULE), count_if(is_fraud & (matched_rules == mask))
            ).alias("caught_alone"),
            try_divide(true_positives, match_count).alias("rule_precision"),
            try_divide(true_positives, fraud_count).alias("rule_recall"),
            try_divide(
                try_divide(true_positives, match_count),
                try_divide(fraud_count, count("*")),
            ).alias("lift"),
        )

    metrics = array(
        *(
            build_metrics(name, mask)
            for name, mask in {**masks, ANY_RULE: sum(masks.values())}.items()
        )
    )
    return labelled.agg(metrics.alias("figures")).select(inline("figures"))
