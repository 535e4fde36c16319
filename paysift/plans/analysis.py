"""The audit, feature, exploration and detection jobs.

Each job stages the cleaned payments once as Parquet, so each output reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from paysift.columns import (
    AMOUNT,
    BUYER,
    CREATED_AT,
    PAIR_KEYS,
    PAYMENT_DETAIL_COLUMNS,
    PROMOTION,
)
from paysift.dataset import load_companies, staged_payments
from paysift.functions.payments import uses_promotion
from paysift.operators import (
    amounts,
    audits,
    behaviour,
    exploration,
    findings,
    promotions,
    rules,
    scaling,
)
from paysift.operators.frames import cross_join_single_rows, union_with_label, union_all
from paysift.session import max_plain_export_bytes, run_concurrently
from paysift.skew.groups import KnownHotKeys
from paysift.skew.hot_keys import find_hot_keys
from paysift.sources.feature_tables import store_features
from paysift.sources.folders import Folder
from paysift.sources.workspace import (
    checkpoint,
    estimated_bytes,
    resolve_output_folder,
    staged,
)


def integrity_audit_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all integrity audits, then write and return the finding count for each."""
    output = resolve_output_folder(spark, output_dir, "audit")
    with staged_payments(spark, data_dir, *PAIR_KEYS, AMOUNT, PROMOTION) as payments:
        counts = audits.integrity_findings(payments, load_companies(spark, data_dir))
        return (output / "integrity_audit_report.parquet").write(counts)


def write_feature_tables(
    payment_parts: Sequence[DataFrame],
    output: Folder,
    as_csv: bool = False,
    bucketed: bool = False,
) -> dict[str, DataFrame]:
    """Write the pair, timing, promotion and scaled feature tables. ``payment_parts`` must be disjoint by buyer.

    CSV output is several times larger than the input, so it is gzipped when the estimated input size exceeds
    ``spark.paysift.maxPlainExportBytes``. Set ``bucketed`` if the parts follow the Parquet layout written by
    ``store_cleaned``: the bucketed non-skewed buyers first, followed by the hot-key buyers, if any.
    """
    use_gzip = as_csv and sum(
        map(estimated_bytes, payment_parts)
    ) > max_plain_export_bytes(output.spark)
    first_part, *other_parts = payment_parts

    def build_frequency_metrics() -> DataFrame:
        metrics_fn = behaviour.transaction_frequency_metrics
        return union_all(
            [
                metrics_fn(
                    first_part, known_hot={(BUYER,): None} if bucketed else None
                ),
                *map(metrics_fn, other_parts),
            ]
        )

    exploitation_fn = partial(promotions.promotion_exploitation, one_scan=bucketed)
    builders = {
        "relationship_score": lambda: scaling.relationship_score(
            union_all(payment_parts), bucketed=bucketed and not other_parts
        ),
        "transaction_frequency_metrics": build_frequency_metrics,
        "promotion_exploitation": lambda: union_all(
            map(exploitation_fn, payment_parts)
        ),
        "transaction_scaled": lambda: scaling.transaction_scaled(
            union_all(payment_parts)
        ),
    }

    def write_table(name: str) -> DataFrame:
        return store_features(
            builders[name](),
            output / f"{name}.{'csv' if as_csv else 'parquet'}",
            use_gzip,
        )

    return run_concurrently(
        output.spark, {name: partial(write_table, name) for name in builders}
    )


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_csv: bool = False,
) -> DataFrame:
    """Write the four feature tables and return the row count and feature total for each."""
    with staged_payments(spark, data_dir, "*") as payments:
        tables = write_feature_tables(
            [payments], resolve_output_folder(spark, output_dir, "features"), as_csv
        )
    measures = {
        "relationship_score": col("relationship_score"),
        "transaction_frequency_metrics": sum(map(col, behaviour.BURST_FLAGS)),
        "promotion_exploitation": col("is_promotion_exploitation"),
        "transaction_scaled": col(scaling.SCALED_AMOUNT),
    }
    return _control_totals(tables, measures).toDF(
        "table_name", "row_count", "feature_total"
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distribution, trend and promotion tables used by the charts, and return the summary metrics."""
    builders = {
        "amount_summary": amounts.amount_summary,
        "amount_histogram": exploration.amount_histogram,
        "pair_frequency_histogram": exploration.pair_frequency_histogram,
        "top_pairs": exploration.top_pairs,
        "daily_volume": exploration.daily_volume,
        "daily_promo_activity": promotions.daily_promo_activity,
        "top_promotions": promotions.top_promotions,
        "buyers_by_promo_usage": promotions.buyers_by_promo_usage,
        "same_promo_usage_distribution": promotions.same_promo_usage_distribution,
        "headlines": _summary_metrics,
    }
    output = resolve_output_folder(spark, output_dir, "exploration")
    with staged_payments(
        spark, data_dir, *PAIR_KEYS, AMOUNT, CREATED_AT, PROMOTION
    ) as payments:
        return output.write_tables(
            {name: partial(build, payments) for name, build in builders.items()}
        )["headlines"]


def run_detection_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the findings of the five fraud rules and return the row count and control total for each."""
    output = resolve_output_folder(spark, output_dir, "detection")
    companies = load_companies(spark, data_dir)
    detectors = {
        "pair_amount_outliers": (rules.pair_amount_outliers, AMOUNT),
        "pair_relationship_stats": (
            rules.pair_relationship_stats,
            "count_above_upperbound",
        ),
        "short_window_promo_misuse": (
            promotions.short_window_promo_misuse,
            "count_promotion_usage",
        ),
        "off_hours_profile": (
            rules.off_hours_profile,
            "avg_daily_transaction_frequency",
        ),
        "flagged_connections": (
            partial(rules.flagged_connections, companies=companies),
            "total_transactions",
        ),
    }
    with staged_payments(
        spark, data_dir, *PAYMENT_DETAIL_COLUMNS, PROMOTION
    ) as payments:
        tables = output.write_tables(
            {name: partial(rule, payments) for name, (rule, _) in detectors.items()}
        )
    measures = {name: col(measure) for name, (_, measure) in detectors.items()}
    return _control_totals(tables, measures).toDF(
        "rule_name", "row_count", "measure_total"
    )


def ranked_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings of six rules and reports, ranked by severity within each report, most severe first."""
    companies = load_companies(spark, data_dir)
    with staged_payments(
        spark, data_dir, *PAYMENT_DETAIL_COLUMNS, PROMOTION
    ) as payments:
        # Detect buyer and pair hot keys in one pass. Stage the small promotion subset once for both promotion reports.
        key_sets = [(BUYER,), PAIR_KEYS]
        known_hot = dict(zip(key_sets, find_hot_keys(payments, *key_sets), strict=True))
        with staged(
            payments.where(uses_promotion()).select(*PAIR_KEYS, PROMOTION, CREATED_AT)
        ) as promo_payments:
            reports = {
                "pair_relationship_stats": rules.pair_relationship_stats(
                    payments, known_hot=known_hot
                ),
                "short_window_promo_misuse": promotions.short_window_promo_misuse(
                    promo_payments
                ),
                "flagged_connections": rules.flagged_connections(payments, companies),
                "promo_misuse_report": promotions.promo_misuse_report(promo_payments),
                "suspicious_pairs": _find_suspicious_pairs(payments, known_hot),
                "off_hours_profile": rules.off_hours_profile(payments),
            }
            return findings.rank_findings(reports)


def rule_effectiveness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eight rules against known fraud labels: accounts flagged, caught, uniquely caught and missed."""
    companies = load_companies(spark, data_dir)
    detectors = {
        "pair_amount_outliers": rules.pair_amount_outliers,
        "frequent_pairs": audits.frequent_pairs,
        "suspicious_pairs": _find_suspicious_pairs,
        "rapid_repeat_pairs": rules.rapid_repeat_pairs,
        "high_value_off_hours": partial(
            rules.high_value_off_hours, companies=companies
        ),
        "short_window_promo_misuse": promotions.short_window_promo_misuse,
        "promo_misuse_report": promotions.promo_misuse_report,
        "self_transactions_by_buyer": audits.self_transactions_by_buyer,
    }
    with staged_payments(
        spark, data_dir, *PAYMENT_DETAIL_COLUMNS, PROMOTION
    ) as payments:
        findings_by_rule = {name: rule(payments) for name, rule in detectors.items()}
        return checkpoint(findings.rule_effectiveness(findings_by_rule, companies))


def _find_suspicious_pairs(
    payments: DataFrame, known_hot: KnownHotKeys | None = None
) -> DataFrame:
    return rules.suspicious_pairs(
        behaviour.transaction_frequency_metrics(payments, known_hot=known_hot)
    )


def _summary_metrics(payments: DataFrame) -> DataFrame:
    return cross_join_single_rows(
        promotions.promo_share(payments),
        exploration.frequent_pair_self_share(payments),
        exploration.peak_days(payments),
    )


def _control_totals(
    tables: Mapping[str, DataFrame], measures: Mapping[str, Column]
) -> DataFrame:
    """Return each table's name, row count and measure total, for reconciliation between runs."""
    totals = {
        name: df.agg(
            count("*").alias("rows"),
            zeroifnull(F.sum(measures[name])).cast("double").alias("total"),
        )
        for name, df in tables.items()
    }
    return union_with_label(totals, "name")
