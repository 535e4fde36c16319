"""DuckDB SQL equivalents of the ``paysift.plans.analysis`` results."""

from paysift.plans.reporting_sql import PROMO_MISUSE_REPORT
from paysift.queries import (
    activity_sql,
    campaigns_sql,
    features_sql,
    fraud_sql,
    quality_sql,
)
from paysift.queries.shared_sql import PAYMENTS, union_all

INTEGRITY_AUDIT_REPORT = union_all(
    f"SELECT '{name}' AS check_name, coalesce({count_expr}, 0)::BIGINT AS finding_count FROM ({query})"
    for name, count_expr, query in [
        ("amounts_above_p99", "count(*)", activity_sql.LARGEST_TRANSACTIONS),
        ("frequent_buyers", "count(*)", activity_sql.FREQUENT_BUYERS),
        ("frequent_pairs", "count(*)", activity_sql.FREQUENT_PAIRS),
        (
            "unregistered_buyers",
            "count_if(party_role = 'buyer')",
            quality_sql.UNREGISTERED_PARTIES,
        ),
        (
            "unregistered_sellers",
            "count_if(party_role = 'seller')",
            quality_sql.UNREGISTERED_PARTIES,
        ),
        (
            "fraud_not_blacklisted",
            "sum(not_blacklisted)",
            quality_sql.FRAUD_FLAG_INCONSISTENCIES,
        ),
        ("fraud_not_frozen", "sum(not_frozen)", quality_sql.FRAUD_FLAG_INCONSISTENCIES),
        ("unverified_companies", "count(*)", quality_sql.UNVERIFIED_COMPANIES),
        (
            "unverified_buyer_payments",
            "sum(buyer_transactions)",
            quality_sql.UNVERIFIED_COMPANY_EXPOSURE,
        ),
        (
            "unverified_seller_payments",
            "sum(seller_transactions)",
            quality_sql.UNVERIFIED_COMPANY_EXPOSURE,
        ),
        ("self_payments", "sum(self_count)", activity_sql.SELF_TRANSACTION_SUMMARY),
    ]
)

BUILD_FEATURE_TABLES = union_all(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, coalesce(sum({feature}), 0)::DOUBLE AS feature_total
        FROM ({query})"""
    for name, feature, query in [
        ("relationship_score", "relationship_score", features_sql.RELATIONSHIP_SCORE),
        (
            "transaction_frequency_metrics",
            "burst_activity + unusual_gap + burst_amount",
            features_sql.TRANSACTION_FREQUENCY_METRICS,
        ),
        (
            "promotion_exploitation",
            "is_promotion_exploitation",
            campaigns_sql.PROMOTION_EXPLOITATION,
        ),
        (
            "transaction_scaled",
            "normalized_transaction_amount",
            features_sql.TRANSACTION_SCALED,
        ),
    ]
)

EXPLORATION_REPORT = f"""
WITH daily AS (
    SELECT transaction_created_datetime::DATE AS paid, count(*) AS payments, sum(transaction_amount) AS total
    FROM {PAYMENTS} GROUP BY ALL
)
SELECT *, (SELECT first(paid ORDER BY payments DESC, paid) FROM daily) AS peak_count_date,
       (SELECT first(paid ORDER BY total DESC, paid) FROM daily WHERE total IS NOT NULL) AS peak_amount_date
FROM ({campaigns_sql.PROMO_SHARE}) POSITIONAL JOIN ({activity_sql.FREQUENT_PAIR_SELF_SHARE})
"""

RUN_DETECTION_RULES = union_all(
    f"""SELECT '{name}' AS rule_name, count(*) AS row_count, coalesce(sum({measure}), 0)::DOUBLE AS measure_total
        FROM ({query})"""
    for name, measure, query in [
        ("pair_amount_outliers", "transaction_amount", fraud_sql.PAIR_AMOUNT_OUTLIERS),
        (
            "pair_relationship_stats",
            "count_above_upperbound",
            fraud_sql.PAIR_RELATIONSHIP_STATS,
        ),
        (
            "short_window_promo_misuse",
            "count_promotion_usage",
            campaigns_sql.SHORT_WINDOW_PROMO_MISUSE,
        ),
        (
            "off_hours_profile",
            "avg_daily_transaction_frequency",
            fraud_sql.OFF_HOURS_PROFILE,
        ),
        ("flagged_connections", "total_transactions", fraud_sql.FLAGGED_CONNECTIONS),
    ]
)

_FINDINGS = " UNION ALL BY NAME ".join(
    f"(SELECT '{name}' AS report_name, *, {first_measure}::BIGINT AS first_measure, {second_measure}::DOUBLE AS second_measure"
    f" FROM ({query}))"
    for name, query, first_measure, second_measure in [
        (
            "pair_relationship_stats",
            fraud_sql.PAIR_RELATIONSHIP_STATS,
            "transaction_count",
            "max_amount",
        ),
        (
            "short_window_promo_misuse",
            campaigns_sql.SHORT_WINDOW_PROMO_MISUSE,
            "count_promotion_usage",
            "duration",
        ),
        (
            "flagged_connections",
            fraud_sql.FLAGGED_CONNECTIONS,
            "total_transactions",
            "total_amount",
        ),
        (
            "promo_misuse_report",
            PROMO_MISUSE_REPORT,
            "consecutive_count",
            "transaction_duration_days",
        ),
        (
            "suspicious_pairs",
            fraud_sql.SUSPICIOUS_PAIRS,
            "suspicious_transaction_freq",
            "NULL",
        ),
        (
            "off_hours_profile",
            fraud_sql.OFF_HOURS_PROFILE,
            "avg_daily_transaction_frequency",
            "NULL",
        ),
    ]
)

RANKED_FINDINGS = f"""
SELECT report_name, buyer_id, seller_id, dpt_promotion_id, time_range, first_measure, second_measure,
       rank() OVER (
           PARTITION BY report_name
           ORDER BY first_measure DESC NULLS FIRST,
                    coalesce(second_measure, 'inf'::DOUBLE) * if(report_name = 'promo_misuse_report', 1, -1)
       ) AS severity_rank
FROM ({_FINDINGS})
"""

_TESTED_RULES = {
    "pair_amount_outliers": fraud_sql.PAIR_AMOUNT_OUTLIERS,
    "frequent_pairs": activity_sql.FREQUENT_PAIRS,
    "suspicious_pairs": fraud_sql.SUSPICIOUS_PAIRS,
    "rapid_repeat_pairs": fraud_sql.RAPID_REPEAT_PAIRS,
    "high_value_off_hours": fraud_sql.HIGH_VALUE_OFF_HOURS,
    "short_window_promo_misuse": campaigns_sql.SHORT_WINDOW_PROMO_MISUSE,
    "promo_misuse_report": PROMO_MISUSE_REPORT,
    "self_transactions_by_buyer": activity_sql.SELF_TRANSACTIONS_BY_BUYER,
}

_BUYERS_FLAGGED_BY_RULE = union_all(
    f"SELECT DISTINCT '{name}' AS rule, buyer_id FROM ({query})"
    for name, query in _TESTED_RULES.items()
)

RULE_EFFECTIVENESS_REPORT = f"""
WITH known AS (
    SELECT max(user_fraud_flag) = 1 AS is_fraud, list_distinct(list(rule)) AS rules
    FROM companies LEFT JOIN ({_BUYERS_FLAGGED_BY_RULE}) ON buyer_id = company_id
    GROUP BY company_id HAVING max(user_fraud_flag) IN (0, 1)
), judged AS (
    SELECT *, if(rule_name = 'any_rule', len(rules) > 0, list_contains(rules, rule_name)) AS is_marked
    FROM (SELECT unnest({[*_TESTED_RULES, "any_rule"]}) AS rule_name) LEFT JOIN known ON true
)
SELECT rule_name, count(*) FILTER (is_marked) AS marked_companies,
       count(*) FILTER (is_marked AND is_fraud) AS caught_fraud,
       count(*) FILTER (is_fraud AND NOT is_marked) AS missed_fraud,
       if(rule_name = 'any_rule', NULL, count(*) FILTER (is_fraud AND rules = [rule_name])) AS caught_alone,
       caught_fraud / nullif(marked_companies, 0) AS rule_precision,
       caught_fraud / nullif(caught_fraud + missed_fraud, 0) AS rule_recall,
       rule_precision / nullif(avg(is_fraud::INT), 0) AS lift
FROM judged GROUP BY rule_name
"""
