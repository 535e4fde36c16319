"""DuckDB SQL equivalents of the jobs in ``paysift.plans.reporting``."""

from paysift.operators.promotions import MISUSE_REASON
from paysift.queries.campaigns_sql import BUYER_PROMO_USAGE
from paysift.queries.features_sql import TRANSACTION_FREQUENCY_METRICS
from paysift.queries.fraud_sql import FLAGGED_USER_TRANSACTIONS, SUSPICIOUS_PAIRS
from paysift.queries.shared_sql import (
    COMPANIES,
    HAS_FRAUD_PARTY,
    IS_SUSPICIOUS,
    PAYMENTS,
    union_all,
    with_party_attributes,
)

PUBLISH_FRAUD_VIEWS = union_all(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "cleaned_transactions": PAYMENTS,
        "cleaned_companies": COMPANIES,
        "transaction_frequency_metrics": TRANSACTION_FREQUENCY_METRICS,
        "suspicious_buyer_seller_pairs": SUSPICIOUS_PAIRS,
        "flagged_users_transactions": FLAGGED_USER_TRANSACTIONS,
    }.items()
)

_CLASSIFIED_PAYMENTS = f"""(
    SELECT *, strftime(transaction_created_datetime, '%Y-%m') AS paid_in, {HAS_FRAUD_PARTY} AS is_fraud,
           CASE WHEN buyer_id IS NOT NULL AND seller_id IS NOT NULL THEN [buyer_id, seller_id] END AS pair
    FROM {with_party_attributes(f"({TRANSACTION_FREQUENCY_METRICS})")}
)"""

_MONTHLY_AGGREGATES = f"""
    round_even(sum(transaction_amount) FILTER (is_fraud), 0)::BIGINT AS fraud_transaction_amounts,
    count(DISTINCT buyer_id) FILTER (buyer_fraud_flag = 1) + count(DISTINCT seller_id) FILTER (seller_fraud_flag = 1)
        AS fraud_users,
    count(DISTINCT pair) FILTER (is_fraud) AS fraud_transactions,
    count(DISTINCT pair) FILTER ({IS_SUSPICIOUS} AND NOT is_fraud) AS suspicious_buyer_seller_pairs
"""

MONTHLY_FRAUD_REPORT = f"""
SELECT '2023-03' AS report_month, {_MONTHLY_AGGREGATES} FROM {_CLASSIFIED_PAYMENTS} WHERE paid_in = '2023-03'
"""

MONTHLY_FRAUD_REPORT_BACKFILL = f"""
SELECT paid_in AS report_month, {_MONTHLY_AGGREGATES} FROM {_CLASSIFIED_PAYMENTS} GROUP BY paid_in
"""

PROMO_MISUSE_REPORT = f"""
SELECT buyer_id, dpt_promotion_id, uses AS consecutive_count,
       (last_usage::DATE - first_usage::DATE)::INT AS transaction_duration_days, '{MISUSE_REASON}' AS misuse_reason
FROM {BUYER_PROMO_USAGE} WHERE uses >= 3
"""

FRAUD_TREND_CUBE = f"""
SELECT grouping(transaction_date, payment_method_name, is_fraud)::INT AS subtotal_level,
       transaction_date, payment_method_name, is_fraud, count(*) AS transaction_count,
       sum(transaction_amount) AS total_amount, count(*) FILTER (dpt_promotion_id <> 'no promotion') AS promo_count
FROM (
    SELECT *, transaction_created_datetime::DATE AS transaction_date, {HAS_FRAUD_PARTY}::INT AS is_fraud
    FROM {with_party_attributes(PAYMENTS)}
)
GROUP BY CUBE (transaction_date, payment_method_name, is_fraud) HAVING count(*) > 0
"""

REFRESH_STORED_FEATURES = f"""
WITH earlier AS (
    WITH payment_transactions AS (FROM main.payment_transactions WHERE transaction_created_datetime < '2023-12-01')
    FROM ({SUSPICIOUS_PAIRS})
), both_states AS (
    SELECT *, false AS is_after FROM earlier UNION ALL SELECT *, true FROM ({SUSPICIOUS_PAIRS})
)
SELECT buyer_id, seller_id,
       coalesce(max(suspicious_transaction_freq) FILTER (NOT is_after), 0) AS freq_before,
       coalesce(max(suspicious_transaction_freq) FILTER (is_after), 0) AS freq_after,
       max(total_transaction_amount) FILTER (NOT is_after) AS amount_before,
       max(total_transaction_amount) FILTER (is_after) AS amount_after,
       CASE WHEN bool_and(is_after) THEN 'new' WHEN bool_or(is_after) THEN 'kept' ELSE 'withdrawn' END AS change_kind
FROM both_states GROUP BY buyer_id, seller_id
"""

PUBLISH_DASHBOARD_TABLES = f"""
WITH paid AS (
    SELECT *, {HAS_FRAUD_PARTY}::INT AS is_fraud, CASE WHEN buyer_id <> seller_id THEN [buyer_id, seller_id] END AS pair,
           consecutive_count IS NOT NULL AS is_misuse
    FROM {with_party_attributes(PAYMENTS)} LEFT JOIN ({PROMO_MISUSE_REPORT}) USING (buyer_id, dpt_promotion_id)
)
SELECT period_kind, date_trunc(period_kind, transaction_created_datetime)::DATE AS period_start, payment_method_name,
       is_fraud, count(*) AS transaction_count, sum(transaction_amount) AS total_amount,
       count(DISTINCT pair) AS network_pairs, len(list_distinct(flatten(list(pair)))) AS network_accounts,
       count(*) FILTER (is_misuse) AS misuse_payments, count(DISTINCT buyer_id) FILTER (is_misuse) AS misuse_buyers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM paid) GROUP BY ALL
"""
