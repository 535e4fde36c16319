"""DuckDB SQL equivalents of the queries in ``paysift.queries.fraud``."""

from paysift.queries.campaigns_sql import BUYER_PROMO_USAGE
from paysift.queries.features_sql import TRANSACTION_FREQUENCY_METRICS
from paysift.queries.shared_sql import (
    COMPANY_FLAGS,
    DETAIL_COLUMNS,
    HAS_FLAGGED_PARTY,
    HAS_FRAUD_PARTY,
    IS_OFF_HOURS,
    IS_SUSPICIOUS,
    PAIR_PAYMENTS,
    PAYMENTS,
    SELF_FLAG,
    PARTY_FLAGS,
    P99_AMOUNT,
    whole_days_between,
    with_party_attributes,
)

_PAYMENTS_WITH_IQR_BOUNDS = f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT *, quantile_cont(transaction_amount, 0.25) OVER pair AS q1,
               quantile_cont(transaction_amount, 0.75) OVER pair AS q3
        FROM {PAIR_PAYMENTS} WINDOW pair AS (PARTITION BY buyer_id, seller_id)
    )
)"""

BURST_HOURS = f"""
SELECT date_trunc('hour', transaction_created_datetime) AS hour_start, count(*) AS transaction_frequency,
       sum(transaction_amount) AS total_amount
FROM {PAYMENTS} WHERE {IS_OFF_HOURS} GROUP BY ALL HAVING count(*) >= 12
"""

FLAGGED_COMPANIES = f"""
SELECT * EXCLUDE (kyc_status) FROM {COMPANY_FLAGS} WHERE 1 IN (user_fraud_flag, blacklist_account_flag)
"""

PAIR_AMOUNT_OUTLIERS = f"""
SELECT buyer_id, seller_id, transaction_amount, greatest(round_even(lower_fence, 0), 0) AS lower_bound,
       round_even(upper_fence, 0) AS upper_bound
FROM {_PAYMENTS_WITH_IQR_BOUNDS} WHERE transaction_amount NOT BETWEEN lower_bound AND upper_bound
"""

PAIR_RELATIONSHIP_STATS = f"""
SELECT buyer_id, seller_id, {SELF_FLAG}, count(*) AS transaction_count,
       round_even(max(transaction_amount), 0) AS max_amount, round_even(max(upper_fence), 0) AS upper_bound,
       count(*) FILTER (transaction_amount > upper_fence) AS count_above_upperbound
FROM {_PAYMENTS_WITH_IQR_BOUNDS} GROUP BY buyer_id, seller_id
"""

OFF_HOURS_BURSTS = f"""
SELECT hour_start::DATE AS transaction_date,
       printf('%02d:00 - %02d:00', hour(hour_start), hour(hour_start + INTERVAL 1 HOUR)) AS time_range,
       transaction_frequency
FROM ({BURST_HOURS})
"""

OFF_HOURS_PROFILE = f"""
SELECT time_range, floor(avg(transaction_frequency) + 0.5)::BIGINT AS avg_daily_transaction_frequency
FROM ({OFF_HOURS_BURSTS}) GROUP BY ALL
"""

HIGH_VALUE_OFF_HOURS = f"""
SELECT {DETAIL_COLUMNS}, {SELF_FLAG}, {HAS_FLAGGED_PARTY}::INT AS is_flagged
FROM {with_party_attributes(PAYMENTS)} WHERE {IS_OFF_HOURS} AND transaction_amount > {P99_AMOUNT}
"""

RAPID_REPEAT_PAIRS = f"""
SELECT buyer_id, seller_id, max(size) AS peak_count, first(opened ORDER BY size DESC, opened) AS peak_start,
       count(*) AS transaction_count
FROM (
    SELECT buyer_id, seller_id, transaction_created_datetime AS opened,
           count(*) OVER (PARTITION BY buyer_id, seller_id ORDER BY epoch_us(transaction_created_datetime)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS size
    FROM {PAIR_PAYMENTS}
)
GROUP BY ALL HAVING peak_count >= 12
"""

FLAGGED_CONNECTIONS = f"""
SELECT buyer_id, seller_id, {SELF_FLAG}, count(*) AS total_transactions, sum(transaction_amount) AS total_amount,
       min(transaction_created_datetime) AS first_transaction, max(transaction_created_datetime) AS last_transaction,
       {whole_days_between("first_transaction", "last_transaction")} AS first_to_last_transaction_days, {PARTY_FLAGS}
FROM {with_party_attributes(PAYMENTS)} WHERE {HAS_FLAGGED_PARTY} GROUP BY buyer_id, seller_id, {PARTY_FLAGS}
"""

FLAGGED_USER_TRANSACTIONS = f"""
SELECT * EXCLUDE (transaction_updated_datetime, buyer_kyc_status, seller_kyc_status), {SELF_FLAG}
FROM {with_party_attributes(PAYMENTS)} WHERE {HAS_FLAGGED_PARTY}
"""

SUSPICIOUS_PAIRS = f"""
SELECT buyer_id, seller_id, count(*) AS suspicious_transaction_freq,
       round_even(sum(transaction_amount), 0) AS total_transaction_amount
FROM ({TRANSACTION_FREQUENCY_METRICS}) WHERE {IS_SUSPICIOUS} GROUP BY buyer_id, seller_id
"""

FRAUD_AFTER_DORMANCY = f"""
SELECT {DETAIL_COLUMNS}, time_diff / 86400 AS idle_days, burst_amount, {HAS_FRAUD_PARTY}::INT AS has_fraud_party
FROM {with_party_attributes(f"({TRANSACTION_FREQUENCY_METRICS})")} WHERE idle_days >= 30 AND burst_amount + has_fraud_party > 0
"""

VERIFICATION_REVIEW_QUEUE = f"""
WITH flagged AS (SELECT company_id FROM ({FLAGGED_COMPANIES})), contacts AS (
    SELECT buyer_id AS party, seller_id AS other FROM payment_transactions
    UNION SELECT seller_id, buyer_id FROM payment_transactions
), signals AS (
    SELECT id AS company_id,
           (SELECT coalesce(sum(suspicious_transaction_freq), 0)::BIGINT FROM ({SUSPICIOUS_PAIRS})
            WHERE buyer_id = id) AS suspicious_payments,
           (SELECT count(*) FROM {BUYER_PROMO_USAGE} WHERE buyer_id = id AND uses >= 3) AS misused_promotions,
           (SELECT count(*) FROM contacts WHERE party = id AND other IN (FROM flagged)) AS flagged_counterparties,
           not_validated
    FROM (
        SELECT company_id AS id,
               coalesce(bool_or('BELUM_VALIDASI' IN (company_kyc_status_name, company_kyb_status_name)), false)::INT
                   AS not_validated
        FROM companies WHERE company_id NOT IN (FROM flagged) GROUP BY ALL
    )
)
SELECT * EXCLUDE (not_validated),
       (sign(suspicious_payments) + sign(misused_promotions) + sign(flagged_counterparties))::INT AS signal_count,
       not_validated
FROM signals WHERE signal_count > 0
"""

FRAUD_FEE_IMPACT = f"""
SELECT document_type,
       CASE WHEN dpt_id IN (SELECT dpt_id FROM {with_party_attributes("payment_transactions")} WHERE {HAS_FRAUD_PARTY})
            THEN 'fraud'
            WHEN dpt_id IN (SELECT dpt_id FROM payment_transactions) THEN 'other'
            ELSE 'unmatched' END AS payment_class,
       count(*) AS request_count, sum(total_fee_amount) AS total_fee
FROM (SELECT DISTINCT * FROM payment_requests) GROUP BY 1, 2
"""
