-- Pairs with payments that are unusual in both amount and timing.
CREATE OR REPLACE TEMPORARY VIEW suspicious_buyer_seller_pairs AS
SELECT buyer_id, seller_id, count(*) AS suspicious_transaction_freq,
       rint(sum(transaction_amount)) AS total_transaction_amount
FROM transaction_frequency_metrics
WHERE burst_amount = 1 AND (burst_activity = 1 OR unusual_gap = 1)
GROUP BY buyer_id, seller_id;

-- The fraud report of every month with payments. A filter on the month opens only that month's files.
CREATE OR REPLACE TEMPORARY VIEW monthly_fraud_reports AS
WITH pairs AS (
    SELECT created_month, buyer_id, seller_id, sum(transaction_amount) AS amount,
           bool_or(burst_amount = 1 AND (burst_activity = 1 OR unusual_gap = 1)) AS is_suspicious
    FROM stored_transaction_frequency_metrics
    GROUP BY created_month, buyer_id, seller_id
),
sided AS (
    SELECT pairs.*, buyer_id IS NOT NULL AND seller_id IS NOT NULL AS is_pair,
           buyer.user_fraud_flag <=> 1 AS buyer_is_fraud, seller.user_fraud_flag <=> 1 AS seller_is_fraud
    FROM pairs
    LEFT JOIN company_flags buyer ON buyer.company_id = buyer_id AND buyer.user_fraud_flag = 1
    LEFT JOIN company_flags seller ON seller.company_id = seller_id AND seller.user_fraud_flag = 1
)
SELECT created_month AS report_month,
       bigint(rint(sum(if(buyer_is_fraud OR seller_is_fraud, amount, NULL)))) AS fraud_transaction_amounts,
       count(DISTINCT if(buyer_is_fraud, buyer_id, NULL)) + count(DISTINCT if(seller_is_fraud, seller_id, NULL))
           AS fraud_users,
       count_if(is_pair AND (buyer_is_fraud OR seller_is_fraud)) AS fraud_transactions,
       count_if(is_pair AND is_suspicious AND NOT (buyer_is_fraud OR seller_is_fraud)) AS suspicious_buyer_seller_pairs
FROM sided
GROUP BY created_month;

-- SELECT * FROM monthly_fraud_report('2023-03')
CREATE OR REPLACE TEMPORARY FUNCTION monthly_fraud_report(month STRING COMMENT 'as YYYY-MM')
RETURNS TABLE
COMMENT 'The fraud report of one month. One without payments has a row too.'
RETURN
SELECT if(month RLIKE r'\A[0-9]{4}-(0[1-9]|1[0-2])\z', month, raise_error('Expected a month as YYYY-MM.'))
           AS report_month, *
FROM (
    SELECT max(fraud_transaction_amounts) AS fraud_transaction_amounts,
           coalesce(max(fraud_users), 0) AS fraud_users,
           coalesce(max(fraud_transactions), 0) AS fraud_transactions,
           coalesce(max(suspicious_buyer_seller_pairs), 0) AS suspicious_buyer_seller_pairs
    FROM monthly_fraud_reports
    WHERE report_month = month
);

-- SELECT * FROM promo_misuse_report()
CREATE OR REPLACE TEMPORARY FUNCTION promo_misuse_report(min_uses INT DEFAULT 3)
RETURNS TABLE
COMMENT 'The buyers who used one promotion at least that often.'
RETURN
SELECT * FROM (
    SELECT buyer_id, dpt_promotion_id, count(*) AS consecutive_count,
           datediff(max(transaction_created_datetime), min(transaction_created_datetime)) AS transaction_duration_days,
           '${misuse_reason}' AS misuse_reason
    FROM cleaned_transactions
    WHERE buyer_id IS NOT NULL AND dpt_promotion_id <> '${no_promotion}'
    GROUP BY buyer_id, dpt_promotion_id
)
WHERE consecutive_count >= min_uses;
