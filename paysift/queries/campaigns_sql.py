"""DuckDB SQL equivalents of the queries in ``paysift.queries.campaigns``."""

from paysift.queries.shared_sql import (
    MICROSECONDS_PER_DAY,
    PAYMENTS,
    PROMO_PAYMENTS,
    whole_days_between,
)

BUYER_PROMO_USAGE = f"""(
    SELECT buyer_id, dpt_promotion_id, count(*) AS uses, min(transaction_created_datetime) AS first_usage,
           max(transaction_created_datetime) AS last_usage
    FROM {PROMO_PAYMENTS} WHERE buyer_id IS NOT NULL GROUP BY ALL
)"""

SHORT_WINDOW_CASES = f"""
SELECT buyer_id, seller_id, dpt_promotion_id, count(*) AS count_promotion_usage,
       min(transaction_created_datetime) AS first_usage, max(transaction_created_datetime) AS last_usage,
       {whole_days_between("first_usage", "last_usage")} AS duration
FROM {PROMO_PAYMENTS} GROUP BY buyer_id, seller_id, dpt_promotion_id HAVING count(*) >= 3 AND duration <= 30
"""

PROMO_SHARE = f"""
SELECT count(*) AS transaction_count, count(*) FILTER (dpt_promotion_id <> 'no promotion') AS promo_count,
       100 * promo_count / nullif(count(*), 0) AS promo_percent,
       count(DISTINCT buyer_id) FILTER (dpt_promotion_id <> 'no promotion') AS promo_buyers
FROM {PAYMENTS}
"""

TOP_PROMOTIONS = f"""
SELECT (row_number() OVER (ORDER BY usage_count DESC, dpt_promotion_id))::INT AS top_rank, *
FROM (SELECT dpt_promotion_id, count(*) AS usage_count FROM {PROMO_PAYMENTS} GROUP BY ALL) QUALIFY top_rank <= 5
"""

DAILY_PROMO_ACTIVITY = f"""
SELECT transaction_created_datetime::DATE AS transaction_date, count(*) AS promo_count
FROM {PROMO_PAYMENTS} GROUP BY ALL
"""

PROMO_USAGE = f"""
SELECT buyer_id AS company_id, dpt_promotion_id,
       if(dpt_promotion_id = 'no promotion', 0, count(*)) AS promo_usage_count
FROM {PAYMENTS} WHERE buyer_id IS NOT NULL GROUP BY buyer_id, dpt_promotion_id
"""

PROMOTION_EXPLOITATION = f"""
SELECT DISTINCT buyer_id AS company_id,
       (buyer_id IN (SELECT buyer_id FROM {BUYER_PROMO_USAGE} WHERE uses > 3))::INT AS is_promotion_exploitation
FROM payment_transactions WHERE buyer_id IS NOT NULL
"""

BUYERS_BY_PROMO_USAGE = f"""
SELECT promo_usage, count(*) AS buyer_count, 100 * count(*) / sum(count(*)) OVER () AS percent_of_buyers
FROM (SELECT sum(uses)::BIGINT AS promo_usage FROM {BUYER_PROMO_USAGE} GROUP BY buyer_id) GROUP BY promo_usage
"""

SAME_PROMO_USAGE_DISTRIBUTION = f"""
SELECT uses AS promo_transaction_count, count(*) AS pair_count,
       100 * count(*) / sum(count(*)) OVER () AS percent_of_pairs
FROM {BUYER_PROMO_USAGE} GROUP BY uses
"""

REPEATED_PROMO_TRANSACTIONS = f"""
SELECT buyer_id, dpt_promotion_id,
       row_number() OVER (PARTITION BY buyer_id, dpt_promotion_id ORDER BY transaction_created_datetime, dpt_id)
           AS consecutive_promo_count,
       dpt_id, transaction_created_datetime, uses AS max_consecutive_count,
       {whole_days_between("first_usage", "last_usage")} AS transaction_duration_days
FROM {PAYMENTS} JOIN {BUYER_PROMO_USAGE} USING (buyer_id, dpt_promotion_id) WHERE uses >= 3
"""

REPEATED_PROMO_SPANS = f"""
WITH spans AS (
    SELECT *, unnest(range(1, uses + 1)) AS ordinal, epoch_us(last_usage) - epoch_us(first_usage) AS span
    FROM {BUYER_PROMO_USAGE} WHERE uses >= 3
), labelled AS (
    SELECT *, printf('%s (Period: %.1f days)', buyer_id,
                     round_even(10 * span / {MICROSECONDS_PER_DAY}, 0) / 10) AS legend_label
    FROM spans
)
SELECT buyer_id, dpt_promotion_id, ordinal AS consecutive_promo_count, first_usage AS first_transaction_time,
       last_usage AS last_transaction_time, span / {MICROSECONDS_PER_DAY} AS time_diff_days, legend_label,
       count(*) OVER (PARTITION BY legend_label, ordinal) AS label_count
FROM labelled
"""

SHORT_WINDOW_PROMO_MISUSE = (
    f"SELECT * EXCLUDE (first_usage, last_usage) FROM ({SHORT_WINDOW_CASES})"
)

PROMO_CASHBACK_EXPOSURE = f"""
WITH runs AS {BUYER_PROMO_USAGE}, counted AS (
    SELECT id AS dpt_promotion_id, usage_count,
           (SELECT count(*) FROM runs r WHERE r.dpt_promotion_id = id) AS buyer_count,
           (SELECT count(*) FROM runs r WHERE r.dpt_promotion_id = id AND uses >= 3) AS misuse_buyers,
           (SELECT coalesce(sum(uses), 0)::BIGINT FROM runs r WHERE r.dpt_promotion_id = id AND uses >= 3)
               AS misuse_count,
           (SELECT max(transaction_promo_cashback_amount) FROM promotions p WHERE p.dpt_promotion_id = id)
               AS cashback_per_use
    FROM (SELECT dpt_promotion_id AS id, count(*) AS usage_count FROM {PROMO_PAYMENTS} GROUP BY ALL)
)
SELECT *, cashback_per_use * usage_count AS total_cashback, cashback_per_use * misuse_count AS misuse_cashback
FROM counted
"""
