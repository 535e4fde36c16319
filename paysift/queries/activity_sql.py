"""DuckDB SQL equivalents of the queries in ``paysift.queries.activity``."""

from paysift.queries.shared_sql import (
    DETAIL_COLUMNS,
    PAIRS,
    PAYMENTS,
    SELF_FLAG,
    P99_AMOUNT,
    union_all,
)

_SPIKE_DAYS = (
    "(SELECT unnest([DATE '2023-04-14', DATE '2023-06-18']) AS transaction_date)"
)

_AMOUNT_AGGREGATES = """
    count(transaction_amount) AS amount_count, avg(transaction_amount) AS mean_amount,
    stddev_samp(transaction_amount) AS stddev_amount, min(transaction_amount) AS min_amount,
    quantile_cont(transaction_amount, 0.25) AS q1_amount, quantile_cont(transaction_amount, 0.5) AS median_amount,
    quantile_cont(transaction_amount, 0.75) AS q3_amount, max(transaction_amount) AS max_amount
"""

AMOUNT_SUMMARY = f"""
WITH p AS {PAYMENTS}
SELECT *, (SELECT count(*) FROM p WHERE transaction_amount = min_amount) AS min_count,
       (SELECT count(*) FROM p WHERE transaction_amount = max_amount) AS max_count
FROM (SELECT {_AMOUNT_AGGREGATES} FROM p)
"""

AMOUNT_BOX_STATS = f"""
WITH p AS {PAYMENTS}, box AS (SELECT {_AMOUNT_AGGREGATES} FROM p), placed AS (
    SELECT transaction_amount AS amount,
           amount BETWEEN (SELECT q1_amount - 1.5 * (q3_amount - q1_amount) FROM box)
                      AND (SELECT q3_amount + 1.5 * (q3_amount - q1_amount) FROM box) AS inside
    FROM p
)
SELECT q1_amount, median_amount, q3_amount, (SELECT min(amount) FROM placed WHERE inside) AS lower_whisker,
       (SELECT max(amount) FROM placed WHERE inside) AS upper_whisker,
       (SELECT count(*) FROM placed WHERE NOT inside) AS outlier_count
FROM box
"""

AMOUNT_HISTOGRAM = f"""
WITH p AS {PAYMENTS}, bins AS (
    SELECT i::INT AS bin_index, edges[i + 1] AS lower_edge, edges[i + 2] AS upper_edge
    FROM (SELECT unnest(range(10)) AS i, [0, 0, 1e3, 1e4, 1e5, 1e6, 1e7, 1e8, 1e9, 1e10, 3e10] AS edges)
)
SELECT bins.*, count(dpt_id) AS transaction_count,
       coalesce(100 * count(dpt_id) / (SELECT nullif(count(*), 0) FROM p), 0) AS percent_of_all,
       count(*) FILTER (buyer_id = seller_id) AS self_count,
       coalesce(100 * self_count / nullif(transaction_count, 0), 0) AS self_percent
FROM bins LEFT JOIN p ON transaction_amount <= upper_edge
     AND (transaction_amount > lower_edge OR (bin_index = 0 AND transaction_amount = 0))
GROUP BY bin_index, lower_edge, upper_edge
"""

LARGEST_TRANSACTIONS = f"""
SELECT {DETAIL_COLUMNS}, {P99_AMOUNT} AS threshold_amount, rank() OVER (ORDER BY transaction_amount DESC) AS amount_rank
FROM {PAYMENTS} WHERE transaction_amount > {P99_AMOUNT}
"""

DISTRIBUTION_SHAPE = union_all(
    f"""WITH v AS (SELECT x::DOUBLE AS x FROM ({query}) t(x) WHERE x IS NOT NULL), moments AS (
            SELECT count(*) AS n, min(d) = max(d) AS flat, avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4
            FROM (SELECT x - avg(x) OVER () AS d FROM v)
        )
        SELECT '{name}' AS measure_name, n AS value_count,
               CASE WHEN n < 3 THEN NULL WHEN flat THEN 0
                    ELSE m3 / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS sample_skewness,
               CASE WHEN n < 4 THEN NULL WHEN flat THEN 0
                    ELSE ((n + 1) * (m4 / m2 ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS excess_kurtosis
        FROM moments"""
    for name, query in {
        "pair_count": f"SELECT frequency FROM {PAIRS}",
        "amount": f"SELECT transaction_amount FROM {PAYMENTS}",
        "epoch_seconds": f"SELECT floor(epoch(transaction_created_datetime)) FROM {PAYMENTS}",
    }.items()
)

FREQUENT_BUYERS = f"""
SELECT buyer_id, count(*) AS transaction_count FROM {PAYMENTS}
WHERE buyer_id IS NOT NULL GROUP BY ALL HAVING count(*) > 100
"""

FREQUENT_PAIRS = f"SELECT buyer_id, seller_id, frequency AS transaction_count FROM {PAIRS} WHERE frequency > 100"

FREQUENT_PAIR_SELF_SHARE = f"""
SELECT count(*) AS pair_count, count(*) FILTER (frequency > 100) AS frequent_pairs,
       count(*) FILTER (frequency > 100 AND buyer_id = seller_id) AS frequent_self_pairs,
       100 * frequent_self_pairs / nullif(frequent_pairs, 0) AS frequent_self_percent
FROM {PAIRS}
"""

PAIR_FREQUENCY = f"SELECT * FROM {PAIRS}"

PAIR_FREQUENCY_HISTOGRAM = f"""
WITH pairs AS {PAIRS}, bins AS (
    SELECT i::INT AS bin_index, edges[i] AS lower_edge, edges[i + 1] AS upper_edge
    FROM (SELECT unnest(range(1, 15)) AS i,
                 [0, 5, 10, 20, 30, 40, 50, 100, 150, 200, 250, 300, 350, 1250, 1300] AS edges)
)
SELECT bins.*, count(frequency) AS pair_count,
       coalesce(100 * count(frequency) / (SELECT nullif(count(*), 0) FROM pairs), 0) AS percent_of_pairs
FROM bins LEFT JOIN pairs ON frequency > lower_edge AND frequency <= upper_edge
GROUP BY bin_index, lower_edge, upper_edge
"""

TOP_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY frequency DESC, buyer_id, seller_id))::INT AS top_rank, *, {SELF_FLAG}
FROM {PAIRS} QUALIFY top_rank <= 10
"""

SELF_TRANSACTIONS_BY_BUYER = f"""
SELECT buyer_id, self_count, CASE WHEN place <= 25 THEN place::INT END AS top_rank
FROM (
    SELECT buyer_id, count(*) AS self_count, row_number() OVER (ORDER BY count(*) DESC, buyer_id) AS place
    FROM {PAYMENTS} WHERE buyer_id = seller_id GROUP BY buyer_id
)
"""

SELF_TRANSACTION_SUMMARY = f"""
SELECT count(*) AS transaction_count,
       count(*) FILTER (is_self) AS self_count, self_count / nullif(count(*), 0) AS self_share,
       count(*) FILTER (is_self AND is_promo) AS self_promo_count,
       self_promo_count / nullif(count(*), 0) AS self_promo_share,
       count(*) FILTER (is_self AND NOT is_promo) AS self_no_promo_count,
       self_no_promo_count / nullif(count(*), 0) AS self_no_promo_share,
       count(DISTINCT buyer_id) FILTER (is_self AND is_promo) AS self_promo_buyers
FROM (SELECT *, buyer_id = seller_id AS is_self, dpt_promotion_id <> 'no promotion' AS is_promo FROM {PAYMENTS})
"""

DAILY_VOLUME = f"""
SELECT transaction_created_datetime::DATE AS transaction_date,
       coalesce(sum(transaction_amount), 0) AS total_transaction_amount, count(*) AS transaction_count
FROM {PAYMENTS} GROUP BY ALL
"""

SPIKE_DAY_TRANSACTIONS = f"""
SELECT *, CASE WHEN transaction_amount IS NOT NULL THEN
          rank() OVER (PARTITION BY transaction_date ORDER BY transaction_amount DESC NULLS LAST) END AS amount_rank
FROM {_SPIKE_DAYS} JOIN {PAYMENTS} ON transaction_created_datetime::DATE = transaction_date
"""

SPIKE_DAY_SUMMARY = f"""
SELECT transaction_date, {_AMOUNT_AGGREGATES},
       min(transaction_created_datetime) AS first_created, max(transaction_created_datetime) AS last_created,
       min(transaction_updated_datetime) AS first_updated, max(transaction_updated_datetime) AS last_updated
FROM {_SPIKE_DAYS} LEFT JOIN {PAYMENTS} ON transaction_created_datetime::DATE = transaction_date
GROUP BY transaction_date
"""

COHORT_ACTIVITY = f"""
WITH dated AS (
    SELECT buyer_id, transaction_created_datetime::DATE AS paid,
           date_trunc('month', min(transaction_created_datetime) OVER (PARTITION BY buyer_id)) AS cohort
    FROM {PAYMENTS} WHERE buyer_id IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT buyer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, paid)::INT AS month_offset,
       count(DISTINCT buyer_id) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort) GROUP BY cohort_month, month_offset, cohort_size
"""
