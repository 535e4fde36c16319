"""DuckDB SQL equivalents of the queries in ``paysift.queries.features``."""

from paysift.queries.shared_sql import (
    DETAIL_COLUMNS,
    PAIRS,
    PAYMENTS,
    with_party_attributes,
)


def _min_max_scale(value: str) -> str:
    low = f"min({value}) OVER ()"
    high = f"max({value}) OVER ()"
    return f"CASE WHEN {high} = {low} THEN {value} - {low} ELSE ({value} - {low}) / ({high} - {low}) END"


RELATIONSHIP_SCORE = f"""
SELECT buyer_id, seller_id, round_even(1 + 4 * strength, 0)::INT AS relationship_score
FROM (SELECT *, {_min_max_scale("ln(1 + frequency)")} AS strength FROM {PAIRS})
"""

INTER_ARRIVAL_TIMES = f"""
SELECT {DETAIL_COLUMNS}, if(buyer_id IS NULL, 0, coalesce((instant - lag(instant) OVER history) / 1e6, 0)) AS time_diff
FROM (SELECT *, epoch_us(transaction_created_datetime) AS instant FROM {PAYMENTS})
WINDOW history AS (
    PARTITION BY buyer_id ORDER BY instant, dpt_id, seller_id NULLS LAST, transaction_amount NULLS LAST
)
"""


def baselines_where(condition: str) -> str:
    """Build a query for per-buyer baselines over the payments matching ``condition``."""
    return f"""
    SELECT buyer_id, count(*) AS transaction_count,
           if(count(*) < 5, 0, quantile_cont(time_diff, 0.5)) AS median_time_diff,
           if(count(*) < 5, 0, quantile_cont(time_diff, 0.75) - quantile_cont(time_diff, 0.25)) AS iqr_time_diff,
           quantile_cont(transaction_amount, 0.5) AS median_amount,
           quantile_cont(transaction_amount, 0.75) - quantile_cont(transaction_amount, 0.25) AS iqr_amount
    FROM ({INTER_ARRIVAL_TIMES}) WHERE buyer_id IS NOT NULL AND {condition} GROUP BY buyer_id
    """


BUYER_BASELINES = baselines_where("true")

BURST_FLAGS = """
    coalesce(transaction_count >= 5 AND time_diff > 0 AND time_diff < 0.1 * median_time_diff, false)::INT
        AS burst_activity,
    coalesce(transaction_count >= 5 AND time_diff > median_time_diff + 1.5 * iqr_time_diff, false)::INT
        AS unusual_gap,
    coalesce(transaction_count >= 5 AND (transaction_amount > median_amount + 1.5 * iqr_amount
                                      OR transaction_amount < median_amount - 1.5 * iqr_amount), false)::INT
        AS burst_amount
"""

TRANSACTION_FREQUENCY_METRICS = f"""
SELECT {DETAIL_COLUMNS}, time_diff, {BURST_FLAGS}
FROM ({INTER_ARRIVAL_TIMES}) LEFT JOIN ({BUYER_BASELINES}) USING (buyer_id)
"""

TRANSACTION_SCALED = f"""
SELECT * EXCLUDE (log_amount, whole_second), {_min_max_scale("log_amount")} AS normalized_transaction_amount,
       {_min_max_scale("whole_second")} AS normalized_transaction_time
FROM (
    SELECT *, CASE WHEN transaction_amount > -1 THEN ln(1 + transaction_amount) END AS log_amount,
           floor(epoch(transaction_created_datetime)) AS whole_second
    FROM {PAYMENTS}
)
"""

ENRICHED_TRANSACTIONS = f"SELECT * FROM {with_party_attributes(PAYMENTS)}"
