"""DuckDB SQL equivalents of the final results of the jobs in ``paysift.plans.monitoring``."""

from paysift.queries.campaigns_sql import SHORT_WINDOW_CASES
from paysift.queries.features_sql import (
    BURST_FLAGS,
    INTER_ARRIVAL_TIMES,
    baselines_where,
)
from paysift.queries.fraud_sql import BURST_HOURS
from paysift.queries.shared_sql import DETAIL_COLUMNS, PAYMENTS, with_party_attributes

STREAM_CLEAN_TRANSACTIONS = f"SELECT * FROM {PAYMENTS}"

STREAM_FLAGGED_ALERTS = f"""
SELECT {DETAIL_COLUMNS}, CASE WHEN buyer AND seller THEN 'both' WHEN buyer THEN 'buyer' ELSE 'seller' END AS flagged_side
FROM (
    SELECT *, 1 IN (buyer_fraud_flag, buyer_blacklist_flag) AS buyer,
           1 IN (seller_fraud_flag, seller_blacklist_flag) AS seller
    FROM {with_party_attributes(PAYMENTS)}
)
WHERE buyer OR seller
"""

STREAM_OFF_HOURS_BURSTS = BURST_HOURS

STREAM_PROMO_MISUSE = SHORT_WINDOW_CASES

_IS_HISTORY = "transaction_created_datetime < TIMESTAMP '2023-10-01'"

STREAM_BASELINE_SCORING = f"""
SELECT {DETAIL_COLUMNS}, time_diff, coalesce(transaction_count >= 5, false)::INT AS has_baseline, {BURST_FLAGS}
FROM ({INTER_ARRIVAL_TIMES}) LEFT JOIN ({baselines_where(_IS_HISTORY)}) USING (buyer_id)
WHERE NOT {_IS_HISTORY}
"""

UPSERT_LATEST_PAYMENTS = f"""
SELECT DISTINCT ON (dpt_id) * FROM {PAYMENTS}
ORDER BY dpt_id, transaction_updated_datetime DESC NULLS LAST, buyer_id DESC NULLS LAST,
         seller_id DESC NULLS LAST, transaction_amount DESC NULLS LAST, payment_method_name DESC NULLS LAST,
         payment_provider_name DESC NULLS LAST, transaction_created_datetime DESC, dpt_promotion_id DESC
"""
