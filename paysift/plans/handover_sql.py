"""DuckDB SQL equivalent of the ``paysift.plans.handover`` result."""

from paysift.plans.reporting_sql import (
    MONTHLY_FRAUD_REPORT_BACKFILL,
    PROMO_MISUSE_REPORT,
)
from paysift.queries.shared_sql import (
    HAS_FLAGGED_PARTY,
    PAYMENTS,
    with_party_attributes,
)

SQL_ANALYST_HANDOVER = f"""
WITH counted AS (
    SELECT strftime(transaction_created_datetime, '%Y-%m') AS report_month,
           count(*) FILTER (transaction_amount > -1) AS scaled_payments,
           count(*) FILTER ({HAS_FLAGGED_PARTY}) AS flagged_payments, count(consecutive_count) AS misuse_payments
    FROM {with_party_attributes(PAYMENTS)} LEFT JOIN ({PROMO_MISUSE_REPORT}) USING (buyer_id, dpt_promotion_id)
    GROUP BY ALL
)
SELECT * FROM ({MONTHLY_FRAUD_REPORT_BACKFILL}) JOIN counted USING (report_month)
UNION ALL
SELECT '2022-12', NULL, 0, 0, 0, 0, 0, 0 WHERE '2022-12' NOT IN (SELECT report_month FROM counted)
"""
