"""DuckDB SQL fragments shared across queries. Each table is a parenthesised subquery."""

PAYMENTS = """(
    SELECT * REPLACE (coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id)
    FROM (SELECT DISTINCT * FROM payment_transactions)
)"""

COMPANIES = """(
    SELECT * REPLACE (coalesce(company_type_group, 'unknown') AS company_type_group)
    FROM (SELECT DISTINCT * FROM companies)
)"""

PROMO_PAYMENTS = f"(SELECT * FROM {PAYMENTS} WHERE dpt_promotion_id <> 'no promotion')"

PAIR_PAYMENTS = (
    f"(SELECT * FROM {PAYMENTS} WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL)"
)

PAIRS = f"(SELECT buyer_id, seller_id, count(*) AS frequency FROM {PAIR_PAYMENTS} GROUP BY ALL)"

COMPANY_FLAGS = """(
    SELECT company_id, max(user_fraud_flag) AS user_fraud_flag,
           max(blacklist_account_flag) AS blacklist_account_flag,
           min(company_kyc_status_name) AS kyc_status
    FROM companies GROUP BY ALL
)"""

DETAIL_COLUMNS = (
    "dpt_id, buyer_id, seller_id, transaction_created_datetime, transaction_amount"
)
PARTY_FLAGS = (
    "buyer_fraud_flag, buyer_blacklist_flag, seller_fraud_flag, seller_blacklist_flag"
)
SELF_FLAG = "coalesce(buyer_id = seller_id, false)::INT AS is_self_transaction"
HAS_FLAGGED_PARTY = f"coalesce(1 IN ({PARTY_FLAGS}), false)"
HAS_FRAUD_PARTY = "coalesce(1 IN (buyer_fraud_flag, seller_fraud_flag), false)"
IS_OFF_HOURS = "(hour(transaction_created_datetime) < 9 OR hour(transaction_created_datetime) >= 17)"
IS_SUSPICIOUS = "(burst_amount = 1 AND (burst_activity = 1 OR unusual_gap = 1))"
P99_AMOUNT = f"(SELECT quantile_cont(transaction_amount, 0.99) FROM {PAYMENTS})"
MICROSECONDS_PER_DAY = 86_400_000_000


def with_party_attributes(table: str) -> str:
    """Build a subquery that left-joins buyer and seller flags and KYC status onto ``table``."""
    return f"""(
        SELECT t.*, b.user_fraud_flag AS buyer_fraud_flag, b.blacklist_account_flag AS buyer_blacklist_flag,
               s.user_fraud_flag AS seller_fraud_flag, s.blacklist_account_flag AS seller_blacklist_flag,
               b.kyc_status AS buyer_kyc_status, s.kyc_status AS seller_kyc_status
        FROM {table} t
        LEFT JOIN {COMPANY_FLAGS} b ON b.company_id = t.buyer_id
        LEFT JOIN {COMPANY_FLAGS} s ON s.company_id = t.seller_id
    )"""


def whole_days_between(start: str, end: str) -> str:
    """Build an expression for the number of complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // {MICROSECONDS_PER_DAY})::INT"


def union_all(queries) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
