"""DuckDB SQL equivalents of the queries in ``paysift.queries.quality``."""

from paysift.queries.shared_sql import COMPANIES, PAYMENTS, union_all
from paysift.sources.schemas import ID_COLUMNS, PAYMENT_TABLES, SCHEMAS, TRANSACTIONS

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_TYPE_PARSERS = {
    "string": "TEXT",
    "double": r"""CASE WHEN regexp_full_match(TEXT, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(TRY_CAST(TEXT AS DOUBLE)) THEN TRY_CAST(TEXT AS DOUBLE) END""",
    "int": r"CASE WHEN regexp_full_match(TEXT, '[+-]?\d+') THEN TRY_CAST(TEXT AS INT) END",
    "timestamp_ntz": r"""CASE WHEN regexp_full_match(TEXT, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                              AND TEXT[12:13] < '24' THEN TRY_CAST(TEXT AS TIMESTAMP) END""",
}


def parsed_export(table: str) -> str:
    """Build a subquery that parses a table's CSV export into typed columns and ``is_valid``, skipping headers."""
    raw_exprs = {
        field: f"fields[{position}]"
        for position, field in enumerate(SCHEMAS[table], start=1)
    }
    cast_exprs = {
        field: _TYPE_PARSERS[field.dataType.simpleString()].replace(
            "TEXT", raw_exprs[field]
        )
        for field in raw_exprs
    }
    valid_condition = " AND ".join(
        f"({raw_exprs[field]} IS NULL OR {cast_exprs[field]} IS NOT NULL)"
        for field in raw_exprs
    )
    select_list = ", ".join(
        f"CASE WHEN is_valid = 1 THEN {cast_exprs[field]} END AS {field.name}"
        for field in raw_exprs
    )
    return f"""(
        WITH split AS (
            SELECT *, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                       FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
            FROM export_lines WHERE source_table = '{table}' AND line_no <> 1
        ), checked AS (
            SELECT *, coalesce(regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                               AND len(fields) = {len(raw_exprs)} AND {valid_condition}, false)::INT AS is_valid
            FROM split
        )
        SELECT line_id, is_valid, len(fields) - list_count(fields) AS null_fields, {select_list} FROM checked
    )"""


READ_TRANSACTION_EXPORT = (
    f"SELECT * EXCLUDE (null_fields) FROM {parsed_export(TRANSACTIONS)}"
)

CLEAN_PROMOTIONS = """
SELECT dpt_promotion_id,
       if(dpt_promotion_id = 'no promotion', 'no promotion', coalesce(promotion_code, 'unknown')) AS promotion_code,
       if(dpt_promotion_id = 'no promotion', 'no promotion', coalesce(promotion_name, 'unknown')) AS promotion_name,
       transaction_promo_cashback_amount
FROM (SELECT DISTINCT * FROM promotions) WHERE dpt_promotion_id IS NOT NULL
"""

CLEAN_COMPANIES = f"SELECT * FROM {COMPANIES}"

CLEANED_TABLES = {
    "payment_transactions": PAYMENTS,
    "payment_requests": "(SELECT DISTINCT * FROM payment_requests)",
    "promotions": f"({CLEAN_PROMOTIONS})",
    "companies": COMPANIES,
}

PROFILE_TABLES = union_all(
    f"""SELECT '{table}' AS table_name, '{stage}' AS stage_name, '{field.name}' AS column_name,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count({field.name}) AS non_null_count FROM {relation}"""
    for table in PAYMENT_TABLES
    for stage, relation in {
        "raw": table,
        "deduplicated": f"(SELECT DISTINCT * FROM {table})",
        "cleaned": CLEANED_TABLES[table],
    }.items()
    for field in SCHEMAS[table]
)

PROMOTIONS_WITHOUT_ID = "SELECT DISTINCT * EXCLUDE (dpt_promotion_id) FROM promotions WHERE dpt_promotion_id IS NULL"

COMPANY_TYPE_VALUES = """
SELECT company_type_group, count(*) AS row_count FROM (SELECT DISTINCT * FROM companies) GROUP BY ALL
"""

KEY_CONFLICT_AUDIT = union_all(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS raw_rows, count(DISTINCT t) AS distinct_rows
        FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING distinct_rows > 1"""
    for table, key in ID_COLUMNS.items()
)

UNREGISTERED_PARTIES = union_all(
    f"""SELECT '{role}' AS party_role, {role}_id AS party_id, count(*) AS transaction_count FROM {PAYMENTS}
        WHERE {role}_id IS NOT NULL AND {role}_id NOT IN (SELECT company_id FROM companies) GROUP BY {role}_id"""
    for role in ("buyer", "seller")
)

FRAUD_FLAG_INCONSISTENCIES = f"""
SELECT company_id, company_kyc_status_name, blacklist_account_flag,
       (blacklist_account_flag IS NOT DISTINCT FROM 0)::INT AS not_blacklisted,
       (company_kyc_status_name IS DISTINCT FROM 'AKUN_DIBEKUKAN')::INT AS not_frozen
FROM {COMPANIES} WHERE user_fraud_flag = 1 AND not_blacklisted + not_frozen > 0
"""

UNVERIFIED_COMPANIES = f"""
SELECT * FROM {COMPANIES}
WHERE company_phone_verified_flag = 0 AND company_email_verified_flag = 0 AND testing_account_flag = 0
  AND company_kyc_status_name = 'BELUM_VALIDASI' AND company_kyb_status_name = 'BELUM_VALIDASI'
"""

UNVERIFIED_COMPANY_EXPOSURE = f"""
WITH p AS {PAYMENTS}, counted AS (
    SELECT company_id, (SELECT count(*) FROM p WHERE buyer_id = company_id) AS buyer_transactions,
           (SELECT count(*) FROM p WHERE seller_id = company_id) AS seller_transactions
    FROM (SELECT DISTINCT company_id FROM ({UNVERIFIED_COMPANIES}))
)
SELECT *, seller_transactions / (SELECT nullif(count(*), 0) FROM p) AS seller_share FROM counted
"""
