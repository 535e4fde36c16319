"""DuckDB SQL equivalents of the jobs in ``paysift.plans.ingestion``."""

from paysift.queries.quality_sql import parsed_export
from paysift.queries.shared_sql import PAYMENTS, union_all
from paysift.sources.schemas import PAYMENT_TABLES

_ACCEPTED = union_all(
    f"SELECT line_id, null_fields FROM {parsed_export(table)} WHERE is_valid = 1"
    for table in PAYMENT_TABLES
)

LOAD_RAW_EXPORTS = f"""
SELECT source_table, file_name, count(*) AS line_count, count(*) FILTER (line_no = 1) AS header_lines,
       count(accepted.line_id) AS accepted_rows, line_count - header_lines - accepted_rows AS rejected_rows,
       coalesce(sum(null_fields), 0)::BIGINT AS null_fields
FROM export_lines LEFT JOIN ({_ACCEPTED}) accepted USING (line_id) GROUP BY source_table, file_name
"""

CLEAN_PAYMENT_TABLES = f"SELECT * FROM {PAYMENTS}"
