"""DuckDB SQL equivalents of the jobs in ``paysift.plans.networks``."""

from paysift.queries.fraud_sql import FLAGGED_COMPANIES
from paysift.queries.graphs_sql import FRAUD_NODES, SUSPECT_PAYMENTS, TRADE_NODES

_NODE_COLUMNS = """
    * EXCLUDE (size_rank), (size_rank = 1)::INT AS in_largest,
    (row_number() OVER (PARTITION BY size_rank = 1 ORDER BY degree DESC, company_id) = 1)::INT AS is_central
"""

TRADE_NETWORK_ANALYSIS = f"SELECT {_NODE_COLUMNS} FROM {TRADE_NODES}"

FRAUD_EDGE_LIST = SUSPECT_PAYMENTS

FRAUD_RING_ANALYSIS = f"""
SELECT {_NODE_COLUMNS}, (company_id IN (SELECT company_id FROM companies))::INT AS is_registered,
       (company_id IN (SELECT company_id FROM ({FLAGGED_COMPANIES})))::INT AS is_flagged
FROM {FRAUD_NODES}
"""
