"""DuckDB SQL equivalents of the queries in ``paysift.queries.graphs``, except eigenvector and clustering queries."""

from paysift.queries.fraud_sql import FLAGGED_COMPANIES
from paysift.queries.shared_sql import (
    COMPANIES,
    HAS_FLAGGED_PARTY,
    PAYMENTS,
    union_all,
    with_party_attributes,
)

SUSPECT_PAYMENTS = f"""
SELECT buyer_id, seller_id FROM {with_party_attributes(PAYMENTS)}
WHERE buyer_id <> seller_id AND ({HAS_FLAGGED_PARTY} OR seller_fraud_flag IS NULL OR seller_blacklist_flag IS NULL)
"""


def _edges_sql(pairs: str) -> str:
    return f"""
    SELECT DISTINCT least(buyer_id, seller_id) AS src, greatest(buyer_id, seller_id) AS dst
    FROM {pairs} WHERE buyer_id <> seller_id
    """


TRADE_GRAPH_EDGES = _edges_sql("payment_transactions")

FRAUD_GRAPH_EDGES = _edges_sql(f"({SUSPECT_PAYMENTS})")


def _directed_edges_sql(edges: str) -> str:
    return f"(SELECT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM ({edges}))"


def _nodes_sql(edges: str) -> str:
    """Build a subquery for each node's degree and component ID, size and rank, using minimum-label propagation."""
    return f"""(
        WITH RECURSIVE arcs AS MATERIALIZED {_directed_edges_sql(edges)},
        labels(company_id, component_id) USING KEY (company_id) AS (
            SELECT DISTINCT here, here FROM arcs
            UNION ALL
            SELECT there, min(fresh.component_id)
            FROM labels fresh JOIN arcs ON here = fresh.company_id
            JOIN recurring.labels held ON held.company_id = there
            WHERE fresh.component_id < held.component_id GROUP BY there
        ), sized AS (
            SELECT company_id, (SELECT count(*) FROM arcs WHERE here = company_id) AS degree, component_id,
                   count(*) OVER (PARTITION BY component_id) AS component_size
            FROM labels
        )
        SELECT *, dense_rank() OVER (ORDER BY component_size DESC, component_id) AS size_rank FROM sized
    )"""


TRADE_NODES = _nodes_sql(TRADE_GRAPH_EDGES)
FRAUD_NODES = _nodes_sql(FRAUD_GRAPH_EDGES)
_GRAPHS = {"trade": TRADE_NODES, "fraud": FRAUD_NODES}

COMPONENT_SIZES = union_all(
    f"""SELECT '{name}' AS graph_name, component_id, count(*) AS node_count, (sum(degree) // 2)::BIGINT AS edge_count,
               size_rank FROM {nodes} GROUP BY component_id, size_rank"""
    for name, nodes in _GRAPHS.items()
)

SIDE_COMPONENT_TRANSACTIONS = f"""
WITH side AS (SELECT * FROM {TRADE_NODES} WHERE size_rank = 2)
SELECT b.component_id, p.* FROM {PAYMENTS} p
JOIN side b ON b.company_id = buyer_id JOIN side s ON s.company_id = seller_id WHERE buyer_id <> seller_id
"""

SIDE_COMPONENT_MEMBERS = f"""
SELECT component_id, c.* FROM {COMPANIES} c JOIN {TRADE_NODES} n USING (company_id) WHERE size_rank = 2
"""

DEGREE_CENTRALITY_LEADERS = union_all(
    f"""SELECT '{name}' AS graph_name, (row_number() OVER (ORDER BY degree DESC, company_id))::INT AS top_rank,
               company_id, degree, degree / (component_size - 1) AS degree_centrality
        FROM {nodes} WHERE size_rank = 1 QUALIFY top_rank <= 5"""
    for name, nodes in _GRAPHS.items()
)

REGISTRATION_COVERAGE = f"""
SELECT count(*) AS node_count, count(*) FILTER (size_rank = 1) AS largest_nodes,
       node_count - largest_nodes AS outside_nodes,
       count(*) FILTER (listed) AS registered_nodes, node_count - registered_nodes AS unregistered_nodes,
       count(*) FILTER (listed AND size_rank > 1) AS outside_registered,
       outside_nodes - outside_registered AS outside_unregistered,
       outside_unregistered / nullif(unregistered_nodes, 0) AS unregistered_outside_share,
       outside_unregistered / nullif(outside_nodes, 0) AS outside_unregistered_share
FROM (SELECT *, company_id IN (SELECT company_id FROM companies) AS listed FROM {FRAUD_NODES})
"""

FRAUD_RING_SUMMARY = f"""
WITH nodes AS MATERIALIZED {FRAUD_NODES}, members AS (
    SELECT component_id, count(*) AS node_count, (sum(degree) // 2)::BIGINT AS edge_count,
           first(company_id ORDER BY degree DESC, company_id) AS central_company_id,
           count(*) FILTER (company_id IN (SELECT company_id FROM ({FLAGGED_COMPANIES}))) AS flagged_members,
           count(*) FILTER (company_id NOT IN (SELECT company_id FROM companies)) AS unregistered_members
    FROM nodes GROUP BY component_id
), traffic AS (
    SELECT component_id, count(*) AS total_transactions, sum(transaction_amount) AS total_amount,
           min(transaction_created_datetime) AS first_transaction,
           max(transaction_created_datetime) AS last_transaction
    FROM {PAYMENTS} JOIN {_directed_edges_sql(FRAUD_GRAPH_EDGES)} ON here = buyer_id AND there = seller_id
    JOIN nodes ON company_id = buyer_id GROUP BY component_id
)
SELECT * FROM members JOIN traffic USING (component_id)
"""

DISTANCE_TO_FLAGGED = f"""
WITH RECURSIVE arcs AS MATERIALIZED {_directed_edges_sql(TRADE_GRAPH_EDGES)},
reached(company_id, hops, nearest_flagged_id) USING KEY (company_id) AS (
    SELECT company_id, 0, company_id FROM ({FLAGGED_COMPANIES})
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_flagged_id)
    FROM reached JOIN arcs ON here = company_id
    WHERE there NOT IN (SELECT company_id FROM recurring.reached) GROUP BY there
)
SELECT * FROM (SELECT DISTINCT here AS company_id FROM arcs) LEFT JOIN reached USING (company_id)
"""
