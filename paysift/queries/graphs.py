"""Queries on the trade graph (all payments) and the fraud graph (suspicious payments)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paysift.dataset import load_companies, load_payments
from paysift.graph import circles, clusters, distances, edges, rings
from paysift.graph.network import Network
from paysift.operators.frames import union_with_label
from paysift.session import run_concurrently

# Size ranks of the largest and second-largest connected components. Callers can pass any other rank.
MAIN, SIDE = 1, 2


def trade_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the simple, undirected graph of trading relationships."""
    return edges.trade_edges(load_payments(spark, data_dir))


def fraud_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade graph edges that involve a flagged company or an unregistered seller."""
    return edges.build_fraud_edges(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and rank of each connected component in both graphs."""
    return _report_on_both_graphs(spark, data_dir, Network.component_sizes)


def side_component_transactions(
    spark: SparkSession, data_dir: str, rank: int = SIDE
) -> DataFrame:
    """Return the payments within a trade graph component (the second largest by default)."""
    component = Network(trade_graph_edges(spark, data_dir)).component(rank)
    return rings.component_transactions(load_payments(spark, data_dir), component)


def side_component_members(
    spark: SparkSession, data_dir: str, rank: int = SIDE
) -> DataFrame:
    """Return the company records for a trade graph component (the second largest by default)."""
    component = Network(trade_graph_edges(spark, data_dir)).component(rank)
    return rings.component_members(load_companies(spark, data_dir), component)


def degree_centrality_leaders(
    spark: SparkSession, data_dir: str, rank: int = MAIN
) -> DataFrame:
    """Return the top five accounts by degree in one component of each graph (the largest by default)."""
    return _report_on_both_graphs(
        spark,
        data_dir,
        lambda network: rings.top_nodes_by_degree(network.component(rank)),
    )


def eigenvector_centrality_leaders(
    spark: SparkSession, data_dir: str, rank: int = MAIN
) -> DataFrame:
    """Return the top five accounts by eigenvector centrality in one component per graph (the largest by default)."""
    return _report_on_both_graphs(
        spark,
        data_dir,
        lambda network: rings.top_nodes_by_eigenvector(network.component(rank)),
    )


def central_node_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the central accounts of the two largest fraud rings, with their registration status and flags."""
    return rings.central_node_profiles(
        Network(fraud_graph_edges(spark, data_dir)), load_companies(spark, data_dir)
    )


def registration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unregistered accounts in the fraud graph, both overall and outside the largest component."""
    nodes = Network(fraud_graph_edges(spark, data_dir)).split_nodes()
    return rings.registration_coverage(
        rings.with_risk_flags(nodes, load_companies(spark, data_dir))
    )


def secondary_ring(spark: SparkSession, data_dir: str, rank: int = SIDE) -> DataFrame:
    """Return the members of a fraud ring (the second largest by default), with centrality and registration status."""
    ring = Network(fraud_graph_edges(spark, data_dir)).component(rank)
    return rings.ring_members(ring, load_companies(spark, data_dir))


def fraud_ring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraud ring's size, central account, flagged and unregistered member counts, and payment totals."""
    network = Network(fraud_graph_edges(spark, data_dir))
    return rings.ring_summary(
        network, load_payments(spark, data_dir), load_companies(spark, data_dir)
    )


def interchangeable_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return structurally equivalent accounts in fraud rings, with the flagged count of each equivalence class."""
    return rings.find_equivalent_accounts(
        Network(fraud_graph_edges(spark, data_dir)), load_companies(spark, data_dir)
    )


def distance_to_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each account to the nearest fraud-flagged or blacklisted company."""
    return distances.distance_to_flagged(
        trade_graph_edges(spark, data_dir), load_companies(spark, data_dir)
    )


def suspicious_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account in the fraud graph to a densely connected cluster of at most 50 members."""
    return clusters.find_suspicious_clusters(
        fraud_graph_edges(spark, data_dir), load_companies(spark, data_dir)
    )


def circular_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts whose payments form directed cycles."""
    return circles.find_circular_payment_groups(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )


def _report_on_both_graphs(
    spark: SparkSession, data_dir: str, report_fn: Callable[[Network], DataFrame]
) -> DataFrame:
    reports = {
        "trade": lambda: report_fn(Network(trade_graph_edges(spark, data_dir))),
        "fraud": lambda: report_fn(Network(fraud_graph_edges(spark, data_dir))),
    }
    return union_with_label(run_concurrently(spark, reports), "graph_name")
