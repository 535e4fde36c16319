"""Trade network and fraud ring jobs that export nodes and edges for graph visualisation tools."""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysift.columns import COMPANY
from paysift.dataset import load_companies, load_payments
from paysift.graph import edges, layout, rings
from paysift.graph.components import COMPONENT
from paysift.graph.network import Network
from paysift.session import run_concurrently
from paysift.sources.folders import Folder
from paysift.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

CASE_PARTS = ("members", "companies", "payments")


def trade_network_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trade graph's nodes, edges and largest connected component size; return the nodes."""
    output = resolve_output_folder(spark, output_dir, "network")
    network = Network(edges.trade_edges(load_payments(spark, data_dir)))
    written_tables = output.write_tables(
        {"trade_nodes": network.node_table, "trade_edges": lambda: network.edges}
    )
    _write_summary_note(
        output / "network_split.json",
        rings.network_split(written_tables["trade_nodes"]),
    )
    return written_tables["trade_nodes"]


def export_fraud_edge_list(
    payments: DataFrame, companies: DataFrame, output: Folder
) -> DataFrame:
    """Write the fraud edge list as CSV and return the DataFrame read back from it."""
    return (output / "fraud_edge_list.csv").write(
        edges.fraud_edge_list(payments, companies)
    )


def fraud_edge_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the buyer and seller of every payment involving a flagged company or an unregistered seller."""
    output = resolve_output_folder(spark, output_dir, "edges")
    return export_fraud_edge_list(
        load_payments(spark, data_dir), load_companies(spark, data_dir), output
    )


def write_fraud_rings(
    payments: DataFrame, companies: DataFrame, output: Folder
) -> DataFrame:
    """Write the fraud edge list and its graph's nodes, edges, ring sizes and registration coverage."""
    network = Network(
        edges.trade_edges(export_fraud_edge_list(payments, companies, output))
    )
    table_builders = {
        "fraud_ring_analysis": lambda: rings.with_risk_flags(
            network.node_table(), companies
        ),
        "fraud_ring_edges": lambda: network.edges,
        "fraud_ring_sizes": network.component_sizes,
    }
    nodes = output.write_tables(table_builders)["fraud_ring_analysis"]
    _write_summary_note(
        output / "registration_coverage.json", rings.registration_coverage(nodes)
    )
    return nodes


def fraud_ring_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find candidate fraud rings and return each member with its ring, degree and risk flags."""
    output = resolve_output_folder(spark, output_dir, "rings")
    return write_fraud_rings(
        load_payments(spark, data_dir), load_companies(spark, data_dir), output
    )


def ring_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the members, company records and payments of every fraud ring, and return the members.

    The files are sorted by ring so that predicate pushdown in ``open_ring_case`` skips most of the data.
    """
    output = resolve_output_folder(spark, output_dir, "cases")
    payments = load_payments(spark, data_dir)
    companies = load_companies(spark, data_dir)
    network = Network(edges.build_fraud_edges(payments, companies))

    def write_case_table(part: str, df: DataFrame) -> DataFrame:
        return (output / f"ring_{part}.parquet").write(
            df.sortWithinPartitions(COMPONENT)
        )

    ring_companies = network.with_component(companies, COMPANY).where(
        col(COMPONENT).isNotNull()
    )
    write_case_table("companies", ring_companies.select(COMPONENT, *companies.columns))
    ring_payments = write_case_table("payments", rings.ring_payments(network, payments))
    return write_case_table(
        "members", rings.case_members(network, ring_payments, companies)
    )


def open_ring_case(
    spark: SparkSession,
    data_dir: str,
    part: str,
    rank: int = 1,
    member: str | None = None,
) -> DataFrame:
    """Read a ``ring_case_files`` table from ``data_dir``, filtered to one ring by size rank or member ID."""
    if part not in CASE_PARTS:
        raise ValueError(f"Expected one of {CASE_PARTS}, got {part!r}.")
    cases_folder = Folder(spark, str(data_dir))
    ring_filter = col("size_rank") == rank if member is None else col(COMPANY) == member
    ring = (cases_folder / "ring_members.parquet").read().where(ring_filter).first()
    if ring is None:
        raise LookupError(
            f"No ring has the rank {rank}."
            if member is None
            else f"No ring has the member {member!r}."
        )
    return (
        (cases_folder / f"ring_{part}.parquet")
        .read()
        .where(col(COMPONENT) == ring[COMPONENT])
    )


def network_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Compute 2D layouts of the trade and fraud graphs, and write node and edge coordinates for plotting.

    ``in_largest`` splits each graph into two panels: the largest connected component and all other components.
    """
    output = resolve_output_folder(spark, output_dir, "layout")
    payments = load_payments(spark, data_dir)
    companies = load_companies(spark, data_dir)
    graphs = {
        "trade": edges.trade_edges(payments),
        "fraud": edges.build_fraud_edges(payments, companies),
    }
    networks = run_concurrently(
        spark, {name: partial(Network, graph) for name, graph in graphs.items()}
    )
    nodes = (output / "layout_nodes.parquet").write(
        layout.compute_node_positions(networks, seed)
    )
    (output / "layout_edges.parquet").write(
        layout.compute_edge_positions(networks, nodes)
    )
    return nodes


def _write_summary_note(destination: Folder, summary: DataFrame) -> None:
    summary_json = json.dumps(summary.first().asDict())
    log.info("%s: %s", destination.path, summary_json)
    destination.write_text(summary_json)
