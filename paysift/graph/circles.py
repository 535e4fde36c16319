"""Circular payment detection using strongly connected components (SCCs).

Edges that are not on a cycle are pruned until the graph splits into subgraphs that fit in one task, where each is
solved by a depth-first search. Larger subgraphs are first trimmed of sources and sinks. Each node is then labelled with
the minimum node that reaches it and the minimum node it reaches. Nodes whose two labels match form a complete SCC for
that label. All nodes in an SCC share both labels, so edges whose endpoints differ in either are dropped (Yan et al.,
"Pregel Algorithms for Graph Connectivity Problems", 2014).

Reachability is transitive, so each propagation step is followed by pointer jumping: a node takes its label's label.
This relabels whole path segments at once, so a cycle of length n converges in O(log n) iterations. Iterations use
compact integer ids and, once few labels are still changing, shuffle only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    zeroifnull,
)

from paysift.columns import AMOUNT, COMPANY, PAIR_KEYS
from paysift.graph.components import COMPONENT
from paysift.graph.edges import filter_distinct_parties
from paysift.graph.in_task import strong_components
from paysift.graph.network import Network
from paysift.graph.numbering import NodeIdMapping, restore_node_ids
from paysift.graph.rings import with_risk_flags
from paysift.operators.frames import union_all
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_measuring,
)

GROUP = "group_id"

# Each trim pass shortens dangling paths by only one hop, so repeat only while it removes over this fraction of edges.
_TRIM_FRACTION = 0.1
# In-memory size of an integer node id and its label.
_LABEL_BYTES = 24


def find_circular_payment_groups(
    payments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each SCC member with the group's size, flagged member count and the member's payments within the group."""
    flows = (
        filter_distinct_parties(payments)
        .groupBy(*PAIR_KEYS)
        .agg(count("*"), F.sum(AMOUNT))
    )
    flows = checkpoint(flows.toDF("src", "dst", "payments", "amount"))
    internal_flows = _filter_same_label_edges(
        flows, circles(flows.select("src", "dst")), GROUP
    )
    members = internal_flows.groupBy(col("src").alias(COMPANY), GROUP).agg(
        F.sum("payments").alias("inner_payments"),
        zeroifnull(F.sum("amount")).alias("inner_amount"),
    )
    members = checkpoint(with_risk_flags(members, companies))
    groups = members.groupBy(GROUP).agg(
        count("*").alias("group_size"), F.sum("is_flagged").alias("flagged_members")
    )
    return join_lookups(members, Lookup.of(groups, GROUP)).select(
        COMPANY, *groups.columns, "inner_payments", "inner_amount"
    )


def circles(edges: DataFrame) -> DataFrame:
    """Return each node on a directed cycle of ``src`` to ``dst`` edges, labelled with the smallest id in its SCC."""
    results = []
    while True:
        small_component_edges, large_component_edges = Network(edges).edges_by_size()
        local_sccs = small_component_edges.groupBy(COMPONENT).applyInArrow(
            strong_components, "node string, root string"
        )
        results.append(local_sccs.toDF(COMPANY, GROUP))
        edges, edge_count = checkpoint_and_count(
            large_component_edges.select("src", "dst")
        )
        if not edge_count:
            return union_all(results)

        edges, edge_count = _trim_sources_and_sinks(edges, edge_count)
        labels = _compute_bidirectional_labels(edges, edge_count)
        is_resolved = col("marks")[0] == col("marks")[1]
        groups = (
            labels.where(is_resolved)
            .groupBy("marks")
            .agg(F.min(COMPANY).alias(GROUP), count("*").alias("size"))
        )
        group_ids = Lookup.of(groups.where("size > 1").drop("size"), "marks")
        results.append(
            join_lookups(labels.where(is_resolved), group_ids, how="inner").drop(
                "marks"
            )
        )
        edges = _filter_same_label_edges(
            edges, labels.where(~is_resolved), "marks"
        ).drop("marks")


def _trim_sources_and_sinks(edges: DataFrame, edge_count: int) -> tuple[DataFrame, int]:
    """Prune edges of source and sink nodes until a pass removes too few. Return the remaining edges and their count."""
    while True:
        nodes = (
            _add_reverse_edges(edges)
            .groupBy(COMPANY)
            .agg((F.min("way") < F.max("way")).alias("passes_on"))
        )
        edges, remaining_count = checkpoint_and_count(
            _filter_same_label_edges(edges, nodes.where("passes_on"), "passes_on").drop(
                "passes_on"
            )
        )
        if remaining_count >= (1 - _TRIM_FRACTION) * edge_count or not remaining_count:
            return edges, remaining_count
        edge_count = remaining_count


def _compute_bidirectional_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return each node's label pair in ``marks``: the minimum integer id that reaches it and the minimum it reaches."""
    id_mapping = NodeIdMapping(
        _add_reverse_edges(edges).select(COMPANY).distinct(), edge_count
    )
    # Even ids represent nodes in the forward graph, and odd ids the same nodes in the reversed graph.
    stack_expr = (
        f"stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS ({COMPANY}, next)"
    )
    labels = _propagate_min_labels(
        checkpoint(id_mapping.edges(edges).selectExpr(stack_expr))
    )
    node_id = shiftright(COMPANY, 1)
    label = shiftright("mark", 1)
    label_pair = array(min_by(label, COMPANY), max_by(label, COMPANY))
    return checkpoint(
        restore_node_ids(
            id_mapping.with_names(
                labels.groupBy(node_id).agg(label_pair).toDF(COMPANY, "marks")
            )
        )
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Set each node's label (``mark``) to the minimum id that reaches it, propagating only newly updated labels.

    ``is_beaten`` flags a stale label: a node whose id is still used as a label although its own label is smaller.
    """
    label, node_id = col("mark"), col(COMPANY)
    nodes = edges.select(explode(array(COMPANY, "next")).alias(COMPANY)).distinct()
    frontier = Lookup.of(nodes.withColumn("mark", node_id), COMPANY)
    labels, jump_targets = frontier.table, []
    while True:
        candidates = (
            join_lookups(edges, frontier, how="inner")
            .select("next", "mark")
            .toDF(COMPANY, "offer")
        )
        messages = union_all(
            [candidates.withColumn("is_followed", lit(False)), *jump_targets]
        ).groupBy(COMPANY)
        messages = messages.agg(
            F.min("offer").alias("offer"), bool_or("is_followed").alias("is_followed")
        )
        # An id is in use as a label if its node was self-labelled before this step or a target of the last jump.
        is_stale = ((label == node_id) | col("is_followed")) & (
            least(label, "offer") < node_id
        )
        updates = {
            "mark": least(label, "offer"),
            "is_new": col("offer") < label,
            "is_beaten": is_stale,
        }
        propagated = (
            join_lookups(labels, Lookup.of(messages, COMPANY))
            .withColumns(updates)
            .select(COMPANY, *updates)
        )
        propagated, metrics = checkpoint_measuring(
            propagated, new=count_if("is_new"), beaten=count_if("is_beaten")
        )
        if not metrics["new"]:
            return propagated

        stale_labels = (
            propagated.where("is_beaten")
            .select(COMPANY, "mark")
            .toDF("mark", "further")
        )
        jumps = Lookup(stale_labels, ("mark",), metrics["beaten"] * _LABEL_BYTES)
        is_updated = col("is_new") | isnotnull("further")
        labels = (
            join_lookups(propagated, jumps)
            .select(node_id, coalesce("further", label), is_updated)
            .toDF(COMPANY, "mark", "is_new")
        )
        labels = labels if jumps.fits_broadcast else checkpoint(labels)
        frontier = Lookup.of(labels.where("is_new").drop("is_new"), COMPANY)
        jump_targets = [
            stale_labels.select("further", lit(True)).toDF(COMPANY, "is_followed")
        ]


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge as ``company_id`` to ``next`` in both directions: ``way`` is 0 for forward and 1 for reverse."""
    return edges.selectExpr(
        f"stack(2, 0, src, dst, 1, dst, src) AS (way, {COMPANY}, next)"
    )


def _filter_same_label_edges(
    edges: DataFrame, nodes: DataFrame, label_col: str
) -> DataFrame:
    """Keep edges whose endpoints are both in ``nodes`` with the same ``label_col`` value, and add that column."""
    labels = Lookup.of(nodes, COMPANY)
    endpoint_labels = labels.renamed({COMPANY: "src"}), labels.renamed(
        {COMPANY: "dst", label_col: "far_label"}
    )
    return (
        join_lookups(edges, *endpoint_labels, how="inner")
        .where(col(label_col) == col("far_label"))
        .drop("far_label")
    )
