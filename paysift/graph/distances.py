"""Hop distance in the trade graph from each account to the nearest of a set of source accounts.

Uses multi-source breadth-first search (BFS) with no depth limit. Each level stores only newly visited nodes. A few
levels cover the core of a trade network. What remains are long chains, where running one level per hop would be mostly
overhead. These chains are disconnected from each other, so each small component is solved within a single task and
the distributed search continues only on the large ones. If a batch of levels fails to halve the edge count, the
remaining graph is deep rather than wide, and ``paysift.graph.contraction`` completes the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paysift.columns import COMPANY
from paysift.graph.adjacency import Adjacency
from paysift.graph.components import COMPONENT
from paysift.graph.contraction import NEAREST, compute_shortest_paths
from paysift.graph.edges import symmetrize_edges
from paysift.graph.in_task import breadth_first
from paysift.graph.network import Network
from paysift.operators.frames import union_all
from paysift.operators.parties import flagged_companies
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint, checkpoint_and_count

_LEVELS_BEFORE_SPLITTING = 10


def distance_to_flagged(edges: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each node's distance to the nearest fraud-flagged or blacklisted company."""
    return distances_from(edges, flagged_companies(companies)).withColumnRenamed(
        NEAREST, "nearest_flagged_id"
    )


def distances_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each node with its minimum ``hops`` to a source and the smallest source id at that distance.

    ``sources`` contains each ``company_id`` once. Both result columns are null for unreachable nodes.
    """
    edges, edge_count = checkpoint_and_count(edges)
    nodes = checkpoint(symmetrize_edges(edges).select(COMPANY).distinct())
    frontier = Lookup.of(
        nodes.join(sources, COMPANY, "left_semi").withColumn(NEAREST, col(COMPANY)),
        COMPANY,
    )
    levels, tail_distances = [frontier.table], []
    while frontier.size and edge_count:
        split_at = len(levels) + _LEVELS_BEFORE_SPLITTING
        with Adjacency(edges, edge_count) as adjacency:
            while frontier.size and len(levels) < split_at:
                candidates = (
                    adjacency.send(frontier)
                    .groupBy(COMPANY)
                    .agg(F.min(NEAREST).alias(NEAREST))
                )
                # A visited neighbour of the frontier can only be in the last two levels.
                frontier = Lookup.of(
                    candidates.join(union_all(levels[-2:]), COMPANY, "left_anti"),
                    COMPANY,
                )
                levels.append(frontier.table)
        if frontier.size:
            small_component_distances, large_component_edges = _search_small_components(
                edges, levels
            )
            tail_distances.append(small_component_distances)
            edges, remaining_edge_count = checkpoint_and_count(large_component_edges)
            if 2 * remaining_edge_count > edge_count:
                remaining_paths = compute_shortest_paths(edges, frontier.table).where(
                    "hops > 0"
                )
                tail_distances.append(
                    remaining_paths.withColumn("hops", col("hops") + len(levels) - 1)
                )
                break
            edge_count = remaining_edge_count
    distances = union_all(
        [
            *(level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)),
            *tail_distances,
        ]
    )
    return nodes.join(distances, COMPANY, "left").select(COMPANY, "hops", NEAREST)


def _search_small_components(
    edges: DataFrame, levels: list[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split the graph from the last level onward. Return distances in small components and the edges of large ones."""
    visited = Lookup.of(union_all(levels[:-1]).select(COMPANY), COMPANY)
    labels = Lookup.of(levels[-1], COMPANY)
    renames = [
        {COMPANY: endpoint, NEAREST: f"{endpoint}_label"} for endpoint in ("src", "dst")
    ]
    remaining = join_lookups(edges, *map(visited.renamed, renames), how="left_anti")
    small, large = Network(
        join_lookups(
            remaining, *map(labels.renamed, renames), before_shuffle=checkpoint
        )
    ).edges_by_size()

    reached = small.groupBy(COMPONENT).applyInArrow(
        breadth_first, "node string, steps int, label string"
    )
    distances = reached.select("node", col("steps") + len(levels) - 1, "label").toDF(
        COMPANY, "hops", NEAREST
    )
    return distances, large.select("src", "dst")
