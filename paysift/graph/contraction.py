"""Shortest paths through chains and trees of any length, in a logarithmic number of rounds.

A degree-1 node lies on no path between other nodes, and a degree-2 node can be replaced by a single longer edge. Each
round contracts an independent set of these low-degree nodes (Miller and Reif, "Parallel Tree Contraction and Its
Application", 1985). Parallel edges are deduplicated to the shortest, so cycles contract too. Routes then propagate
through the remaining core, one edge per round, and the contracted nodes are restored in reverse order.

Edges are replaced by grouping on both endpoints, and a node's links are aggregated with min and max. As a result, no
step collects a hub's edges or pairs more than two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    forall,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from paysift.columns import COMPANY
from paysift.graph.adjacency import Adjacency
from paysift.graph.edges import NEIGHBOUR, symmetrize_edges
from paysift.operators.frames import union_all
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import (
    checkpoint_and_count,
    checkpoint_measuring,
    estimate_size_in_bytes,
)

NEAREST = "nearest_id"

# Half of a tree's nodes have degree <= 2 and each round contracts a third of those, so four rounds halve the tree.
_ROUNDS_PER_HALVING = 4
# Traversing this few low-degree nodes takes fewer rounds than contracting and restoring them.
_WALKED_NODES = 8


def compute_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each node reachable from ``sources``, with its minimum ``hops`` and the smallest ``nearest_id`` on ties.

    ``edges`` contains each edge once, with the smaller endpoint as ``src``. ``sources`` contains each ``company_id``
    once, with the ``nearest_id`` to propagate. The sources are included in the result at 0 hops.
    """
    initial_route = struct(lit(0).alias("hops"), NEAREST).alias("route")
    routes = Lookup.of(sources.select(COMPANY, initial_route), COMPANY)
    core_edges, edge_count, contracted_by_round = _contract_graph(
        edges, routes.table.select(COMPANY)
    )
    with Adjacency(core_edges, edge_count, "length") as adjacency:
        routes = _propagate_routes(adjacency, routes)
    for nodes in reversed(contracted_by_round):
        links = join_lookups(
            nodes.select(COMPANY, inline("links")),
            routes.renamed({COMPANY: NEIGHBOUR}),
            how="inner",
        )
        candidates = routes.table.union(links.select(COMPANY, _extend_route()))
        routes = Lookup.of(
            candidates.groupBy(COMPANY).agg(F.min("route").alias("route")), COMPANY
        )
    return routes.table.select(COMPANY, "route.*")


def _contract_graph(
    edges: DataFrame, protected_nodes: DataFrame
) -> tuple[DataFrame, int, list[DataFrame]]:
    """Return the core edges with ``length``, their count, and each round's contracted nodes with their ``links``."""
    edges, edge_count = checkpoint_and_count(
        edges.select("src", "dst", lit(1).alias("length"))
    )
    contracted_by_round = []
    for seed in range(_ROUNDS_PER_HALVING * edge_count.bit_length()):
        candidates, candidate_count = checkpoint_and_count(
            _find_low_degree_nodes(edges).join(protected_nodes, COMPANY, "left_anti")
        )
        if candidate_count <= _WALKED_NODES:
            break
        contracted_by_round.append(candidates.where(_is_local_min_hash(seed)))
        edges, edge_count = checkpoint_and_count(
            _contract_nodes(edges, contracted_by_round[-1])
        )
    return edges, edge_count, contracted_by_round


def _find_low_degree_nodes(edges: DataFrame) -> DataFrame:
    link = struct(NEIGHBOUR, "length")
    links = array_distinct(array(F.min(link), F.max(link))).alias("links")
    nodes = (
        symmetrize_edges(edges, "length")
        .groupBy(COMPANY)
        .agg(count("*").alias("degree"), links)
    )
    return nodes.where("degree <= 2").drop("degree")


def _is_local_min_hash(seed: int) -> Column:
    """Check whether a node's hash is below those of all its neighbours. Deterministic across task retries."""
    node_hash = xxhash64(lit(seed), COMPANY)
    return forall(
        "links", lambda link: node_hash < xxhash64(lit(seed), link[NEIGHBOUR])
    )


def _contract_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Remove the edges of ``nodes`` using zero-length tombstones, and add a shortcut across each degree-2 node."""

    def build_edge(left: Column, right: Column, length: Column) -> list[Column]:
        return [
            least(left, right).alias("src"),
            greatest(left, right).alias("dst"),
            length.alias("length"),
        ]

    first = col("links")[0]
    second = col("links")[1]
    shortcut = build_edge(
        first[NEIGHBOUR], second[NEIGHBOUR], first["length"] + second["length"]
    )
    tombstones = nodes.select(COMPANY, inline("links")).select(
        build_edge(col(COMPANY), col(NEIGHBOUR), lit(0))
    )
    candidates = union_all(
        [edges, tombstones, nodes.where(size("links") == 2).select(shortcut)]
    )
    return (
        candidates.groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
        .where("length > 0")
    )


def _propagate_routes(adjacency: Adjacency, sources: Lookup) -> Lookup:
    """Return the best ``route`` for each reachable node. Each round propagates only the routes that just improved."""
    routes = frontier = sources
    best_route = least(F.min("route"), F.min("offer"))
    while frontier.size:
        candidates = adjacency.send(frontier).select(
            COMPANY, _extend_route().alias("offer")
        )
        nodes = (
            union_all([routes.table, candidates])
            .groupBy(COMPANY)
            .agg(
                best_route.alias("route"),
                (~best_route.eqNullSafe(F.min("route"))).alias("is_new"),
            )
        )
        nodes, sizes = checkpoint_measuring(
            nodes,
            all=estimate_size_in_bytes(nodes),
            new=estimate_size_in_bytes(nodes, col("is_new")),
        )
        routes = Lookup(nodes.drop("is_new"), (COMPANY,), sizes["all"])
        frontier = Lookup(
            nodes.where("is_new").drop("is_new"), (COMPANY,), sizes["new"]
        )
    return routes


def _extend_route() -> Column:
    """Extend a neighbour's ``route`` by the length of one edge."""
    return struct((col("route.hops") + col("length")).alias("hops"), f"route.{NEAREST}")
