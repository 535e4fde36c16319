"""Colour refinement: groups the accounts of a ring (connected component) that edges alone cannot distinguish.

All nodes in a component start with the same colour. Each round hashes a node's colour together with its neighbours'
colours, until no class splits. Members of a class then have the same number of neighbours in every class, so they have
the same centrality and can be collapsed into one node of a smaller, weighted quotient graph.

Neighbour colours are hashed and summed rather than collected, so a high-degree node's edges are aggregated map-side.

A singleton class cannot split further, and adds no information once its colour has propagated to its neighbours. Its
node then leaves the active set, as does any node with no active neighbours. The core of a trade network converges in a
few rounds, so the many extra rounds needed for its long chains recolour only those chains.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    md5,
    sqrt,
    unhex,
    xxhash64,
)

from paysift.columns import COMPANY
from paysift.graph.adjacency import Adjacency
from paysift.graph.components import COMPONENT
from paysift.graph.edges import symmetrize_edges
from paysift.graph.lanczos import NotConverged
from paysift.operators.frames import union_all
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_measuring,
    estimate_size_in_bytes,
    stored_copy,
)

CLASS = "class_id"

_ROUNDS_PER_TABLE = 32


def compute_equitable_partition(
    edges: DataFrame, max_rounds: int | None = None
) -> DataFrame:
    """Return each node's ``class_id`` (smallest member id), ``class_size`` and the ``rounds`` its component took.

    ``edges`` must have a ``component_id`` column. All components are refined together, and each is dropped once it
    converges. A round propagates differences by one hop, and the final round only confirms convergence. Raises
    ``NotConverged`` if any component needs more than ``max_rounds``.
    """
    edges, edge_count = checkpoint_and_count(edges.select(COMPONENT, "src", "dst"))
    with Adjacency(edges, edge_count) as adjacency:
        colours, rounds = _refine_colours(adjacency, _init_colours(edges), max_rounds)
    node_colours = checkpoint(colours)
    classes = node_colours.groupBy("colour").agg(
        F.min(COMPANY).alias(CLASS), F.count("*").alias("class_size")
    )
    node_classes = join_lookups(
        node_colours, Lookup.of(classes, "colour"), Lookup.of(rounds, COMPONENT)
    )
    return checkpoint(node_classes.select(COMPANY, CLASS, "class_size", "rounds"))


def build_quotient_edges(edges: DataFrame, classes: DataFrame) -> DataFrame:
    """Build the quotient graph's edges, weighted to preserve the original graph's principal eigenvalue.

    ``weight`` is the number of edges between two classes divided by the geometric mean of their sizes. Edges within a
    class become a self-loop, which counts once in each direction like any other edge.
    """
    lookup = Lookup.of(classes.select(COMPANY, CLASS, "class_size"), COMPANY)
    endpoint_lookups = (
        lookup.renamed(
            {COMPANY: side, CLASS: f"{side}_class", "class_size": f"{side}_size"}
        )
        for side in ("src", "dst")
    )
    class_pair = least("src_class", "dst_class").alias("src"), greatest(
        "src_class", "dst_class"
    ).alias("dst")
    weight = F.count("*") / F.max(sqrt("src_size") * sqrt("dst_size"))
    return (
        join_lookups(edges.select("src", "dst"), *endpoint_lookups)
        .groupBy(*class_pair)
        .agg(weight.alias("weight"))
    )


def _init_colours(edges: DataFrame) -> Lookup:
    """Return a lookup of each node's initial ``colour`` and ``class_size``, with one class per component."""
    nodes = checkpoint(
        symmetrize_edges(edges, COMPONENT).select(COMPANY, COMPONENT).distinct()
    )
    sizes = Lookup.of(
        nodes.groupBy(COMPONENT).agg(F.count("*").alias("class_size")), COMPONENT
    )
    return Lookup.of(
        join_lookups(nodes, sizes).withColumn("colour", unhex(md5(COMPONENT))), COMPANY
    )


def _refine_colours(
    adjacency: Adjacency, nodes: Lookup, max_rounds: int | None
) -> tuple[DataFrame, DataFrame]:
    """Refine until no class splits, and return each node's final ``colour`` and each component's ``rounds``."""
    next_colour = unhex(
        md5(concat(F.hex("colour"), col("around").cast("string")))
    ).alias("colour")
    colours, rounds = [], [nodes.table.select(COMPONENT, lit(1).alias("rounds"))]
    for round_num in count(1):
        neighbour_sums = adjacency.with_sums(
            nodes, around=xxhash64("colour").cast("decimal(20)")
        ).where("class_size > 1")
        node_colours = stored_copy(
            neighbour_sums.select(COMPANY, COMPONENT, next_colour, "class_size"),
            "colours",
        )
        classes = node_colours.groupBy(COMPONENT, "colour").agg(
            F.count("*").alias("class_size"),
            (F.count("*") < F.max("class_size")).alias("has_split"),
            estimate_size_in_bytes(node_colours).alias("member_bytes"),
        )
        classes, metrics = checkpoint_measuring(
            classes,
            splits=count_if("has_split"),
            size=estimate_size_in_bytes(classes),
            member_bytes=F.sum("member_bytes"),
        )
        colours.append(
            node_colours.select(
                COMPANY, COMPONENT, "colour", lit(round_num).alias("round")
            )
        )
        if not metrics["splits"]:
            return _get_latest_state(colours, rounds)
        if round_num == max_rounds:
            raise NotConverged

        active_components = Lookup.of(
            classes.where("has_split").select(COMPONENT).distinct(), COMPONENT
        )
        rounds.append(active_components.table.withColumn("rounds", lit(round_num + 1)))
        sizes = Lookup(
            classes.select("colour", "class_size"), ("colour",), metrics["size"]
        )
        active_nodes = join_lookups(
            node_colours.drop("class_size"), sizes, active_components, how="inner"
        )
        nodes = Lookup(active_nodes, (COMPANY,), metrics["member_bytes"])
        if round_num % _ROUNDS_PER_TABLE == 0:
            colours, rounds = (
                [checkpoint(df)] for df in _get_latest_state(colours, rounds)
            )


def _get_latest_state(
    colours: list[DataFrame], rounds: list[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    latest_aggs = max_by("colour", "round").alias("colour"), F.max("round").alias(
        "round"
    )
    rounds_agg = F.max("rounds").alias("rounds")
    return union_all(colours).groupBy(COMPANY, COMPONENT).agg(*latest_aggs), union_all(
        rounds
    ).groupBy(COMPONENT).agg(rounds_agg)
