"""Computes a 2D graph layout that places trading partners close together, without all-pairs comparisons.

1. Each iteration moves every node towards its neighbours, then normalizes its component to a circle of fixed radius.
   This is power iteration towards the spectral layout (Koren, "Drawing Graphs by Eigenvectors", 2005). Outliers are
   pulled inwards, as a single long chain would otherwise compress all other nodes into a point.
2. Each component is allocated a square of grid cells, and the squares are packed along a Hilbert curve, largest first.
3. Cell collisions are resolved by shifting nodes along that curve, which needs only running maxima. As a result, no
   two nodes overlap, and the leaves of a hub cluster around it.

Positions are integers until the final scaling. Their sums are exact, so the layout depends only on the seed, not on
partitioning or row order.

Components that fit in one task run all their iterations there. Larger ones are distributed and shuffle only sums.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from paysift.columns import COMPANY
from paysift.functions.hilbert import hilbert_decode, hilbert_encode
from paysift.graph.components import COMPONENT
from paysift.graph.neighbour_sums import NeighbourSums
from paysift.graph.network import Network
from paysift.graph.numbering import NodeIdMapping, restore_node_ids
from paysift.graph.smoothing import (
    RADIUS,
    REACH,
    compute_next_position,
    normalize_positions,
    compute_shape_stats,
    smooth_in_task,
)
from paysift.operators.frames import union_with_label
from paysift.session import max_group_rows, task_count
from paysift.skew.groups import Groups, apply_per_group
from paysift.skew.hot_keys import HotKeyTable
from paysift.skew.joins import Lookup, join_lookups, join_hot_key_table
from paysift.sources.workspace import checkpoint

GRAPH = "graph_name"
ROUNDS = 24

_PANEL_KEYS = (GRAPH, "in_largest")
_AXES = ("x", "y")
# A component with n nodes has a radius of _SPACING_FACTOR * sqrt(n) grid cells.
_SPACING_FACTOR = 4


def compute_node_positions(
    networks: Mapping[str, Network], seed: int = 42, rounds: int = ROUNDS
) -> DataFrame:
    """Return one row per ``graph_name`` and node, with ``degree``, ``in_largest``, ``is_central``, ``x`` and ``y``.

    Each graph has one panel for its largest component and one for all remaining nodes. Each panel is centred on the
    origin and scaled so that its largest absolute coordinate is 1.
    """

    def prefix_ids_with_graph(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.withColumns({name: concat_ws("\0", GRAPH, name) for name in id_cols})

    nodes = union_with_label(
        {name: network.node_table() for name, network in networks.items()}, GRAPH
    )
    nodes = checkpoint(
        prefix_ids_with_graph(
            nodes.withColumn("account", col(COMPANY)), COMPANY, COMPONENT
        )
    )
    squares = Lookup.of(_allocate_component_squares(nodes), COMPONENT)
    edge_count = sum(network.edge_count for network in networks.values())
    edges = prefix_ids_with_graph(_union_edges(networks), "src", "dst").select(
        "src", "dst"
    )
    positions = join_lookups(
        _smooth_positions(nodes, edges, edge_count, seed, rounds),
        squares,
        before_shuffle=checkpoint,
    )

    cells_per_unit = _SPACING_FACTOR * sqrt("members") / RADIUS
    target_cell = hilbert_encode(
        *(floor(col("side") / 2 + col(axis) * cells_per_unit) for axis in _AXES)
    )
    resolved = apply_per_group(
        checkpoint(positions.withColumn("wish", target_cell).drop(*_AXES)),
        [COMPONENT],
        _resolve_cell_collisions,
    )
    cells = resolved.select(
        COMPANY, inline(array(hilbert_decode(col("first_cell") + col("cell"))))
    )
    output_cols = (
        GRAPH,
        col("account").alias(COMPANY),
        "degree",
        "in_largest",
        "is_central",
        *_AXES,
    )
    return _scale_to_panels(checkpoint(nodes.join(cells, COMPANY).select(*output_cols)))


def compute_edge_positions(
    networks: Mapping[str, Network], node_positions: DataFrame
) -> DataFrame:
    """Return each edge with its panel and the positions of both endpoints."""
    endpoints = Lookup.of(
        node_positions.select(*_PANEL_KEYS, COMPANY, *_AXES), GRAPH, COMPANY
    )
    src = endpoints.renamed({COMPANY: "src", "x": "src_x", "y": "src_y"})
    dst = endpoints.renamed(
        {COMPANY: "dst", "x": "dst_x", "y": "dst_y", "in_largest": "same_panel"}
    )
    return join_lookups(_union_edges(networks), src, dst).drop("same_panel")


def _union_edges(networks: Mapping[str, Network]) -> DataFrame:
    return union_with_label(
        {name: network.edges for name, network in networks.items()}, GRAPH
    )


def _allocate_component_squares(nodes: DataFrame) -> DataFrame:
    """Return each component's node count (``members``) and its square's ``side`` and panel offset (``first_cell``)."""
    sizes = nodes.select(
        COMPONENT, *_PANEL_KEYS, col("component_size").alias("members")
    ).distinct()
    side = F.pow(
        lit(2), floor(log2(2 * REACH * _SPACING_FACTOR * sqrt("members"))) + 1
    ).cast("long")

    def pack_squares(squares: DataFrame, panels: Groups) -> DataFrame:
        area = col("side") * col("side")
        return panels.with_total_before(
            squares, [desc("members"), COMPONENT], area, "first_cell"
        )

    return apply_per_group(
        sizes.withColumn("side", side), _PANEL_KEYS, pack_squares
    ).drop(*_PANEL_KEYS)


def _smooth_positions(
    nodes: DataFrame, edges: DataFrame, edge_count: int, seed: int, rounds: int
) -> DataFrame:
    """Compute each node's position relative to the centre of its component."""
    num_tasks = task_count(nodes.sparkSession, edge_count)
    max_edges = max_group_rows(nodes.sparkSession)
    sizes = nodes.groupBy(COMPONENT).agg((F.sum("degree") / 2).alias("edge_count"))
    large_components = HotKeyTable.of(
        sizes.where(col("edge_count") > max_edges), [COMPONENT]
    )
    task_id = (
        when(isnull("edge_count"), pmod(xxhash64(COMPONENT), num_tasks))
        .cast("int")
        .alias("task")
    )
    offsets = {
        f"own_{axis}": RADIUS * (xxhash64("account", lit(axis), lit(seed)) / 2.0**63)
        for axis in _AXES
    }
    initial_nodes = (
        large_components.attach_to(nodes)
        .withColumns(offsets)
        .select(COMPANY, COMPONENT, "degree", *offsets, task_id)
    )
    id_mapping = NodeIdMapping(initial_nodes, edge_count)
    graph = id_mapping.nodes.select(initial_nodes.columns), checkpoint(
        id_mapping.edges(edges, "task")
    )

    nodes_by_task, edges_by_task = (
        df.where(isnotnull("task")).repartitionById(num_tasks, "task").groupBy("task")
        for df in graph
    )
    positions = nodes_by_task.cogroup(edges_by_task).applyInArrow(
        lambda task_nodes, task_edges: smooth_in_task(task_nodes, task_edges, rounds),
        f"{COMPANY} long, {COMPONENT} string, x long, y long",
    )
    if large_components.size:
        large_subgraph = (df.where(isnull("task")).drop("task") for df in graph)
        positions = positions.unionByName(
            _smooth_distributed(*large_subgraph, large_components.size, rounds)
        )
    return restore_node_ids(id_mapping.with_names(positions))


def _smooth_distributed(
    nodes: DataFrame, edges: DataFrame, component_bytes: int, rounds: int
) -> DataFrame:
    """Compute node positions with distributed iterations, which support components of any size."""
    next_position = [
        compute_next_position(
            *map(col, (axis, f"around_{axis}", f"own_{axis}", "degree"))
        )
        for axis in _AXES
    ]
    with NeighbourSums.along(edges) as graph:
        nodes = graph.bucketed(nodes)
        state = _with_positions(nodes, *(col(f"own_{axis}") for axis in _AXES))
        for _ in range(rounds):
            neighbour_sums = graph.with_sums(
                _normalize_components(state, component_bytes),
                around_x=col("x"),
                around_y=col("y"),
            )
            neighbour_sums = neighbour_sums.join(
                nodes.drop(COMPONENT).hint("shuffle_hash"), COMPANY
            )
            state = graph.store(_with_positions(neighbour_sums, *next_position))
        return checkpoint(_normalize_components(state, component_bytes))


def _normalize_components(nodes: DataFrame, component_bytes: int) -> DataFrame:
    x, y = map(col, _AXES)
    stat_exprs = compute_shape_stats(x, y, lambda value: F.sum(value) / count("*"), F)
    component_stats = nodes.groupBy(COMPONENT).agg(
        *(expr.alias(name) for name, expr in stat_exprs.items())
    )
    nodes_with_stats = HotKeyTable(
        component_stats, [COMPONENT], 2 * component_bytes
    ).attach_to(nodes)
    return _with_positions(
        nodes_with_stats,
        *normalize_positions(x, y, {name: col(name) for name in stat_exprs}, F),
    )


def _with_positions(nodes: DataFrame, x: Column, y: Column) -> DataFrame:
    return nodes.select(
        COMPANY, COMPONENT, x.cast("long").alias("x"), y.cast("long").alias("y")
    )


def _resolve_cell_collisions(nodes: DataFrame, components: Groups) -> DataFrame:
    """Assign each node a unique ``cell`` near its target (``wish``) by averaging a forward and a backward shift."""
    ranked = components.with_total_before(nodes, ["wish", COMPANY], lit(1), "place")
    empty_before = col("wish") - col("place")
    ranked = components.with_largest_so_far(ranked, ["place"], empty_before, "forwards")
    ranked = components.with_largest_so_far(
        ranked, [desc("place")], -empty_before, "backwards"
    )
    mean_offset = shiftright(col("forwards") - col("backwards"), 1)
    empty_cells = col("side") * col("side") - col("members")
    return ranked.withColumn(
        "cell", col("place") + least(greatest(mean_offset, lit(0)), empty_cells)
    )


def _scale_to_panels(positions: DataFrame) -> DataFrame:
    centres = {axis: F.sum(axis) / count("*") for axis in _AXES}
    extent = greatest(
        *(
            F.abs(agg_fn(axis) - centres[axis])
            for axis in _AXES
            for agg_fn in (F.min, F.max)
        )
    )
    panel_stats = (
        positions.groupBy(*_PANEL_KEYS)
        .agg(extent, *centres.values())
        .toDF(*_PANEL_KEYS, "extent", "centre_x", "centre_y")
    )
    scaled = {
        axis: (col(axis) - col(f"centre_{axis}")) / col("extent") for axis in _AXES
    }
    return (
        join_hot_key_table(positions, panel_stats, _PANEL_KEYS)
        .withColumns(scaled)
        .select(positions.columns)
    )
