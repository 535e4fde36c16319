"""A graph split into connected components. In the fraud graph, each component is a candidate ring."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, min_by, struct

from paysift.columns import COMPANY
from paysift.functions.numeric import as_flag
from paysift.graph.components import COMPONENT, connected_components
from paysift.graph.edges import compute_degrees
from paysift.graph.eigenvector import (
    MAX_STEPS,
    eigenvector_centrality,
    small_ring_centrality,
)
from paysift.session import max_group_rows, task_count
from paysift.skew.groups import Groups, apply_per_group
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint, checkpoint_and_count


class Network:
    """A graph's checkpointed ``edges`` and ``nodes``. Each node has a ``degree`` and a ``component_id``.

    Components are identified by their smallest node id and ranked from 1 by descending size, then by id.
    """

    def __init__(self, edges: DataFrame):
        spark, (self.edges, self.edge_count) = edges.sparkSession, checkpoint_and_count(
            edges
        )
        num_blocks = (
            1
            if self.edge_count <= max_group_rows(spark)
            else task_count(spark, self.edge_count)
        )
        labels = connected_components(self.edges, num_blocks)
        self.nodes = checkpoint(compute_degrees(self.edges).join(labels, COMPANY))

    def components(self) -> DataFrame:
        """Return the ``node_count`` and ``edge_count`` of each component."""
        return self._sizes.table

    def component_sizes(self) -> DataFrame:
        """Return ``components`` with a ``size_rank`` column added."""

        def add_size_rank(components: DataFrame, whole_graph: Groups) -> DataFrame:
            return whole_graph.with_position(
                components, _component_size_order(), "size_rank"
            )

        return apply_per_group(self.components(), [], add_size_rank)

    def component(self, rank: int) -> Component:
        """Return the component with the given size rank, or an empty component if there is none."""
        if rank < 1:
            raise ValueError("Size ranks start at 1.")
        row = (
            self.components().orderBy(_component_size_order()).offset(rank - 1).first()
        )
        return Component(self, *(row or (None, 0, 0)))

    def with_component(self, df: DataFrame, node_col: str) -> DataFrame:
        """Add the ``component_id`` of the node in ``node_col``."""
        return join_lookups(
            df,
            Lookup.of(
                self.nodes.select(col(COMPANY).alias(node_col), COMPONENT), node_col
            ),
        )

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add the ``node_count`` and ``edge_count`` of each row's ``component_id``."""
        return join_lookups(df, self._sizes, before_shuffle=checkpoint)

    def edges_by_size(self) -> tuple[DataFrame, DataFrame]:
        """Split the edges, with their ``component_id``, into those whose component fits in one task and the rest."""
        edges_with_sizes = checkpoint(
            self.with_sizes(self.with_component(self.edges, "src"))
        )
        fits_in_task = col("edge_count") <= max_group_rows(self.edges.sparkSession)
        return edges_with_sizes.where(fits_in_task), edges_with_sizes.where(
            ~fits_in_task
        )

    def eigenvector_centrality(self, max_steps: int = MAX_STEPS) -> DataFrame:
        """Compute each node's eigenvector centrality within its component; see ``paysift.graph.eigenvector``."""
        small_ring_edges, large_ring_edges = self.edges_by_size()
        return small_ring_centrality(small_ring_edges, max_steps).union(
            eigenvector_centrality(large_ring_edges, max_steps)
        )

    def split_nodes(self) -> DataFrame:
        """Return the nodes with an ``in_largest`` flag for members of the largest component."""
        return self.nodes.withColumn(
            "in_largest", as_flag(col(COMPONENT) == self.component(1).id)
        )

    def node_table(self) -> DataFrame:
        """Return the nodes with the attributes needed for visualization.

        ``is_central`` flags the highest-degree node in the largest component and the highest-degree node outside it.
        """
        nodes = self.split_nodes()
        central_ids = [
            row.hub
            for row in nodes.groupBy("in_largest")
            .agg(highest_degree_node().alias("hub"))
            .collect()
        ]
        is_central = as_flag(col(COMPANY).isin(central_ids)).alias("is_central")
        size = col("node_count").alias("component_size")
        return join_lookups(nodes, self._sizes).select(
            *self.nodes.columns, size, "in_largest", is_central
        )

    @cached_property
    def _sizes(self) -> Lookup:
        counts = count("*").alias("node_count"), (F.sum("degree") / 2).cast(
            "long"
        ).alias("edge_count")
        return Lookup.of(self.nodes.groupBy(COMPONENT).agg(*counts), COMPONENT)


class Component:
    """One connected component of a ``Network``."""

    def __init__(
        self,
        network: Network,
        component_id: str | None,
        node_count: int,
        edge_count: int,
    ):
        self.id = component_id
        self.node_count = node_count
        self.edge_count = edge_count
        self.nodes = network.nodes.where(col(COMPONENT) == component_id)
        self._network = network

    def rows_of_members(self, df: DataFrame, node_col: str) -> DataFrame:
        """Filter ``df`` to rows whose ``node_col`` is in this component, and prepend a ``component_id`` column."""
        members = Lookup.of(self.nodes.select(col(COMPANY).alias(node_col)), node_col)
        component_id = lit(self.id).cast("string").alias(COMPONENT)
        return join_lookups(df, members, how="left_semi").select(component_id, "*")

    def edges(self) -> DataFrame:
        """Return this component's edges, with ``component_id`` as the first column."""
        return self.rows_of_members(self._network.edges, "src")

    def degree_centrality(self) -> DataFrame:
        """Return each member's degree and the fraction of the other members that it trades with."""
        centrality = col("degree") / (self.node_count - 1)
        return self.nodes.select(
            COMPANY, "degree", centrality.alias("degree_centrality")
        )

    def eigenvector_centrality(self, max_steps: int = MAX_STEPS) -> DataFrame:
        """Compute each member's eigenvector centrality; see ``paysift.graph.eigenvector``."""
        if self.edge_count <= max_group_rows(self.nodes.sparkSession):
            return small_ring_centrality(self.edges(), max_steps)
        return eigenvector_centrality(self._network.edges, max_steps, self.nodes)


def highest_degree_node() -> Column:
    """Return an aggregate expression for the id of the highest-degree node. Ties go to the smallest id."""
    return min_by(COMPANY, struct(-col("degree"), COMPANY))


def _component_size_order() -> list[Column]:
    return [desc("node_count"), asc(COMPONENT)]
