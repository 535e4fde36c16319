"""Iterative message passing over a graph without reshuffling its edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from paysift.columns import COMPANY
from paysift.graph.edges import NEIGHBOUR, symmetrize_edges
from paysift.session import max_group_rows, task_count
from paysift.skew.joins import Lookup, Salting


class Adjacency:
    """A symmetrized edge list, partitioned once and cached for the duration of a ``with`` block.

    Edges of high-degree nodes are salted across all partitions. Lost partitions are recomputed from ``edges``.
    ``carried`` names the edge attribute columns to include in each message.
    """

    def __init__(self, edges: DataFrame, edge_count: int, *carried: str):
        spark = edges.sparkSession
        arcs = symmetrize_edges(edges, *carried)
        self._columns = arcs.columns
        may_be_skewed = edge_count > max_group_rows(spark)
        [self._salting] = (
            Salting.plan(arcs, [COMPANY])
            if may_be_skewed
            else [Salting([COMPANY], hot=None)]
        )
        salted = self._salting.spread(arcs, F.hash(COMPANY, NEIGHBOUR))
        self._arcs = salted.repartition(
            task_count(spark, 2 * edge_count), *self._salting.join_keys
        )

    def __enter__(self) -> Adjacency:
        self._arcs.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._arcs.unpersist()

    def send(self, values: Lookup) -> DataFrame:
        """Send each node's row in ``values`` to all its neighbours, with ``company_id`` set to the receiver."""
        if values.fits_broadcast:
            # Joining on the neighbour column leaves the messages already partitioned by receiver.
            senders = broadcast(values.table.withColumnRenamed(COMPANY, NEIGHBOUR))
            return (
                self._arcs.select(self._columns)
                .join(senders, NEIGHBOUR)
                .drop(NEIGHBOUR)
            )
        messages = self._salting.join(
            self._arcs, values.table, "inner", strategy="shuffle_hash"
        )
        return messages.drop(COMPANY).withColumnRenamed(NEIGHBOUR, COMPANY)

    def with_sums(self, nodes: Lookup, **terms: Column) -> DataFrame:
        """Add a column to ``nodes`` for each expression in ``terms``, summed over the node's neighbours."""
        sums = (
            self.send(nodes)
            .groupBy(COMPANY)
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        )
        if nodes.fits_broadcast:
            return sums.join(broadcast(nodes.table), COMPANY)
        return nodes.table.join(sums.hint("shuffle_hash"), COMPANY)
