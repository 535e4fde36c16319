"""Iterative sums over each node's neighbours, without reshuffling the edges or the nodes.

Both are bucketed identically, so their joins need no shuffle. Each iteration shuffles only sums and numeric node ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from paysift.columns import COMPANY
from paysift.graph.edges import NEIGHBOUR, symmetrize_edges
from paysift.graph.parcels import MESSAGE_SCHEMA, packed_sums, unpacked_sums
from paysift.session import max_group_rows, task_count
from paysift.skew.hot_keys import HotKeyTable, find_hot_keys
from paysift.sources.buckets import staged_in_buckets
from paysift.sources.workspace import checkpoint_and_count


class NeighbourSums:
    """Symmetrized edges bucketed by source node. Edges from hubs are bucketed by destination instead, to avoid skew."""

    def __init__(self, edges: DataFrame, exit_stack: ExitStack, *carried: str):
        spark, (edges, edge_count) = edges.sparkSession, checkpoint_and_count(edges)
        self._stored = exit_stack
        self._buckets = task_count(spark, 2 * edge_count)
        arcs = symmetrize_edges(edges, *carried)
        [self._hubs] = (
            find_hot_keys(arcs, [COMPANY])
            if edge_count > max_group_rows(spark)
            else [None]
        )
        if self._hubs:
            arcs, hub_arcs = self._hubs.split(arcs)
            self._from_hubs = self.bucketed(hub_arcs, NEIGHBOUR)
        self._arcs = self.bucketed(arcs)

    @classmethod
    @contextmanager
    def along(cls, edges: DataFrame, *carried: str) -> Iterator[NeighbourSums]:
        """Yield an instance whose staged tables are removed on exit. Terms may use the ``carried`` edge columns."""
        with ExitStack() as exit_stack:
            yield cls(edges, exit_stack, *carried)

    def bucketed(self, table: DataFrame, key: str = COMPANY) -> DataFrame:
        """Repartition ``table`` by ``key`` and stage it as a bucketed table."""
        return self.store(table.repartition(self._buckets, key), key)

    def store(self, table: DataFrame, key: str = COMPANY) -> DataFrame:
        """Stage a table whose partitions already match the buckets, such as the result of ``with_sums``."""
        return self._stored.enter_context(
            staged_in_buckets(table, key, COMPANY, self._buckets)
        )

    def with_sums(self, nodes: DataFrame, **terms: Column) -> DataFrame:
        """Sum ``terms`` over each node's neighbours and add the results to the bucketed ``nodes``."""
        sums = (
            self._received(nodes, **terms)
            .groupBy(COMPANY)
            .agg(*(F.sum(name).alias(name) for name in terms))
        )
        return nodes.join(
            sums.repartition(self._buckets, COMPANY).hint("shuffle_hash"), COMPANY
        )

    def with_product(self, nodes: DataFrame, term: Column) -> DataFrame:
        """Like ``with_sums`` for one non-null double. The sums are shuffled as compressed messages, then staged."""
        # Use Spark's bucketing hash so that each task receives the messages for one bucket.
        bucket_id = pmod(F.hash(COMPANY), self._buckets).alias("block")
        terms = self._received(nodes, term=term).select(
            col(COMPANY).alias("node"), "term", bucket_id
        )
        messages = terms.mapInArrow(packed_sums, MESSAGE_SCHEMA).repartitionById(
            self._buckets, "block"
        )
        sums = messages.mapInArrow(unpacked_sums, terms.drop("block").schema).toDF(
            COMPANY, "product"
        )
        return nodes.join(self.store(sums).hint("shuffle_hash"), COMPANY)

    def _received(self, nodes: DataFrame, **terms: Column) -> DataFrame:
        contributions = self._arcs.join(nodes.hint("shuffle_hash"), COMPANY)
        if self._hubs:
            hubs = HotKeyTable(
                self._hubs.split(nodes)[1],
                [COMPANY],
                self._hubs.hashes.size * len(nodes.columns),
            )
            contributions = contributions.unionByName(
                hubs.attach_to(self._from_hubs, "inner")
            )
        return contributions.select(
            col(NEIGHBOUR).alias(COMPANY),
            *(term.alias(name) for name, term in terms.items()),
        )
