"""Maps node ids to compact integers, so iterative algorithms do not shuffle the same strings in every iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from paysift.columns import COMPANY
from paysift.session import task_count
from paysift.skew.joins import Lookup, join_lookups

NAME = "node_name"


class NodeIdMapping:
    """Materialized ``nodes`` with an integer surrogate id in ``company_id`` and the original id in ``node_name``.

    Surrogate ids are assigned by a hash of the original ids, so their order is independent of the graph structure.
    """

    def __init__(self, nodes: DataFrame, edge_count: int):
        num_tasks = task_count(nodes.sparkSession, edge_count)
        id_hash = xxhash64(NAME)
        nodes_with_task = nodes.withColumnRenamed(COMPANY, NAME).withColumn(
            "_task", pmod(id_hash, num_tasks).cast("int")
        )
        row_number = (
            F.row_number()
            .over(Window.partitionBy("_task").orderBy(id_hash, NAME))
            .cast("long")
        )
        mapped_nodes = nodes_with_task.repartitionById(num_tasks, "_task").withColumn(
            COMPANY, row_number * num_tasks + col("_task")
        )
        self._numbers = Lookup.of(mapped_nodes.drop("_task"), NAME)
        self.nodes = self._numbers.table

    def edges(self, edges: DataFrame, *src_cols: str) -> DataFrame:
        """Replace ``src`` and ``dst`` with surrogate ids, and add ``src_cols`` from the source node."""

        def build_id_lookup(endpoint: str, *extra_cols: str) -> Lookup:
            lookup_df = self.nodes.select(NAME, COMPANY, *extra_cols).toDF(
                endpoint, f"{endpoint}_number", *extra_cols
            )
            return Lookup(lookup_df, (endpoint,), self._numbers.size)

        mapped_edges = join_lookups(
            edges,
            build_id_lookup("dst"),
            build_id_lookup("src", *src_cols),
            how="inner",
        ).drop("src", "dst")
        return mapped_edges.withColumnsRenamed(
            {"src_number": "src", "dst_number": "dst"}
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add the original id as ``node_name`` to a DataFrame with one row per surrogate id."""
        return df.join(self.nodes.select(COMPANY, NAME).hint("merge"), COMPANY)


def restore_node_ids(df: DataFrame) -> DataFrame:
    """Replace each surrogate id with the original id from ``node_name``."""
    return df.withColumn(COMPANY, col(NAME)).drop(NAME)
