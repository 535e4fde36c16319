"""Connected components that scale to long chains and high-degree nodes.

Nodes are hash-partitioned into blocks, and each links to a node with a smaller id in its component. In each iteration,
every block merges its local links and repoints them to smaller ids, so a chain converges in a number of iterations
roughly logarithmic in its length. An iteration costs one shuffle and no joins.

Nodes point to their component's smallest node within their own block, and only that node points outside the block.
This limits every node to one or two incoming links per block, even the root of a giant component. The approach follows
Park et al., "Partition Aware Connected Component Computation in Distributed Systems" (2016).

Every iteration shuffles one link per node, so links are sent as compressed messages (``paysift.graph.parcels``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from paysift.columns import COMPANY
from paysift.graph.in_task import (
    first_parcels,
    next_parcels,
    relink_block,
    roots_at_home,
)
from paysift.graph.parcels import MESSAGE_SCHEMA
from paysift.sources.workspace import checkpoint_measuring

COMPONENT = "component_id"

_COUNTED_PARCELS = f"{MESSAGE_SCHEMA}, new_links long"
_PASSES_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame, blocks: int) -> DataFrame:
    """Label each node with the smallest id in its component. Ids may be strings or integers.

    ``blocks`` is the number of partitions. Each task holds roughly ``1 / blocks`` of the graph.
    """

    def get_block_id(*columns: str) -> Column:
        return pmod(xxhash64(*columns), blocks).cast("int")

    # A link is a candidate until the block that owns the node makes it the node's only parent (``is_adopted``).
    candidate_links = edges.select("dst", "src", lit(False)).toDF(
        "node", "target", "is_adopted"
    )
    candidate_links = candidate_links.withColumns(
        {f"{side}_home": get_block_id(side) for side in ("node", "target")}
    )
    label_schema = "node {id}, root {id}".format(id=dict(edges.dtypes)["src"])
    if blocks == 1:
        single_block = candidate_links.repartitionById(1, "node_home").groupBy(
            "node_home"
        )
        roots = single_block.applyInArrow(
            lambda links: relink_block(0, links).select(["node", "root"]), label_schema
        )
        return roots.toDF(COMPANY, COMPONENT)

    # Start from the existing partitioning, which spreads a high-degree node's edges across all tasks.
    messages = candidate_links.mapInArrow(first_parcels, _COUNTED_PARCELS)
    while True:
        for _ in range(_PASSES_PER_CHECKPOINT):
            messages_by_block = messages.repartitionById(blocks, "block").groupBy(
                "block"
            )
            messages = messages_by_block.applyInArrow(next_parcels, _COUNTED_PARCELS)
        messages, metrics = checkpoint_measuring(messages, new_links=F.sum("new_links"))
        if not metrics["new_links"]:
            return messages.mapInArrow(roots_at_home, label_schema).toDF(
                COMPANY, COMPONENT
            )
