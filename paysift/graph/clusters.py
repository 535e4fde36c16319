"""Agglomerative clustering of a large network into dense clusters that are small enough to investigate.

Each node starts as a singleton, and clusters repeatedly merge with their nearest neighbour. A merge is allowed only
if the edge density between the two exceeds ``min_density``. This is the constant Potts model of Traag et al. (2011);
unlike modularity, it finds the same rings regardless of the size of the rest of the graph.

A cluster that cannot merge with any neighbour cannot merge with a union of them either. It is marked final and
excluded from later iterations along with its edges, so each iteration processes less data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from paysift.columns import COMPANY
from paysift.graph.edges import compute_degrees, symmetrize_edges
from paysift.graph.rings import with_risk_flags
from paysift.operators.frames import union_all
from paysift.session import run_concurrently
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import (
    checkpoint,
    checkpoint_measuring,
    estimate_size_in_bytes,
)

CLUSTER = "cluster_id"

# Defer a merge if the target has a neighbour over this many times closer, so rings form before bridges are merged.
_PATIENCE = 4


@dataclass(frozen=True)
class ClusterLimits:
    """The maximum size of a cluster and the edge density it must exceed."""

    max_size: int = 50
    min_density: float = 0.05

    def allow(self, other_size: Column) -> Column:
        """Check whether clusters of ``size`` and ``other_size`` nodes, connected by ``weight`` edges, may merge."""
        size, weight = col("size"), col("weight")
        return (size + other_size <= self.max_size) & (
            weight > self.min_density * (size * other_size)
        )


DEFAULT_LIMITS = ClusterLimits()


def find_suspicious_clusters(
    edges: DataFrame, companies: DataFrame, limits: ClusterLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Run ``find_dense_clusters`` and add member risk flags and per-cluster counts of flagged and unregistered members.

    ``closed_loops`` counts the edges beyond those of a spanning tree. It is 0 for a hub and its customers, which
    distinguishes them from real rings.
    """
    cluster_window = Window.partitionBy(CLUSTER)
    counts = {
        "flagged_members": F.sum("is_flagged").over(cluster_window),
        "unregistered_members": F.sum(1 - col("is_registered")).over(cluster_window),
        "closed_loops": col("internal_edges") - col("cluster_size") + 1,
    }
    return with_risk_flags(find_dense_clusters(edges, limits), companies).withColumns(
        counts
    )


def find_dense_clusters(
    edges: DataFrame, limits: ClusterLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each node with its cluster id (the smallest member id) and the cluster's edge statistics.

    Each cluster is connected and satisfies ``limits``, and no further merges are possible. A node that cannot join
    any cluster, such as one of a hub's many customers, remains a singleton.
    """
    edges = checkpoint(edges)
    # One row per cluster, with a bounded member array and the sum of member degrees (its volume).
    singletons = compute_degrees(edges).select(
        COMPANY, array(COMPANY), "degree", lit(False)
    )
    clusters, cluster_stats = _stored(
        singletons.toDF("cluster", "members", "volume", "is_final")
    )
    links = (
        symmetrize_edges(edges).toDF("cluster", "other").withColumn("weight", lit(1))
    )
    final_clusters = []
    while (
        targets := Lookup.of(
            _select_merge_targets(links, cluster_stats, limits), "cluster"
        )
    ).size:
        assignments = Lookup.of(_resolve_merges(targets, limits), "cluster")
        final_clusters.append(clusters.where("is_final"))
        merge_jobs = {
            "clusters": partial(
                _stored, _merge_clusters(clusters.where("NOT is_final"), assignments)
            ),
            "links": partial(checkpoint, _merge_links(links, assignments)),
        }
        (clusters, cluster_stats), links = run_concurrently(
            edges.sparkSession, merge_jobs
        ).values()
    return _build_cluster_members(union_all([*final_clusters, clusters]), edges)


def _stored(clusters: DataFrame) -> tuple[DataFrame, Lookup]:
    """Checkpoint the clusters. Return the checkpoint and a size and volume lookup over its non-final clusters."""
    with_size = clusters.withColumn("size", F.size("members"))
    stats_columns = ["cluster", "size", "volume"]
    checkpointed, metrics = checkpoint_measuring(
        with_size, bytes=estimate_size_in_bytes(with_size.select(stats_columns))
    )
    return checkpointed, Lookup(
        checkpointed.where("NOT is_final").select(stats_columns),
        ("cluster",),
        metrics["bytes"],
    )


def _select_merge_targets(
    links: DataFrame, cluster_stats: Lookup, limits: ClusterLimits
) -> DataFrame:
    """Select each cluster's target (``other``): the eligible neighbour sharing the most edges relative to volume."""
    other_stats = cluster_stats.renamed(
        {"cluster": "other", "size": "other_size", "volume": "other_volume"}
    )
    # The distance is symmetric, so the only cycles among merge targets are mutual pairs.
    pair_key = "least(cluster, other), greatest(cluster, other)"
    distance = f"struct(double(volume) * other_volume / weight AS looseness, xxhash64({pair_key}), {pair_key})"
    nearest = expr(
        f"min(struct({distance} AS distance, other, size, other_size, weight)) AS choice"
    )
    candidates = join_lookups(links, cluster_stats, other_stats).where(
        limits.allow(col("other_size"))
    )
    return (
        candidates.groupBy("cluster", "volume")
        .agg(nearest)
        .select("cluster", "volume", "choice.*")
    )


def _resolve_merges(targets: Lookup, limits: ClusterLimits) -> DataFrame:
    """Set ``moved_to`` for each cluster in ``targets`` to its merge target, or to itself if the merge is deferred.

    In a mutual pair, only the request from the cluster with the smaller volume (then id) counts, so the requests form
    a forest. Its leaves are merged, nearest first, while the limits allow.
    """
    target_stats = targets.table.selectExpr(
        "cluster AS other", "volume AS other_volume", "distance AS other_distance"
    )
    requests = (
        join_lookups(targets.table, Lookup(target_stats, ("other",), targets.size))
        .where(f"distance.looseness <= {_PATIENCE} * other_distance.looseness")
        .where(
            "distance != other_distance OR volume < other_volume OR (volume = other_volume AND cluster < other)"
        )
    )
    target_window = Window.partitionBy("other").orderBy("distance")
    size_before_merge = (
        col("other_size") + F.sum("size").over(target_window) - col("size")
    )
    decisions = (
        requests.join(
            requests.selectExpr("other AS cluster").distinct(), "cluster", "left_anti"
        )
        # No more could fit in the target, and Spark applies this limit before the shuffle. The rest retry next round.
        .withColumn("place", row_number().over(target_window))
        .where(col("place") < limits.max_size)
        .select(
            "cluster",
            when(limits.allow(size_before_merge), col("other")).alias("moved_to"),
        )
    )
    assignments = targets.table.select("cluster").join(decisions, "cluster", "left")
    return assignments.withColumn("moved_to", coalesce("moved_to", "cluster"))


def _merge_clusters(clusters: DataFrame, assignments: Lookup) -> DataFrame:
    return (
        join_lookups(clusters, assignments)
        .groupBy(
            coalesce("moved_to", "cluster").alias("cluster"),
            isnull("moved_to").alias("is_final"),
        )
        .agg(
            flatten(collect_list("members")).alias("members"),
            F.sum("volume").alias("volume"),
        )
    )


def _merge_links(links: DataFrame, assignments: Lookup) -> DataFrame:
    other_assignments = assignments.renamed(
        {"cluster": "other", "moved_to": "other_moved_to"}
    )
    external_links = join_lookups(
        links, assignments, other_assignments, how="inner"
    ).where("moved_to != other_moved_to")
    return (
        external_links.groupBy("moved_to", "other_moved_to")
        .sum("weight")
        .toDF(*links.columns)
    )


def _build_cluster_members(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    exploded = clusters.select(
        explode("members").alias(COMPANY),
        array_min("members").alias(CLUSTER),
        F.size("members").cast("long").alias("cluster_size"),
        "volume",
    )
    members = Lookup.of(exploded, COMPANY)
    cluster_ids = Lookup(
        members.table.select(COMPANY, CLUSTER), members.keys, members.size
    )
    labelled_edges = join_lookups(
        edges,
        cluster_ids.renamed({COMPANY: "src"}),
        cluster_ids.renamed({COMPANY: "dst", CLUSTER: "far_cluster"}),
    )
    internal_edge_counts = (
        labelled_edges.where(col(CLUSTER) == col("far_cluster"))
        .groupBy(CLUSTER)
        .count()
    )

    size = col("cluster_size")
    internal_count = zeroifnull("count")
    return members.table.join(internal_edge_counts, CLUSTER, "left").select(
        COMPANY,
        CLUSTER,
        size,
        internal_count.alias("internal_edges"),
        (col("volume") - 2 * internal_count).alias("external_edges"),
        zeroifnull(try_divide(2 * internal_count, size * (size - 1))).alias("density"),
    )
