"""Compare shortest paths computed by graph contraction with a brute-force search from each source."""

from itertools import combinations, pairwise
from math import log2
from unittest.mock import patch

from paysift.graph.contraction import compute_shortest_paths
from paysift.graph.distances import distances_from
from paysift.session import GROUP_ROWS_SETTING, session_settings
from paysift.sources import workspace
from tests.helpers import companies, company, collect_sorted_rows
from tests.test_graph import (
    build_adjacency,
    graph,
    names,
    random_pairs,
    compute_hop_distances,
)


def brute_force_routes(
    edges, source_labels: dict[str, str]
) -> list[tuple[str, int, str]]:
    adjacency, shortest = build_adjacency(edges), {}
    for source, label in source_labels.items():
        for node, hops in compute_hop_distances(adjacency, source).items():
            shortest[node] = min(shortest.get(node, (hops, label)), (hops, label))
    return sorted((node, *route) for node, route in shortest.items())


def collect_shortest_routes(spark, edges, source_labels: dict[str, str]) -> list[tuple]:
    sources_df = spark.createDataFrame(
        list(source_labels.items()), "company_id string, nearest_id string"
    )
    return collect_sorted_rows(compute_shortest_paths(graph(spark, edges), sources_df))


def test_long_chain_with_leaves_takes_logarithmic_steps(spark):
    chain = names("n", 1000)
    edges = [*pairwise(chain), *((node, f"twig of {node}") for node in chain[::7])]
    checkpoint_patch = patch.object(workspace, "checkpoint", wraps=workspace.checkpoint)
    with session_settings(
        spark, {GROUP_ROWS_SETTING: "1000"}
    ), checkpoint_patch as checkpoint_spy:
        actual = collect_sorted_rows(
            distances_from(graph(spark, edges), companies(spark, [company(chain[0])]))
        )
    assert actual == brute_force_routes(edges, {chain[0]: chain[0]})
    assert checkpoint_spy.call_count <= 9 * log2(len(chain))


def test_handles_ties_detours_cycles_and_unreachable_components(spark):
    tie = pairwise(["left", *names("t", 9), "\U0001f600"])
    # The detour contracts to one edge, so its candidate distance reaches "h" before the shorter path via the cliques.
    detour = [
        *combinations(["left", *"abc"], 2),
        *combinations("cdef", 2),
        *combinations("fghi", 2),
    ]
    detour += pairwise(["left", *names("d", 12), "h", ""])
    unreachable_cycle = pairwise([*names("x", 6), "x0000"])
    edges = [*tie, *detour, *unreachable_cycle, *random_pairs(60, 70)]
    source_labels = {
        "left": "\U0001f600",
        "\U0001f600": "￮",
        "n0001": "b",
        "n0002": "a",
        "no edges": "c",
    }
    assert collect_shortest_routes(spark, edges, source_labels) == brute_force_routes(
        edges, source_labels
    )


def test_paths_through_salted_hub_survive_executor_loss(
    spark, large_scale_plans, executors_keep_dying
):
    edges = [
        *pairwise(["start", "between", "hub"]),
        *(("hub", leaf) for leaf in names("n", 30)),
    ]
    assert collect_shortest_routes(spark, edges, {"start": "s"}) == brute_force_routes(
        edges, {"start": "s"}
    )


def test_handles_empty_edges_or_sources(spark):
    assert collect_shortest_routes(spark, [], {"a": "s"}) == [("a", 0, "s")]
    assert collect_shortest_routes(spark, ["ab"], {}) == []
