"""Test colour refinement against a brute-force reference that recolours every node in every round."""

from collections import Counter
from itertools import pairwise

from paysift.graph import refinement
from tests.helpers import collect_sorted_rows
from tests.test_graph import (
    build_adjacency,
    names,
    random_pairs,
    ranked_components,
    make_two_hub_edges,
)


def brute_force_classes(pairs) -> list[tuple]:
    adjacency, rows = build_adjacency(pairs), []
    for members in ranked_components(pairs):
        colours, prev_colours, rounds = dict.fromkeys(members, members[0]), None, 0
        while colours != prev_colours:
            representatives = {}
            signatures = {
                node: (colours[node], *sorted(map(colours.get, adjacency[node])))
                for node in members
            }
            colours, prev_colours, rounds = (
                {
                    node: representatives.setdefault(signatures[node], node)
                    for node in members
                },
                colours,
                rounds + 1,
            )
        class_sizes = Counter(colours.values())
        rows += [
            (node, colour, class_sizes[colour], rounds)
            for node, colour in colours.items()
        ]
    return sorted(rows)


def test_pruning_converged_nodes_preserves_colour_classes(spark, monkeypatch):
    path_edges = [
        pair
        for path in (names("s", 7), names("t", 7), names("u", 8))
        for pair in pairwise(["hub", *path])
    ]
    core_edges = [
        *random_pairs(1500, 4000),
        *(("hub", node) for node in [*names("n", 20), *names("leaf", 500)]),
    ]
    pairs = {
        tuple(sorted(pair))
        for pair in [
            *core_edges,
            *path_edges,
            *make_two_hub_edges(3, 3, 4),
            "XY",
            *pairwise("ABCDEF"),
            "CG",
        ]
    }
    component_ids = {
        node: members[0] for members in ranked_components(pairs) for node in members
    }
    edges = spark.createDataFrame(
        [(component_ids[pair[0]], *pair) for pair in pairs],
        ["component_id", "src", "dst"],
    )
    recoloured_dfs = []
    stored_copy = refinement.stored_copy

    def spy_stored_copy(df, label):
        recoloured_dfs.append(stored_copy(df, label))
        return recoloured_dfs[-1]

    monkeypatch.setattr(refinement, "stored_copy", spy_stored_copy)
    monkeypatch.setattr(refinement, "_ROUNDS_PER_TABLE", 3)
    assert collect_sorted_rows(
        refinement.compute_equitable_partition(edges)
    ) == brute_force_classes(pairs)
    assert (
        recoloured_dfs[0].count()
        == len(component_ids)
        > 50 * recoloured_dfs[-2].count()
    )
