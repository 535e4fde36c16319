"""Tests for the graph algorithms against brute-force reference implementations."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from paysift.graph import components, rings
from paysift.graph.circles import circles
from paysift.graph.clusters import ClusterLimits, find_dense_clusters
from paysift.graph.distances import distances_from
from paysift.graph.edges import trade_edges
from paysift.graph.eigenvector import eigenvector_centrality, small_ring_centrality
from paysift.graph.lanczos import NotConverged
from paysift.graph.network import Network
from paysift.graph.refinement import compute_equitable_partition, build_quotient_edges
from paysift.plans import networks, networks_sql
from paysift.queries import graphs, graphs_sql
from paysift.session import GROUP_ROWS_SETTING, session_settings
from paysift.sources.workspace import checkpoint_measuring
from tests.helpers import (
    companies,
    company,
    counting_jobs,
    sum_operator_metric,
    payment,
    payments,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


def graph(spark, pairs):
    return trade_edges(payments(spark, [payment(*pair) for pair in pairs]))


def names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i:04d}" for i in range(count)]


def random_pairs(num_nodes: int, num_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(num_nodes)
    return [tuple(rng.sample(names("n", num_nodes), 2)) for _ in range(num_edges)]


def build_adjacency(pairs) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for left, right in pairs:
        adjacency[left].add(right)
        adjacency[right].add(left)
    return adjacency


def compute_hop_distances(adjacency, source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def ranked_components(pairs) -> list[list[str]]:
    adjacency = build_adjacency(pairs)
    component_members = []
    visited = set()
    for node in list(adjacency):
        if node not in visited:
            component_members.append(sorted(compute_hop_distances(adjacency, node)))
            visited.update(component_members[-1])
    return sorted(component_members, key=lambda members: (-len(members), members[0]))


def compute_exact_centrality(pairs, rank: int = 1) -> dict[str, float]:
    members = ranked_components(pairs)[rank - 1]
    adjacency = build_adjacency(pairs)
    matrix = np.array(
        [[other in adjacency[node] for other in members] for node in members],
        dtype=float,
    )
    return dict(
        zip(members, np.abs(np.linalg.eigh(matrix).eigenvectors[:, -1]), strict=True)
    )


def query_pairs(sql: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(sql, data_dir))


def test_duplicate_and_reversed_payments_produce_one_edge(spark):
    assert collect_sorted_rows(graph(spark, ["AB", "AB", "BA", "CC", ("A", None)])) == [
        ("A", "B")
    ]


@pytest.mark.parametrize(
    ("pairs", "blocks"),
    [
        (random_pairs(900, 600), 7),
        (random_pairs(900, 600), 1),
        ([("zz", leaf) for leaf in names("n", 500)], 5),
        (
            [
                ("\U0001f600", "\uffee"),
                ("", "\u00e9"),
                ("e\u0301", "\u00e9"),
                ("a", "a "),
                ("A", "B"),
            ],
            3,
        ),
    ],
    ids=["many components", "one block", "hub with the largest id", "odd ids"],
)
def test_component_id_is_min_member_id(spark, pairs, blocks):
    expected = sorted(
        (node, members[0]) for members in ranked_components(pairs) for node in members
    )
    assert (
        collect_sorted_rows(
            components.connected_components(graph(spark, pairs), blocks)
        )
        == expected
    )


@pytest.mark.parametrize(
    "chain", [names("n", 3000), random.Random(1).sample(names("n", 3000), 3000)]
)
def test_connected_components_needs_few_checkpoints_on_long_chain(
    spark, monkeypatch, chain
):
    checkpoints = []
    original_checkpoint = components.checkpoint_measuring

    def checkpoint_spy(df, **metrics):
        checkpoints.append(df)
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(components, "checkpoint_measuring", checkpoint_spy)
    labels = components.connected_components(graph(spark, pairwise(chain)), blocks=6)
    assert collect_sorted_rows(labels) == [(node, "n0000") for node in sorted(chain)]
    assert len(checkpoints) <= 5


@pytest.mark.parametrize(
    "pairs",
    [
        [("hub", leaf) for leaf in "abcd"],
        list(pairwise(names("n", 25))),
        [
            *combinations("abcde", 2),
            *pairwise("efghi"),
            *combinations("ijklm", 2),
            "mn",
        ],
    ],
    ids=["star", "chain", "two almost equal cliques"],
)
def test_centrality_matches_principal_eigenvector(spark, pairs):
    scores = dict(collect_sorted_rows(eigenvector_centrality(graph(spark, pairs))))
    assert scores == pytest.approx(compute_exact_centrality(pairs), abs=1e-4)


def test_centrality_with_salted_hub(spark, large_scale_plans):
    pairs = random_pairs(60, 90) + [("hub", node) for node in names("n", 60)]
    scores = dict(collect_sorted_rows(eigenvector_centrality(graph(spark, pairs))))
    assert scores == pytest.approx(compute_exact_centrality(pairs), abs=1e-4)


def make_two_hub_edges(
    num_leaves_a: int, num_leaves_b: int, num_path_nodes: int
) -> list[tuple[str, str]]:
    leaf_edges = [("hubA", leaf) for leaf in names("a", num_leaves_a)] + [
        ("hubB", leaf) for leaf in names("b", num_leaves_b)
    ]
    return [*leaf_edges, *pairwise(["hubA", *names("m", num_path_nodes), "hubB"])]


@pytest.mark.parametrize("task_rows", ["200000", "9000"], ids=["in one task", "spread"])
def test_slightly_larger_hub_dominates_after_solver_restart(spark, task_rows):
    with session_settings(spark, {GROUP_ROWS_SETTING: task_rows}):
        scores = dict(
            collect_sorted_rows(
                Network(graph(spark, make_two_hub_edges(5000, 5001, 3)))
                .component(1)
                .eigenvector_centrality()
            )
        )
    assert (scores["hubA"], scores["hubB"]) == pytest.approx((0.0001, 0.7071), abs=1e-4)


@pytest.mark.parametrize(
    ("sizes", "task_rows"),
    [((1000, 1001, 3000), "200000"), ((4, 12, 13), "10")],
    ids=["in one task", "two spread"],
)
def test_chain_centrality_matches_closed_form(spark, sizes, task_rows):
    chains = [names(prefix, size) for prefix, size in zip("abc", sizes, strict=True)]
    network = Network(
        graph(spark, [pair for chain in chains for pair in pairwise(chain)])
    )
    expected = {
        node: np.sin(np.pi * position / (len(chain) + 1))
        * np.sqrt(2 / (len(chain) + 1))
        for chain in chains
        for position, node in enumerate(chain, start=1)
    }
    with session_settings(spark, {GROUP_ROWS_SETTING: task_rows}):
        assert dict(
            collect_sorted_rows(network.eigenvector_centrality())
        ) == pytest.approx(expected, abs=1e-5)


def test_top_nodes_converge_within_iteration_limit_on_long_cycle_but_not_chain(spark):
    members = names("n", 10_000)
    cycle, chain = (
        Network(graph(spark, pairwise(path))).component(1)
        for path in ([*members, members[0]], members)
    )
    assert collect_sorted_rows(rings.top_nodes_by_eigenvector(cycle, k=1)) == [
        (1, "n0000", pytest.approx(0.01))
    ]
    with pytest.raises(NotConverged):
        rings.top_nodes_by_eigenvector(chain)


def test_distant_hubs_tie_only_when_exactly_symmetric(spark):
    scores = dict(
        collect_sorted_rows(
            Network(graph(spark, make_two_hub_edges(9, 9, 60))).eigenvector_centrality()
        )
    )
    assert scores["hubA"] == scores["hubB"] > 0.49
    with pytest.raises(NotConverged):
        collect_sorted_rows(
            Network(
                graph(spark, [*make_two_hub_edges(9, 9, 60), ("m0025", "twig")])
            ).eigenvector_centrality()
        )


@pytest.mark.parametrize(
    "task_rows", ["200000", "10000"], ids=["in one task", "spread"]
)
def test_large_symmetric_hubs_tie_on_both_plans(spark, task_rows):
    with session_settings(spark, {GROUP_ROWS_SETTING: task_rows}):
        top_nodes = rings.top_nodes_by_eigenvector(
            Network(graph(spark, make_two_hub_edges(5000, 5000, 7))).component(1), k=2
        )
    assert collect_sorted_rows(top_nodes) == [
        (1, "hubA", pytest.approx(0.5, abs=1e-4)),
        (2, "hubB", pytest.approx(0.5, abs=1e-4)),
    ]


def test_both_solvers_need_same_iteration_count_to_converge(spark):
    pairs = list(pairwise(names("n", 9)))
    chain = graph(spark, pairs).withColumn("component_id", lit("n")).checkpoint()

    def converges(solver, max_iterations: int) -> bool:
        try:
            return dict(
                collect_sorted_rows(solver(chain, max_iterations))
            ) == pytest.approx(compute_exact_centrality(pairs))
        except NotConverged:
            return False

    min_iterations = bisect_left(
        range(64), True, key=partial(converges, small_ring_centrality)
    )
    assert (
        min_iterations > 5
        and converges(eigenvector_centrality, min_iterations)
        and not converges(eigenvector_centrality, min_iterations - 1)
    )


def test_distributed_centrality_handles_more_components_without_extra_jobs_or_collect(
    spark,
):
    topologies = [
        list(pairwise("abcde")),
        [("a", leaf) for leaf in "bcdef"],
        [*combinations("abc", 2), "cd"],
    ]

    def solve_and_count_jobs(num_components: int) -> int:
        edges = [
            (f"{n}{left}", f"{n}{right}", str(n))
            for n in range(num_components)
            for left, right in topologies[n % 3]
        ]
        edges_df = spark.createDataFrame(
            edges, "src string, dst string, component_id string"
        )
        with counting_jobs(spark) as jobs, patch.object(
            type(edges_df), "collect", side_effect=AssertionError
        ):
            scores = eigenvector_centrality(edges_df)
        expected = {
            f"{n}{node}": score
            for n in range(num_components)
            for node, score in compute_exact_centrality(topologies[n % 3]).items()
        }
        assert dict(collect_sorted_rows(scores)) == pytest.approx(expected)
        return len(jobs)

    assert solve_and_count_jobs(90) < 1.2 * solve_and_count_jobs(3)


def test_colour_refinement_merges_exactly_the_equivalent_nodes(spark, either_plan):
    topologies = {
        "chain": list(pairwise("abcdef")),
        "cycle": list(pairwise("wxyzw")),
        "kite": ["AB", "BC", "AC", "CD"],
    }
    rows = [
        (name, *sorted(pair)) for name, pairs in topologies.items() for pair in pairs
    ]
    edges = spark.createDataFrame(rows, "component_id string, src string, dst string")
    classes = compute_equitable_partition(edges, max_rounds=3)
    expected = {"AB": 2, "C": 2, "D": 2, "af": 3, "be": 3, "cd": 3, "wxyz": 1}
    assert collect_sorted_rows(classes) == sorted(
        (node, members[0], len(members), expected[members])
        for members in expected
        for node in members
    )
    assert {
        src + dst: weight
        for src, dst, weight in collect_sorted_rows(
            build_quotient_edges(edges, classes)
        )
    } == pytest.approx(
        {"AA": 0.5, "AC": 2**0.5, "CD": 1, "ab": 1, "bc": 1, "cc": 0.5, "ww": 1}
    )
    with pytest.raises(NotConverged):
        compute_equitable_partition(edges, max_rounds=1)


def test_equivalent_accounts_match_reference_on_sample_data(spark, small_dir):
    pairs = query_pairs(graphs_sql.FRAUD_GRAPH_EDGES, small_dir)
    adjacency, class_ids = build_adjacency(pairs), {
        node: members[0] for members in ranked_components(pairs) for node in members
    }
    for _ in adjacency:
        signatures = {
            node: (
                class_ids[node],
                sorted(class_ids[neighbour] for neighbour in adjacency[node]),
            )
            for node in adjacency
        }
        class_ids = {
            node: min(
                other for other in signatures if signatures[other] == signatures[node]
            )
            for node in signatures
        }
    is_flagged = dict(
        collect_sorted_rows(
            run_sql(networks_sql.FRAUD_RING_ANALYSIS, small_dir),
            "company_id",
            "is_flagged",
        )
    )
    sizes = Counter(class_ids.values())
    flagged_counts = Counter(class_ids[node] for node in class_ids if is_flagged[node])
    expected = sorted(
        (node, class_id, sizes[class_id], flagged_counts[class_id])
        for node, class_id in class_ids.items()
        if sizes[class_id] > 1
    )
    actual = graphs.interchangeable_accounts(spark, small_dir)
    assert (
        expected
        and collect_sorted_rows(
            actual, "company_id", "class_id", "class_size", "flagged_members"
        )
        == expected
    )


def test_degree_and_eigenvector_can_select_different_central_nodes(spark):
    network = Network(graph(spark, "AB AC AD BC BD CD DE EH H1 H2 H3 H4 XY YZ".split()))
    profiles = rings.central_node_profiles(
        network, companies(spark, [company("D", fraud=1, testing=None)])
    )
    assert collect_sorted_rows(profiles) == [
        (1, "degree", "H", 5, 0, None, None, None),
        (1, "eigenvector", "D", 4, 1, 1, 0, None),
        (2, "degree", "Y", 2, 0, None, None, None),
        (2, "eigenvector", "Y", 2, 0, None, None, None),
    ]


def test_top_eigenvector_nodes_match_reference_on_sample_data(spark, medium_dir):
    top_nodes = collect_sorted_rows(
        graphs.eigenvector_centrality_leaders(spark, medium_dir)
    )
    for name, edge_sql in {
        "trade": graphs_sql.TRADE_GRAPH_EDGES,
        "fraud": graphs_sql.FRAUD_GRAPH_EDGES,
    }.items():
        top_scores = Counter(
            compute_exact_centrality(query_pairs(edge_sql, medium_dir))
        ).most_common(5)
        expected = [
            (name, rank, node, pytest.approx(score, rel=1e-3))
            for rank, (node, score) in enumerate(top_scores, 1)
        ]
        assert [row for row in top_nodes if row[0] == name] == expected


def test_ring_centrality_matches_reference_on_sample_data(spark, medium_dir):
    pairs = query_pairs(graphs_sql.FRAUD_GRAPH_EDGES, medium_dir)
    degree = {
        node: len(neighbours) for node, neighbours in build_adjacency(pairs).items()
    }
    scores = {rank: compute_exact_centrality(pairs, rank) for rank in (1, 2)}

    members = [
        row[:4] for row in collect_sorted_rows(graphs.secondary_ring(spark, medium_dir))
    ]
    max_possible_degree = len(scores[2]) - 1
    assert members == [
        (node, degree[node], degree[node] / max_possible_degree, pytest.approx(score))
        for node, score in scores[2].items()
    ]

    expected = []
    for rank, ring_scores in scores.items():
        tied_nodes = [
            node
            for node, score in ring_scores.items()
            if score >= 0.99 * max(ring_scores.values())
        ]
        expected += [
            (rank, "degree", max(ring_scores, key=degree.get)),
            (rank, "eigenvector", min(tied_nodes)),
        ]
    assert [
        row[:3]
        for row in collect_sorted_rows(graphs.central_node_profiles(spark, medium_dir))
    ] == expected


@pytest.mark.parametrize(
    "query",
    [
        graphs.eigenvector_centrality_leaders,
        graphs.central_node_profiles,
        graphs.secondary_ring,
        graphs.interchangeable_accounts,
        graphs.suspicious_clusters,
        graphs.circular_payment_groups,
        networks.ring_case_files,
        networks.network_layout,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_every_ring_has_a_case_file(spark, medium_dir, tmp_path):
    pairs = query_pairs(graphs_sql.FRAUD_GRAPH_EDGES, medium_dir)
    ranked_rings = ranked_components(pairs)
    members = networks.ring_case_files(spark, medium_dir, tmp_path)
    assert collect_sorted_rows(
        members, "size_rank", "company_id", "eigenvector_centrality"
    ) == [
        (rank, node, pytest.approx(score, abs=1e-5))
        for rank in range(1, len(ranked_rings) + 1)
        for node, score in compute_exact_centrality(pairs, rank).items()
    ]
    case_members = collect_sorted_rows(
        networks.open_ring_case(spark, tmp_path, "members", rank=3),
        "company_id",
        "payments_made",
    )
    case_payments = collect_sorted_rows(
        networks.open_ring_case(
            spark, tmp_path, "payments", member=ranked_rings[2][-1]
        ),
        "buyer_id",
    )
    assert case_members == [
        (node, case_payments.count((node,))) for node in ranked_rings[2]
    ]


def brute_force_circles(directed_edges) -> list[tuple[str, str]]:
    successors = defaultdict(set)
    for buyer, seller in directed_edges:
        successors[buyer].add(seller)
    reachable = {
        node: compute_hop_distances(successors, node)
        for node in build_adjacency(directed_edges)
    }
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return sorted((node, min(scc)) for node, scc in scc_by_node.items() if len(scc) > 1)


@pytest.mark.parametrize("task_rows", ["200000", "25"], ids=["in one task", "spread"])
def test_strongly_connected_components_match_brute_force(spark, task_rows):
    directed_edges = sorted(
        {*random_pairs(40, 75), *pairwise(["n0001", *"abcadedfghf"])}
    )
    with session_settings(spark, {GROUP_ROWS_SETTING: task_rows}):
        assert collect_sorted_rows(
            circles(spark.createDataFrame(directed_edges, ["src", "dst"]))
        ) == brute_force_circles(directed_edges)


def collect_circles_and_count_rounds(spark, directed_edges) -> tuple[list, int]:
    checkpoint_patch = patch(
        "paysift.graph.circles.checkpoint_measuring", wraps=checkpoint_measuring
    )
    with session_settings(
        spark, {GROUP_ROWS_SETTING: "25"}
    ), checkpoint_patch as checkpoint_spy:
        return (
            collect_sorted_rows(
                circles(spark.createDataFrame(directed_edges, ["src", "dst"]))
            ),
            checkpoint_spy.call_count,
        )


def test_scc_round_count_is_logarithmic_in_cycle_length(spark):
    cycle = names("n", 10_000)
    actual, rounds = collect_circles_and_count_rounds(
        spark, list(pairwise([*cycle, cycle[0]]))
    )
    assert actual == [(node, "n0000") for node in cycle]
    assert rounds <= 2.5 * np.log2(len(cycle))


def test_label_propagation_state_is_numeric_and_not_shuffled(spark):
    cycle = names("n", 30)
    checkpoint_patch = patch(
        "paysift.graph.circles.checkpoint_measuring", wraps=checkpoint_measuring
    )
    with session_settings(
        spark, {GROUP_ROWS_SETTING: "25"}
    ), checkpoint_patch as checkpoint_spy:
        actual = collect_sorted_rows(
            circles(
                spark.createDataFrame(
                    list(pairwise([*cycle, cycle[0]])), ["src", "dst"]
                )
            )
        )
    assert actual == [(node, "n0000") for node in cycle]
    [final_labels] = checkpoint_spy.call_args.args
    assert {dtype for _, dtype in final_labels.dtypes} == {"bigint", "boolean"}
    assert sum_operator_metric(final_labels, "Exchange", "shuffleRecordsWritten") == 0


def test_trees_are_pruned_before_label_propagation(spark, either_plan):
    tree = [(f"t{child // 2}", f"t{child}") for child in range(2, 64)]
    actual, rounds = collect_circles_and_count_rounds(
        spark, [("a", "b"), ("b", "a"), ("b", "t1"), *tree]
    )
    assert (actual, rounds) == ([("a", "a"), ("b", "a")], 2)


def test_node_between_two_cycles_is_excluded_even_with_min_hash(spark):
    nodes = spark.createDataFrame(zip(names("n", 31)), ["node"])
    min_hash_node, *other_nodes = [
        node for _, node in collect_sorted_rows(nodes.select(xxhash64("node"), "node"))
    ]
    first_cycle = other_nodes[:15]
    second_cycle = other_nodes[15:]
    directed_edges = list(
        pairwise(
            [
                *first_cycle,
                first_cycle[0],
                min_hash_node,
                *second_cycle,
                second_cycle[0],
            ]
        )
    )
    assert collect_circles_and_count_rounds(spark, directed_edges)[
        0
    ] == brute_force_circles(directed_edges)


def test_circular_payment_groups_have_no_size_limit_and_count_only_internal_payments(
    spark, tmp_path
):
    cycle = names("n", 5000)
    rows = [
        payment(*pair, amount=None) for pair in pairwise([*cycle, cycle[0], "outside"])
    ]
    rows += [
        payment("A", "B", 1),
        payment("A", "B", 2),
        payment("B", "A", 4),
        payment("A", "A"),
        payment("A", None),
    ]
    data_dir = write_data_folder(
        tmp_path, payment_transactions=rows * 2, companies=[company("B", blacklist=1)]
    )
    assert collect_sorted_rows(graphs.circular_payment_groups(spark, data_dir)) == [
        ("A", "A", 2, 1, 2, 3),
        ("B", "A", 2, 1, 1, 4),
        *((node, "n0000", 5000, 0, 1, 0) for node in cycle),
    ]


def test_distances_have_no_depth_limit(spark):
    chain_nodes = names("s", 300)
    hub_path = names("l", 24)
    star_edges = [(hub_path[-1], leaf) for leaf in names("f", 500)]
    pairs = [
        *pairwise(["z", *chain_nodes, "tie", "y"]),
        *pairwise(["z", *hub_path]),
        *star_edges,
        ("apart", "too"),
    ]
    adjacency = build_adjacency(pairs)
    distances = {source: compute_hop_distances(adjacency, source) for source in "yz"}
    expected = [
        (
            node,
            *min(
                (
                    (distances[source][node], source)
                    for source in distances
                    if node in distances[source]
                ),
                default=(None, None),
            ),
        )
        for node in sorted(adjacency)
    ]
    sources = companies(spark, [company("y"), company("z"), company("no node")])
    # The chain is small enough to solve in a single task. The star exceeds the row limit, so it is contracted.
    with session_settings(spark, {GROUP_ROWS_SETTING: "400"}):
        assert (
            collect_sorted_rows(distances_from(graph(spark, pairs), sources))
            == expected
        )


def test_dense_clusters_recover_planted_cliques(spark):
    cliques = [
        names(prefix, size) for prefix, size in zip("abcd", (6, 7, 8, 9), strict=True)
    ]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [(left[0], right[1]) for left, right in pairwise(cliques)]
    actual = collect_sorted_rows(
        find_dense_clusters(graph(spark, pairs)), "company_id", "cluster_id", "density"
    )
    assert actual == [(node, clique[0], 1.0) for clique in cliques for node in clique]


def assert_valid_clusters(clusters, pairs, limits: ClusterLimits) -> None:
    rows = clusters.collect()
    cluster_by_node = {row.company_id: row.cluster_id for row in rows}
    assert (
        len(rows) == len(cluster_by_node)
        and cluster_by_node.keys() == build_adjacency(pairs).keys()
    )
    sizes = Counter(cluster_by_node.values())
    edge_counts = Counter(
        tuple(sorted(map(cluster_by_node.get, pair)))
        for pair in set(map(frozenset, pairs))
    )
    internal_adjacency = build_adjacency(
        pair for pair in pairs if cluster_by_node[pair[0]] == cluster_by_node[pair[1]]
    )
    for row in (row for row in rows if row.company_id == row.cluster_id):
        members = compute_hop_distances(internal_adjacency, row.cluster_id)
        assert min(members) == row.cluster_id
        assert (
            len(members) == row.cluster_size == sizes[row.cluster_id] <= limits.max_size
        )
        assert row.internal_edges == edge_counts[row.cluster_id, row.cluster_id]
        assert row.external_edges == sum(
            n
            for cluster_pair, n in edge_counts.items()
            if cluster_pair.count(row.cluster_id) == 1
        )
        assert row.cluster_size == 1 or row.density > limits.min_density
    for (left, right), num_edges in edge_counts.items():
        within_merge_limit = (
            left != right and sizes[left] + sizes[right] <= limits.max_size
        )
        assert (
            not within_merge_limit
            or num_edges <= limits.min_density * sizes[left] * sizes[right] + 1e-9
        )


def test_clusters_respect_limits_on_sample_data(spark, medium_dir):
    pairs = query_pairs(graphs_sql.FRAUD_GRAPH_EDGES, medium_dir)
    assert_valid_clusters(
        graphs.suspicious_clusters(spark, medium_dir), pairs, ClusterLimits()
    )


def test_hub_cluster_respects_max_size(spark, large_scale_plans):
    pairs = [("hub", leaf) for leaf in names("n", 80)] + random_pairs(20, 30)
    limits = ClusterLimits(max_size=4)
    assert_valid_clusters(
        find_dense_clusters(graph(spark, pairs), limits), pairs, limits
    )
