import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline

from paysift.functions.hilbert import hilbert_decode, hilbert_encode
from paysift.graph.layout import compute_node_positions
from paysift.graph.neighbour_sums import NeighbourSums
from paysift.graph.network import Network
from paysift.plans import networks, networks_sql
from paysift.queries import graphs_sql
from paysift.session import session_settings
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    counting_jobs,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.test_graph import graph, names

NODE_COLUMNS = ("company_id", "degree", "in_largest", "is_central")


def nearest_distances(points: np.ndarray) -> np.ndarray:
    return np.sort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[:, 1]


def test_hilbert_curve_round_trips_and_fills_square_via_adjacent_cells(spark):
    cells = spark.range(7 * 4**20, 7 * 4**20 + 4**4).select(
        "id", inline(array(hilbert_decode(col("id"))))
    )
    actual = np.array(
        collect_sorted_rows(
            cells.withColumn("again", hilbert_encode(col("x"), col("y")))
        )
    )
    assert np.array_equal(actual[:, 0], actual[:, 3])
    assert np.abs(np.diff(actual[:, 1:3], axis=0)).sum(axis=1).tolist() == [1] * 255
    assert np.ptp(actual[:, 1:3], axis=0).tolist() == [15, 15]


def test_layout_panels_are_centred_with_short_edges_and_no_node_overlap(
    spark, medium_dir, tmp_path
):
    nodes_df = networks.network_layout(spark, medium_dir, tmp_path)
    edges_df = spark.read.parquet(str(tmp_path / "layout_edges.parquet"))
    reference_queries = {
        "trade": (networks_sql.TRADE_NETWORK_ANALYSIS, graphs_sql.TRADE_GRAPH_EDGES),
        "fraud": (networks_sql.FRAUD_RING_ANALYSIS, graphs_sql.FRAUD_GRAPH_EDGES),
    }
    for name, (node_sql, edge_sql) in reference_queries.items():
        nodes = collect_sorted_rows(
            nodes_df.where(col("graph_name") == name), *NODE_COLUMNS, "x", "y"
        )
        edges = collect_sorted_rows(
            edges_df.where(col("graph_name") == name).drop("graph_name")
        )
        assert [node[:4] for node in nodes] == collect_sorted_rows(
            run_sql(node_sql, medium_dir), *NODE_COLUMNS
        )
        node_by_id = {node[0]: node for node in nodes}
        pairs = collect_sorted_rows(run_sql(edge_sql, medium_dir))
        assert edges == [
            (src, dst, node_by_id[src][2], *node_by_id[src][4:], *node_by_id[dst][4:])
            for src, dst in pairs
        ]

        for panel in (0, 1):
            points = np.array([node[4:] for node in nodes if node[2] == panel])
            endpoints = np.array([edge[3:] for edge in edges if edge[2] == panel])
            rms_radius = np.sqrt(np.square(points).sum(axis=1).mean())
            spacing = nearest_distances(points)
            assert [*points.mean(axis=0), np.abs(points).max()] == pytest.approx(
                [0, 0, 1], abs=1e-9
            )
            assert (
                np.linalg.norm(endpoints[:, :2] - endpoints[:, 2:], axis=1).mean()
                <= 0.5 * rms_radius
            )
            assert spacing.min() > 0 and np.median(
                spacing
            ) >= 0.1 * rms_radius / np.sqrt(len(points))


def test_layout_depends_on_seed_but_not_on_execution_plan(spark):
    left, right = names("l", 6), names("r", 6)
    pairs = [
        *combinations(left, 2),
        *combinations(right, 2),
        *pairwise([left[0], "hub", right[0]]),
    ]
    pairs += [*(("hub", leaf) for leaf in names("n", 60)), "AB", "CD", "DE"]

    def collect_positions(edges, seed=42):
        positions_df = compute_node_positions(
            {"only": Network(graph(spark, edges))}, seed, rounds=3
        )
        return {
            row[0]: row[1:]
            for row in collect_sorted_rows(positions_df, "company_id", "x", "y")
        }

    baseline = collect_positions(pairs)
    with session_settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        assert collect_positions(pairs[::-1]) == baseline
    assert collect_positions(pairs, seed=1) != baseline
    assert len({position for node, position in baseline.items() if len(node) > 1}) == 73


def test_small_component_job_count_does_not_scale_with_rounds(spark):
    network = Network(graph(spark, ["AB", "BC", "XY"]))

    def count_layout_jobs(rounds: int) -> int:
        with counting_jobs(spark) as jobs:
            compute_node_positions({"only": network}, rounds=rounds)
        return len(jobs)

    assert count_layout_jobs(9) < count_layout_jobs(1) + 8


def test_neighbour_aggregation_with_hub_shuffles_only_sums(spark, large_scale_plans):
    star = spark.range(1, 61).selectExpr("0L AS src", "id AS dst")
    nodes = spark.range(61).selectExpr("id AS company_id", "id + 1 AS x")
    with NeighbourSums.along(star) as aggregator:
        sums_df = aggregator.with_sums(aggregator.bucketed(nodes), around=col("x"))
        shuffled_columns = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
            re.sub(r"#\d+L?", "", get_physical_plan(sums_df)),
        )
        assert shuffled_columns == ["company_id, sum", "company_id, around"]
        assert collect_sorted_rows(sums_df) == [
            (0, 1, sum(range(2, 62))),
            *((leaf, leaf + 1, 1) for leaf in range(1, 61)),
        ]
