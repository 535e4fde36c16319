"""Tests that iterative graph algorithms limit shuffle volume without changing their results."""

from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from paysift.graph import components, eigenvector
from paysift.graph.in_task import _InMemoryGraph
from paysift.graph.neighbour_sums import NeighbourSums
from tests.helpers import sum_operator_metric, collect_sorted_rows

ACCOUNTS = [f"n{i:03d}" for i in range(400)]
EXPECTED_STAR_SCORES = pytest.approx(
    {"hub": 0.5**0.5, **dict.fromkeys(ACCOUNTS, 800**-0.5)}
)


@pytest.fixture
def star(spark):
    return spark.createDataFrame(
        [("hub", leaf) for leaf in ACCOUNTS], "src string, dst string"
    )


def count_shuffled_rows(df) -> int:
    return sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")


def test_centrality_iteration_shuffles_at_most_one_row_per_bucket_pair(
    star, monkeypatch
):
    shuffled_row_counts = {"product": [], eigenvector.SCORE: []}
    original_store = NeighbourSums.store

    def store_spy(graph, df, *key):
        if df.columns[-1] in shuffled_row_counts:
            shuffled_row_counts[df.columns[-1]].append(count_shuffled_rows(df))
        return original_store(graph, df, *key)

    monkeypatch.setattr(NeighbourSums, "store", store_spy)
    assert (
        dict(collect_sorted_rows(eigenvector.eigenvector_centrality(star)))
        == EXPECTED_STAR_SCORES
    )
    assert max(shuffled_row_counts["product"]) <= 2 * 2
    assert shuffled_row_counts[eigenvector.SCORE] == [0]


def test_centrality_skips_random_restart_when_one_node_dominates(star):
    with patch.object(eigenvector, "_draw", side_effect=AssertionError):
        assert (
            dict(collect_sorted_rows(eigenvector.eigenvector_centrality(star)))
            == EXPECTED_STAR_SCORES
        )


def test_spectral_gap_check_has_no_false_positives():
    rng, proven_count = np.random.default_rng(1), 0
    for size in range(3, 60):
        upper = np.triu(rng.random((size, size)) < 2 / size, 1) * rng.uniform(
            0, 9, size
        ) + np.eye(size, k=1)
        matrix = upper + upper.T
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        graph = _InMemoryGraph(
            *matrix.nonzero(), matrix[matrix.nonzero()], np.zeros(size), iter(())
        )
        assert not any(
            graph._gap_is_proven(node, eigenvalues[-2] - 1e-9) for node in range(size)
        )
        proven_count += graph._gap_is_proven(
            np.abs(eigenvectors[:, -1]).argmax(), eigenvalues[-1]
        )
    assert proven_count


def test_connected_components_pass_shuffles_at_most_one_row_per_block_pair(
    spark, monkeypatch
):
    shuffled_row_counts = []
    original_checkpoint = components.checkpoint_measuring

    def checkpoint_spy(df, **metrics):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(components, "checkpoint_measuring", checkpoint_spy)
    permuted_nodes = np.random.default_rng(1).permutation(ACCOUNTS).tolist()
    chains = permuted_nodes[:300], permuted_nodes[300:]
    edges = spark.createDataFrame(
        [pair for chain in chains for pair in pairwise(chain)], "src string, dst string"
    )
    labels = components.connected_components(
        edges.repartition(3).checkpoint(), blocks=3
    )
    assert collect_sorted_rows(labels) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )
    assert max(shuffled_row_counts) <= components._PASSES_PER_CHECKPOINT * 3 * 3
