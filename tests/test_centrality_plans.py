"""Tests for node ID types and shuffles in eigenvector centrality iterations on large rings."""

import pytest

from paysift.graph import eigenvector
from paysift.plans import networks
from paysift.queries import graphs
from tests.helpers import (
    payment,
    get_physical_plan,
    collect_sorted_rows,
    write_data_folder,
)

LEAVES = [f"leaf{number:02d}" for number in range(18)]
HUB_SCORE = pytest.approx(0.5**0.5)
LEAF_SCORE = pytest.approx(1 / 6)


@pytest.fixture
def star_dir(tmp_path) -> str:
    return write_data_folder(
        tmp_path, payment_transactions=[payment(leaf, "hub") for leaf in LEAVES]
    )


@pytest.fixture
def vectors(large_scale_plans, monkeypatch) -> set[tuple[str, str]]:
    """Record each iteration's node ID type and whether grouping its vectors by node requires a shuffle."""
    observed = set()
    original_with_step = eigenvector._with_step

    def record_step(rings, state):
        requires_shuffle = "Exchange" in get_physical_plan(
            state.groupBy("company_id").count()
        )
        observed.add(
            (
                dict(state.dtypes)["company_id"],
                "shuffled" if requires_shuffle else "in place",
            )
        )
        return original_with_step(rings, state)

    monkeypatch.setattr(eigenvector, "_with_step", record_step)
    return observed


def test_case_files_do_not_shuffle_vectors(spark, star_dir, vectors):
    members = collect_sorted_rows(
        networks.ring_case_files(spark, star_dir),
        "company_id",
        "eigenvector_centrality",
    )
    assert members == [("hub", HUB_SCORE), *((leaf, LEAF_SCORE) for leaf in LEAVES)]
    assert vectors == {("bigint", "in place")}


def test_centrality_leaders_do_not_shuffle_vectors(spark, star_dir, vectors):
    expected_leaders = [
        (1, "hub", HUB_SCORE),
        *((rank, leaf, LEAF_SCORE) for rank, leaf in enumerate(LEAVES[:4], start=2)),
    ]
    leaders = collect_sorted_rows(
        graphs.eigenvector_centrality_leaders(spark, star_dir)
    )
    assert leaders == [
        (name, *leader) for name in ("fraud", "trade") for leader in expected_leaders
    ]
    assert vectors == {("bigint", "in place")}


def test_central_node_profiles_do_not_shuffle_vectors(spark, star_dir, vectors):
    profiles = collect_sorted_rows(
        graphs.central_node_profiles(spark, star_dir),
        "chosen_by",
        "company_id",
        "degree",
    )
    assert profiles == [("degree", "hub", 18), ("eigenvector", "hub", 18)]
    assert vectors == {("bigint", "in place")}
