import math

import numpy as np
import pyarrow as pa
import pytest

from paysift.llm.vantage_trees import (
    build_index,
    nearest_neighbours,
    recall,
    route_queries,
)
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.samples import with_conflicting_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_knn(points: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(1).normal(size=(1500, 4)),
        np.random.default_rng(2).integers(1, 4, size=(1500, 3)).astype(float),
        1e6 + np.random.default_rng(3).normal(size=(700, 8)) * 1e-4,
    ],
    ids=["spread", "ties and copies", "far from the origin"],
)
def test_relaxation_one_is_exact_across_shards_and_blocks(spark, points):
    vectors = embeddings(spark, enumerate(points))
    index = build_index(vectors, shard_rows=600)
    neighbours_df = nearest_neighbours(
        index, vectors.where("vec_id % 10 = 0"), relaxation=1, block_rows=60
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        points, range(0, len(points), 10)
    )


@pytest.mark.parametrize("dimensions", [6, 32])
def test_higher_relaxation_lowers_recall(spark, dimensions):
    vectors = embeddings(
        spark, enumerate(np.random.default_rng(4).normal(size=(4000, dimensions)))
    )
    index = build_index(vectors)
    queries = vectors.where("vec_id % 40 = 0")
    exact_df = nearest_neighbours(index, queries, relaxation=1)
    default_df = nearest_neighbours(index, queries)
    relaxed_df = nearest_neighbours(index, queries, relaxation=30)
    assert recall(relaxed_df, exact_df) < 0.9 <= recall(default_df, exact_df)


def test_search_prunes_distant_cells_without_replicating_index(spark):
    rng = np.random.default_rng(5)
    points = 100 * rng.normal(size=(6, 8))[np.arange(3000) % 6] + rng.normal(
        size=(3000, 8)
    )
    points[:1000] = points[0]
    vectors = embeddings(spark, enumerate(points))
    index = build_index(vectors, shard_rows=60)
    queries = vectors.where("vec_id % 25 = 0")
    shard_sizes = [
        size
        for (size,) in collect_sorted_rows(
            index.nodes.groupBy("cell", "part").count(), "count"
        )
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 100
    assert route_queries(index, queries, k=10).count() < 0.4 * 120 * len(shard_sizes)

    neighbours_df = nearest_neighbours(index, queries, relaxation=1, block_rows=7)
    assert get_physical_plan(neighbours_df).count(") Generate") == get_physical_plan(
        route_queries(index, queries, k=10)
    ).count(") Generate")
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        points, range(0, 3000, 25)
    )


def test_finds_vectors_whose_dimension_has_no_pivot(spark):
    vectors = embeddings(
        spark,
        [
            *((n, [float(n)]) for n in range(1, 200)),
            (500, [3.0, 0.0]),
            (501, [0.0, 4.0]),
        ],
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors, max_sample=2), vectors.where("vec_id >= 500")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (500, 1, 501, 5.0),
        (501, 1, 500, 5.0),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    assert collect_sorted_rows(nearest_neighbours(build_index(vectors), vectors)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_vector_df = embeddings(spark, [(1, [1.0])])
    assert nearest_neighbours(build_index(empty_df), single_vector_df).count() == 0
    assert nearest_neighbours(build_index(single_vector_df), empty_df).count() == 0
