import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from paysift.llm.ball_trees import BallTree, SparseRows, TopScores, build_ball_tree
from paysift.llm.lexical_search import (
    Bm25,
    build_lexical_index,
    open_lexical_index,
    search,
)
from paysift.sources.folders import Folder
from tests.helpers import sum_operator_metric, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_search(
    docs, items, k: int = 20, saturation: int = 12, share: int = 25
) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(tokenize(text)))
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    total_terms = sum(c.total() for _, c in doc_term_counts)

    def compute_bm25(query_terms, counts):
        length_norm = (
            100 - share + share * counts.total() * len(doc_term_counts) // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + saturation * length_norm))
            for term in query_terms
            if term in counts
        )

    ranked = []
    for item_id, text in items:
        query_terms = tokenize(text)
        top_k = sorted(
            (-compute_bm25(query_terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        ]
    return ranked


def make_items_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def tree_of(matrix: np.ndarray, leaf_rows: int) -> BallTree:
    order, radius = build_ball_tree(to_sparse_rows(matrix), *matrix.shape, leaf_rows)
    term_indices, row_indices = np.nonzero(matrix[order].T)
    return BallTree(
        order,
        SparseRows(row_indices, term_indices, matrix[order][row_indices, term_indices]),
        radius,
    )


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*np.nonzero(matrix), matrix[np.nonzero(matrix)])


@pytest.mark.parametrize("count", [1, 2, 3, 17, 200])
def test_score_upper_bounds_hold_with_duplicate_vectors(count):
    rng = np.random.default_rng(count)
    matrix = (rng.integers(999_990, 10**6, (8, 30)) * (rng.random((8, 30)) < 0.4))[
        rng.integers(8, size=count)
    ]
    queries = rng.integers(1, 10**11, (5, 30)) * (rng.random((5, 30)) < 0.5)
    tree = tree_of(matrix, leaf_rows=2)
    for node in range(1, 2 * tree.leaves):
        max_scores = (
            queries @ matrix[tree.ids[tree.first[node] : tree.end[node]]].T
        ).max(axis=1)
        bounds = tree.bounds(to_sparse_rows(queries), np.full(5, node))
        assert all(
            bound >= score
            for bound, score in zip(bounds.tolist(), max_scores.tolist(), strict=True)
        )


def test_prunes_most_subtrees_when_documents_cluster_by_topic():
    rng = np.random.default_rng(0)
    topics = np.kron(np.eye(16, dtype=int), np.ones(10, int))
    matrix = np.hstack(
        [topics[np.arange(2048) % 16], np.ones((2048, 3), int)]
    ) * rng.integers(400, 900, (2048, 163))
    queries = np.hstack([5 * topics, np.ones((16, 3), int)])
    top_k = TopScores(16, k=5)
    top_k.search(tree_of(matrix, leaf_rows=8), to_sparse_rows(queries))
    assert np.array_equal(
        top_k.ids, np.argsort(-queries @ matrix.T, kind="stable")[:, :5]
    )
    assert top_k.pairs_scored < 0.2 * 16 * 2048


def generate_unclustered_terms() -> tuple[np.ndarray, np.ndarray]:
    """Return a document-term matrix with no topic clusters and a matrix of queries with a few terms each."""
    rng = np.random.default_rng(2)
    matrix = rng.integers(400, 900, (1024, 3000)) * (rng.random((1024, 3000)) < 0.02)
    return matrix, rng.integers(1, 9, (12, 3000)) * (rng.random((12, 3000)) < 0.003)


def test_non_query_terms_do_not_prevent_pruning():
    matrix, queries = generate_unclustered_terms()
    top_k = TopScores(len(queries), k=3)
    top_k.search(tree_of(matrix, leaf_rows=4), to_sparse_rows(queries))
    assert np.array_equal(
        top_k.ids, np.argsort(-queries @ matrix.T, kind="stable")[:, :3]
    )
    assert top_k.pairs_scored < 0.15 * len(queries) * len(matrix)


def test_score_threshold_reduces_pairs_scored_and_keeps_qualifying_scores():
    matrix, queries = generate_unclustered_terms()
    tree = tree_of(matrix, leaf_rows=4)
    expected = -np.sort(-queries @ matrix.T)[:, :30]
    baseline = TopScores(len(queries), k=30)
    thresholded = TopScores(len(queries), k=30, floors=expected[:, 1])
    for top_k in (baseline, thresholded):
        top_k.search(tree, to_sparse_rows(queries))
    assert np.array_equal(thresholded.scores, expected * (expected >= expected[:, [1]]))
    assert thresholded.pairs_scored < baseline.pairs_scored / 2


def test_two_pass_search_preserves_tie_order_and_scans_shards_once_with_empty_partitions(
    spark,
):
    docs = [
        (doc_id, "the same text" if doc_id % 2 else f"other {doc_id}")
        for doc_id in range(200, 0, -1)
    ]
    items = [(1, "same"), (2, "other 200"), (3, "2")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    index = build_lexical_index(
        docs_df.repartitionById(8, (1 + 2 * (docs_df.doc_id % 3)).cast("int"))
    )
    assert collect_sorted_rows(
        search(index, make_items_df(spark, items), k=3)
    ) == brute_force_search(docs, items, k=3)
    rows_scanned = [
        sum_operator_metric(shards, "Scan", "numOutputRows")
        for shards in index.passes()
    ]
    assert all(rows_scanned) and sum(rows_scanned) == index.shards.count()


@pytest.mark.parametrize(
    ("shard_bytes", "leaf_rows", "block_bytes"),
    [(2**22, 32, 2**22), (30_000, 2, 12_000)],
    ids=["default", "tiny"],
)
def test_ranking_matches_brute_force(spark, shard_bytes, leaf_rows, block_bytes):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(1, 30)) for _ in range(400)]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, *[texts[0]] * 60, "ÉCOLE école A_b-c9"], start=-5
        )
    )
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                texts[0],
                "ba ba BA ko",
                "unknown",
                "École b",
                *(t[:80] for t in texts[:15]),
            ]
        )
    )
    index = build_lexical_index(
        documents(spark, docs), shard_bytes=shard_bytes, leaf_rows=leaf_rows
    )
    assert collect_sorted_rows(
        search(index, make_items_df(spark, items), block_bytes=block_bytes)
    ) == brute_force_search(docs, items)


def test_long_texts_duplicate_rows_and_custom_bm25_parameters(spark, large_scale_plans):
    docs = [
        (1, "word " * 1_000_000 + "end"),
        (2, "the end"),
        (2, "the end"),
        (3, "the start"),
        (4, "word"),
    ]
    items = [(7, "end"), (8, "word " * 100_000 + "start")]
    index = build_lexical_index(
        documents(spark, [*docs, (None, "end")]), Bm25(saturation=20, length_share=100)
    )
    results_df = search(
        index,
        make_items_df(spark, [*items, (7, "end"), (7, "a start"), (None, "end")]),
        k=2,
    )
    assert collect_sorted_rows(results_df) == brute_force_search(
        docs, items, k=2, saturation=20, share=100
    )


def test_saved_index_opens_only_when_complete_and_survives_executor_loss(
    spark, tmp_path, executors_keep_dying
):
    docs = [(1, "red fox"), (2, "red red hen"), (3, None), (4, "blue")]
    items = [(1, "RED hen"), (2, "fox blue")]
    with patch.object(
        Folder, "publish_text", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        build_lexical_index(documents(spark, [(9, "red")]), path=tmp_path)
    with pytest.raises(FileNotFoundError):
        open_lexical_index(spark, tmp_path)

    build_lexical_index(documents(spark, docs), path=tmp_path)
    with pytest.raises(FileExistsError):
        build_lexical_index(documents(spark, []), path=tmp_path)
    new_session = spark.newSession()
    assert collect_sorted_rows(
        search(
            open_lexical_index(new_session, tmp_path), make_items_df(new_session, items)
        )
    ) == brute_force_search(docs, items)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "...")], [(1, "a")]), ([(1, "a")], [])]
)
def test_no_matches_returns_empty_result_with_expected_schema(spark, docs, items):
    results_df = search(
        build_lexical_index(documents(spark, docs)), make_items_df(spark, items)
    )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert results_df.isEmpty()
