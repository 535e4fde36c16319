import random

import numpy as np
import pyarrow as pa
import pytest

from paysift.llm.quality import (
    SHARPNESS,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, labels, generate_prose, words


def generate_text(rng: random.Random, quality: int) -> str:
    """Generate prose if `quality` is nonzero, otherwise a navigation menu, all-caps text or a repeated sentence."""
    low_quality_texts = [
        " | ".join(words(rng, 60)),
        "!! ".join(words(rng, 60)).upper(),
        f"{generate_prose(rng, 1)} " * 20,
    ]
    return (
        generate_prose(rng, rng.randint(3, 30))
        if quality
        else rng.choice(low_quality_texts)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, doc_id % 3), min(doc_id % 3, 1))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = labels(
        spark, "quality", [(doc_id, quality) for doc_id, _, quality in corpus[:250]]
    )
    return train_quality_model(
        documents(spark, [row[:2] for row in corpus]), labels_df, max_examples=200
    )


def test_classifies_held_out_texts_without_shuffle(spark, corpus, model):
    docs_df = documents(spark, [row[:2] for row in corpus[250:]]).checkpoint()
    filtered_df = drop_low_quality(docs_df, model, 0.3)
    assert model.vectors.shape == (200, 64)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, quality in corpus[250:] if quality
    ]


def test_scores_match_exact_knn_weighted_vote(spark, corpus, model):
    texts = [f"{corpus[i][1][:200]} {corpus[i + 1][1][:600]}" for i in range(0, 120, 3)]
    expected = []
    for similarities in model.embed(pa.array(texts)) @ model.vectors.T:
        nearest_indices = np.argsort(similarities)[-60:]
        expected.append(
            np.average(
                model.labels[nearest_indices],
                weights=similarities[nearest_indices] ** SHARPNESS,
            )
        )
    actual = collect_sorted_rows(
        score_quality(documents(spark, enumerate(texts)), model, neighbours=60),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(expected)
    assert any(0.1 < score < 0.9 for score in expected)


def test_handles_edge_case_duplicate_and_long_rows(spark, model):
    long_spam = generate_prose(random.Random(2), 30) + " buy now" * 300_000
    rows = [
        (None, "ba ko"),
        (-2, long_spam),
        (-1, "ba ko"),
        (-1, "ba ko"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(documents(spark, rows), model), "doc_id", "score"
        )
    ]
    assert (
        scores[0] == scores[2] == scores[3]
        and scores[1] == 0
        and scores[4:8] == [0] * 4
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_vote_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        [(1, "a b"), (2, "a  b"), (3, "a\tb"), (4, "a\nb"), (5, None), (6, "a b")],
    )
    labels_df = labels(
        spark,
        "quality",
        [(1, 1), (1, 0), (2, 0), (3, None), (4, 7), (5, 1), (6, 1), (None, 1), (99, 1)],
    )
    scored_df = score_quality(
        docs_df.where("doc_id = 1"),
        train_quality_model(docs_df, labels_df),
        neighbours=1,
    )
    assert scored_df.first().score == pytest.approx(0.5)


def test_handles_empty_input(spark):
    model = train_quality_model(documents(spark, []), labels(spark, "quality", []))
    assert (
        collect_sorted_rows(score_quality(documents(spark, []), model), "score") == []
    )
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, ""), (2, "text")]), model), "score"
    ) == [(0,), (0.5,)]
