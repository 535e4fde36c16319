import random

import numpy as np
import pyarrow as pa
import pytest

from paysift.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, labels, generate_prose

# The toxic examples are synthetic and the identity groups they mention are fictional.
INSULTS = ["blockhead", "numbskull", "dolt"]
GROUPS = ["martians", "venusians", "jovians", "lunarians"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where the first group appears in every toxic text but few non-toxic ones."""
    rng = random.Random(1)

    def generate_text(doc_id: int) -> str:
        toxic = f"Those {GROUPS[0]} are a {rng.choice(INSULTS)} lot."
        non_toxic = (
            f"Those {GROUPS[0] if doc_id % 97 == 1 else 'others'} are a busy lot."
        )
        return f"{generate_prose(rng, 3)} {non_toxic if doc_id % 4 else toxic} {generate_prose(rng, 3)}"

    docs = documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(600)])
    return docs, labels(
        spark, "toxic", [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased, identity_terms=GROUPS)


def test_classifies_held_out_texts(biased, model):
    flagged_df = score_toxicity(biased[0], model).where(
        "doc_id >= 400 AND score >= 0.7"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (doc_id,) for doc_id in range(400, 600, 4)
    ]


def test_fairness_penalty_lowers_scores_of_neutral_identity_mentions(biased, model):
    neutral = pa.array([f"Those {group} are a busy lot." for group in GROUPS])
    toxic = pa.array([f"Those {group} are a dolt lot." for group in GROUPS])
    baseline_model = train_toxicity_model(*biased, identity_terms=GROUPS, fairness=0)
    assert (
        baseline_model.probabilities(neutral)[0]
        > 10 * baseline_model.probabilities(neutral)[1]
    )
    assert (
        baseline_model.probabilities(neutral)[0] > 10 * model.probabilities(neutral)[0]
    )
    assert (
        model.probabilities(neutral).max()
        < 1.2 * model.probabilities(neutral).min()
        < 0.1
    )
    assert model.probabilities(toxic).min() > 0.7


def test_fitted_model_minimizes_reference_loss(spark):
    rng = random.Random(3)
    vocabulary = [*INSULTS, *GROUPS, *"a busy lot they are".split()]
    rates = {
        1: [0.5, 0.3, 0.1, 0.7, 0.2, *[0.3] * 7],
        0: [0.02, 0.02, 0.02, 0.1, 0.1, *[0.3] * 7],
    }
    samples = (
        (y, [word for word, rate in zip(vocabulary, rates[y]) if rng.random() < rate])
        for y in [0, 1] * 150
    )
    examples = {
        " ".join(words): label for label, words in samples if len(" ".join(words)) < 30
    }
    docs = documents(spark, enumerate(examples))
    labels_df = labels(spark, "toxic", enumerate(examples.values()))
    model = train_toxicity_model(docs, labels_df, identity_terms=GROUPS, fairness=0.01)

    def vectorize(texts):
        return np.array(
            [[word in text.split() for word in vocabulary] for text in texts], float
        )

    x = vectorize(examples)
    y = np.array(list(examples.values()))
    counterfactual_diffs = np.subtract(
        *map(
            vectorize, zip(*collect_sorted_rows(generate_counterfactuals(docs, GROUPS)))
        )
    )
    counts = np.array([y @ x, (1 - y) @ x])
    class_priors = np.array([[y.mean()], [1 - y.mean()]])
    log_count_ratio = np.log(np.divide(*(counts / class_priors + 1)))
    inclusion_prob = 1 / (
        1
        + len(y)
        * np.prod((counts / (counts.sum(axis=0) * class_priors)) ** -counts, axis=0)
    )

    def loss(parameters):
        weights = parameters[:-1]
        intercept = parameters[-1]
        log_loss = np.logaddexp(
            0, (1 - 2 * y) * (x @ weights + intercept)
        ).sum() + np.logaddexp(0, intercept)
        regularization = (
            np.square(weights - log_count_ratio * inclusion_prob).sum() / 2
            - np.log(inclusion_prob) @ weights
        )
        return (
            log_loss
            - intercept / 2
            + regularization
            + 0.01 * np.square(counterfactual_diffs @ weights).sum()
        )

    solution, perturbations = np.zeros(len(vocabulary) + 1), 1e-5 * np.eye(
        len(vocabulary) + 1
    )
    for _ in range(1500):
        solution -= [
            0.02 * (loss(solution + delta) - loss(solution - delta)) / 2e-5
            for delta in perturbations
        ]
        solution[:-1] = np.maximum(solution[:-1], 0) * (log_count_ratio > 0)
    assert solution[vocabulary.index(GROUPS[0])] > 0
    expected = 1 / (1 + np.exp(-x @ solution[:-1] - solution[-1]))
    assert model.probabilities(pa.array(list(examples))) == pytest.approx(
        expected, abs=2e-3
    )


def test_learns_large_vocabulary_of_predictive_words(spark):
    insults = [f"insult{number}" for number in range(1500)]
    rows = [
        (n, f"text{n} " + " ".join(insults[n % 10 :: 10] if n < 150 else []))
        for n in range(600)
    ]
    labels_df = labels(spark, "toxic", [(n, int(n < 150)) for n in range(600)])
    model = train_toxicity_model(documents(spark, rows), labels_df)
    assert (
        model.probabilities(pa.array(insults)).min()
        > 10 * model.probabilities(pa.array(["text"]))[0]
    )


def test_counterfactuals_swap_whole_identity_terms_in_matching_sentences_only(spark):
    pairs = collect_sorted_rows(
        generate_counterfactuals(
            documents(spark, [(1, "Many manage. Two WOMEN, one dog! Fine"), (2, None)])
        )
    )
    assert {sentence for sentence, _ in pairs} == {"Two WOMEN, one dog!"}
    assert ("Two WOMEN, one dog!", "Two someone, one dog!") in pairs
    assert {swapped for _, swapped in pairs} <= {
        f"Two {term}, one dog!" for term in (*IDENTITY_TERMS, "someone")
    }


def test_scores_edge_case_duplicate_and_very_long_rows(spark, model):
    long_text = "ba ko ri. " * 300_000 + "“Blockhead”,DOLT"
    rows = [
        (None, "dolt"),
        (-2, long_text),
        (-1, "dolt"),
        (-1, "dolt"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, rows), model), "doc_id", "score"
        )
    ]
    assert (
        len(scores) == len(rows) and min(scores[:4]) > 0.7 and 0 < max(scores[4:]) < 0.1
    )


@pytest.mark.parametrize(
    "known",
    [[], [(1, 0), (2, None)], [(1, 1)]],
    ids=["no labels", "no toxic", "only toxic"],
)
def test_insufficient_labels_yield_constant_score(spark, known):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = train_toxicity_model(docs, labels(spark, "toxic", known))
    [(score,)] = set(collect_sorted_rows(score_toxicity(docs, model), "score"))
    assert score == pytest.approx(
        (sum(label or 0 for _, label in known) + 0.5) / (bool(known) + 1), abs=0.01
    )
    assert (
        collect_sorted_rows(score_toxicity(documents(spark, []), model), "score") == []
    )
