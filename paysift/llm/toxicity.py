"""Scores toxicity with a logistic regression model trained to be invariant to identity terms.

Abusive text often names a group, so a standard classifier learns to treat the name as toxic and flags neutral mentions.
Counterfactual logit pairing counters this: each labelled sentence with an identity term is paired with copies in which
the term is swapped, and the loss penalises the difference between their logits (Garg et al., "Counterfactual Fairness
in Text Classification through Robustness", 2019).

Words are hashed into a fixed number of binary features. Weights are constrained to be non-negative, so padding abuse
with benign text never lowers its score, and words associated with non-toxic text get zero weight.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    exp,
    explode,
    length,
    lit,
    log,
    median,
    pmod,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from paysift.llm.blocks import (
    texts_to_bytes,
    map_blocks,
    broadcast_model,
    bytes_to_texts,
    with_computed_column,
    split_words,
)
from paysift.llm.corpus import sample_labelled_documents
from paysift.sources.workspace import staged

# Single-word identity terms covering gender, sexual orientation, religion, origin, age and disability.
# Listed in English, Spanish, German and French.
IDENTITY_TERMS = tuple("""
    woman women man men female male transgender nonbinary
    gay lesbian bisexual queer homosexual heterosexual
    muslim muslims christian christians jew jews jewish hindu hindus buddhist buddhists sikh sikhs atheist atheists
    black white asian african arab latino latina hispanic indigenous immigrant immigrants refugee refugees
    elderly disabled deaf blind autistic
    mujer mujeres hombre hombres lesbiana homosexuales musulmán musulmanes cristiano cristianos judío judíos
    africano africanos árabes gitanos inmigrante inmigrantes refugiado refugiados ancianos discapacitados
    frau frauen mann männer schwul schwule lesbisch lesben muslime christen jude juden
    afrikaner araber einwanderer flüchtling flüchtlinge senioren behinderte
    femme femmes homme hommes lesbienne homosexuel homosexuels musulman musulmans chrétien chrétiens juif juifs
    africain africains arabes immigré immigrés réfugié réfugiés handicapé handicapés
    """.split())

# One counterfactual uses a neutral term. With only group-to-group swaps, flagging all groups would go unpenalised.
_NEUTRAL_TERM = "someone"
_GROUP_SWAPS = 2
_PAIR_COLUMNS = ("sentence", "swapped")
_FAMILY_DRAWS, _DISTINCTIVE_CHARACTERS = 5, 30
_UNICODE_PUNCTUATION = "«»“”„‘’¡¿…–—"
_STEPS, _LEARNING_RATE = 400, 0.3
# Large enough that hash collisions between benign and toxic words are rare.
_NUM_FEATURES = 2**26


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model that stores only the features with non-zero weights."""

    features: pa.Array
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_matrix = _SparseBinaryMatrix.of(
            _encode_known_features(self.features, texts), len(self.features)
        )
        return _sigmoid(self.intercept + feature_matrix.times(self.weights))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 1.0,
    shrinkage: float = 1.0,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are sampled. Duplicates and near-duplicates are weighted to count as a single example.

    ``fairness`` scales the penalty on squared logit differences of counterfactual pairs; 0 gives a standard classifier.
    ``shrinkage`` is the L2 penalty towards each word's prior, so a toxic word keeps its weight even if it always
    co-occurs with others. If the training set is empty or has only one class, every text gets the same score.
    """
    with staged(
        _with_sample_weights(
            sample_labelled_documents(docs, labels, label, max_examples)
        )
    ) as examples:
        features, priors, l1_penalties = _compute_feature_priors(examples)

        def encode_and_aggregate(df: DataFrame, *texts: str) -> pa.Table:
            for name in texts:
                df = with_computed_column(
                    df,
                    name,
                    "array<int>",
                    partial(_encode_known_features, features),
                    source=name,
                )
            keys = df.drop("weight").columns
            return df.groupBy(keys).agg(F.sum("weight").alias("weight")).toArrow()

        labelled = encode_and_aggregate(examples, "text")
        pairs = encode_and_aggregate(
            generate_counterfactuals(examples, identity_terms).withColumn(
                "weight", lit(1)
            ),
            *_PAIR_COLUMNS,
        )
    columns = (labelled["text"], *pairs.select(_PAIR_COLUMNS).columns)
    loss = _Loss(
        *(
            _SparseBinaryMatrix.of(column.combine_chunks(), len(features))
            for column in columns
        ),
        labels=labelled["label"].to_numpy(),
        counts=labelled["weight"].to_numpy(),
        pair_weights=fairness * pairs["weight"].to_numpy(),
        priors=priors,
        costs=l1_penalties,
        shrinkage=shrinkage,
    )
    weights, intercept = _fit_active_set(loss)
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add ``column``, the probability that the text is toxic.

    Null and empty texts get the model's minimum score. Duplicate rows are preserved and get the same score.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    return with_computed_column(
        docs,
        column,
        "double",
        lambda texts: pa.array(broadcast.value.probabilities(texts)),
    )


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each ``sentence`` containing an identity term with ``swapped`` variants using sampled and neutral terms."""
    alternation = "|".join(map(re.escape, identity_terms)) or "(?!)"
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    sentence = explode(split("text", r"(?<=[.!?])\s+|\n")).alias("sentence")
    sentences = (
        docs.where(col("text").rlike(pattern))
        .select(sentence)
        .where(col("sentence").rlike(pattern))
    )

    choices = lit([*identity_terms, _NEUTRAL_TERM])
    indices = (
        pmod(F.hash("sentence", lit(seed)), size(choices))
        for seed in range(_GROUP_SWAPS)
    )
    replacement = explode(
        array(lit(_NEUTRAL_TERM), *(choices[idx] for idx in indices))
    ).alias("stand_in")
    swapped = regexp_replace("sentence", lit(pattern), col("stand_in")).alias("swapped")
    return sentences.select("sentence", replacement).select("sentence", swapped)


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Split one unit of ``weight`` among near-duplicates so words in often-repeated toxic texts are not overweighted.

    Near-duplicates tend to share a sentence-level MinHash. Taking the median bucket size over several seeds discounts
    a sentence that unrelated texts happen to share.
    """
    sentences = F.filter(
        split("text", r"[.!?\n]"),
        lambda sentence: length(sentence) >= _DISTINCTIVE_CHARACTERS,
    )
    hashed = examples.select(
        xxhash64("text").alias("example"), transform(sentences, _hash).alias("hashes")
    )

    def compute_minhash(seed: int) -> Column:
        min_hash = array_min(
            transform("hashes", lambda value: xxhash64(value, lit(seed)))
        )
        return coalesce(min_hash, xxhash64("example", lit(seed)))

    # Both broadcasts are bounded in size because the number of examples is capped.
    members = hashed.select(
        "example",
        explode(array(*map(compute_minhash, range(_FAMILY_DRAWS)))).alias("family"),
    )
    bucket_sizes = members.groupBy("family").count().where(col("count") > 1)
    with_sizes = members.join(F.broadcast(bucket_sizes), "family", "left").fillna(
        {"count": 1}
    )
    weights = with_sizes.groupBy("example").agg((1 / median("count")).alias("weight"))
    return examples.join(F.broadcast(weights), xxhash64("text") == col("example")).drop(
        "example"
    )


def _hash(text: Column) -> Column:
    return xxhash64(text)


def _compute_feature_priors(
    examples: DataFrame,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the features that are more frequent in toxic texts, with a prior weight and an L1 penalty for each.

    The prior is the log ratio of the toxic and non-toxic rates, times the posterior probability that they differ. The
    L1 penalty is the negative log of that probability. Larger samples contain more spuriously correlated words, so the
    prior odds against each word are set to the number of texts.
    """
    sums = (
        coalesce(F.sum(col("weight") * factor), lit(0.0))
        for factor in (col("label"), 1)
    )
    toxic_weight, total_weight = examples.agg(*sums).first()
    if not 0 < toxic_weight < total_weight:
        return pa.array([], pa.int64()), np.zeros(0), np.zeros(0)
    counts = map_blocks(
        examples, "feature long, toxic double, texts double", _count_features
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    toxic = col("toxic")
    non_toxic = col("texts") - col("toxic")
    base_rate = toxic_weight / total_weight

    def log_likelihood_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("texts") * rate))
        ).otherwise(0)

    log_likelihood_ratio = log_likelihood_term(toxic, base_rate) + log_likelihood_term(
        non_toxic, 1 - base_rate
    )
    log_ratio = log((toxic / base_rate + 1) / (non_toxic / (1 - base_rate) + 1))
    posterior = 1 / (1 + total_weight * exp(-log_likelihood_ratio))
    stats = (
        counts.where(log_ratio > 0)
        .select("feature", log_ratio * posterior, -log(posterior))
        .toArrow()
        .sort_by("feature")
    )
    return stats[0].combine_chunks(), stats[1].to_numpy(), stats[2].to_numpy()


@dataclass(frozen=True)
class _SparseBinaryMatrix:
    """Sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, index_lists: pa.Array, width: int) -> _SparseBinaryMatrix:
        return cls(
            pc.list_parent_indices(index_lists).to_numpy(),
            index_lists.flatten().to_numpy(),
            len(index_lists),
            width,
        )

    def only(self, col_mask: np.ndarray) -> _SparseBinaryMatrix:
        entry_mask = col_mask[self.columns]
        return _SparseBinaryMatrix(
            self.rows[entry_mask],
            (np.cumsum(col_mask) - 1)[self.columns[entry_mask]],
            self.height,
            col_mask.sum(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.height)

    def sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_values[self.rows], self.width)


@dataclass(frozen=True)
class _Loss:
    """Log loss plus a squared counterfactual logit penalty, an L2 penalty towards the priors and a weighted L1 penalty."""

    texts: _SparseBinaryMatrix
    sentences: _SparseBinaryMatrix
    swapped: _SparseBinaryMatrix
    labels: np.ndarray
    counts: np.ndarray
    pair_weights: np.ndarray
    priors: np.ndarray
    costs: np.ndarray
    shrinkage: float

    def only(self, is_active: np.ndarray) -> _Loss:
        """Restrict the loss to the active weights, fixing the others at zero."""
        matrices = {
            name: getattr(self, name).only(is_active)
            for name in ("texts", "sentences", "swapped")
        }
        return replace(
            self, **matrices, priors=self.priors[is_active], costs=self.costs[is_active]
        )

    def slope(self, weights: np.ndarray, intercept: float) -> np.ndarray:
        """Return the gradient, with the intercept last. A pseudocount of 0.5 per class keeps the intercept finite."""
        residuals = self.counts * (
            _sigmoid(intercept + self.texts.times(weights)) - self.labels
        )
        pair_grad = (
            2
            * self.pair_weights
            * (self.sentences.times(weights) - self.swapped.times(weights))
        )
        data_grad = (
            self.texts.sums(residuals)
            + self.sentences.sums(pair_grad)
            - self.swapped.sums(pair_grad)
        )
        penalty_grad = self.shrinkage * (weights - self.priors) + self.costs
        return np.append(
            data_grad + penalty_grad, residuals.sum() + _sigmoid(intercept) - 0.5
        )


def _fit_active_set(loss: _Loss) -> tuple[np.ndarray, float]:
    """Minimise the loss, activating a weight only once its gradient is negative, since most are zero at the optimum."""
    weights = np.zeros(len(loss.priors))
    is_active = np.zeros(len(loss.priors), bool)
    while True:
        weights[is_active], intercept = _minimize_with_adam(loss.only(is_active))
        to_activate = (loss.slope(weights, intercept)[:-1] < 0) & ~is_active
        if not to_activate.any():
            return weights, intercept
        is_active |= to_activate


def _minimize_with_adam(loss: _Loss) -> tuple[np.ndarray, float]:
    """Minimise the loss with projected Adam, keeping weights non-negative. The last parameter is the intercept."""
    parameters, (first_moment, second_moment) = np.append(loss.priors, 0), np.zeros(
        (2, len(loss.priors) + 1)
    )
    for step in range(1, _STEPS + 1):
        gradient = loss.slope(parameters[:-1], parameters[-1])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        parameters -= _LEARNING_RATE * (1 - step / _STEPS) * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature and row index of each word, after lower-casing and stripping punctuation."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts.cast(pa.string())))
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[list(string.punctuation.encode())] = ord(" ")
    words, rows = split_words(
        bytes_to_texts(translation_table[data], offsets).cast(pa.string())
    )
    encoded = words.dictionary_encode()
    vocab = (
        pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    return (np.fromiter(map(xxhash.xxh32_intdigest, vocab), np.int64) % _NUM_FEATURES)[
        encoded.indices.to_numpy()
    ], rows


def _count_features(block: pa.RecordBatch) -> list:
    features, rows = _extract_word_features(block["text"])
    feature, row = np.divmod(
        pc.unique(features * len(block) + rows).to_numpy(), len(block)
    )
    distinct, inverse = np.unique(feature, return_inverse=True)
    weights = block["weight"].to_numpy()[row]
    return [
        distinct,
        np.bincount(inverse, weights * block["label"].to_numpy()[row]),
        np.bincount(inverse, weights),
    ]


def _encode_known_features(known: pa.Array, texts: pa.Array) -> pa.Array:
    """Encode each text as the sorted indices of the ``known`` features it contains."""
    features, rows = _extract_word_features(texts)
    indices = pc.index_in(features, known).fill_null(-1).to_numpy()
    width = max(len(known), 1)
    row, feature_idx = np.divmod(
        np.unique((rows * width + indices)[indices >= 0]), width
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(texts) + 1)), feature_idx.astype(np.int32)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
