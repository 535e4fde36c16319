"""Text quality scoring with a weighted k-nearest-neighbours classifier in a latent semantic (LSA) space.

Each text is represented as a bag of terms: words, word shapes, and counts of first-seen and repeated bigrams. The
last two detect boilerplate and spam in any language. Terms are TF-IDF weighted and projected onto the leading
singular vectors of the training texts. The training vectors are broadcast and each block of documents is multiplied
by all of them, so the neighbour search is exact and documents are never shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from paysift.llm.blocks import (
    texts_to_bytes,
    broadcast_model,
    iter_slices,
    with_computed_column,
    split_words,
)
from paysift.llm.corpus import sample_labelled_documents

# Bucket counts for feature hashing. Two extra columns count first-seen and repeated bigrams.
_WORD_COLUMNS, _SHAPE_COLUMNS = 509, 257
_NUM_TERMS = _WORD_COLUMNS + _SHAPE_COLUMNS + 2
_PRODUCTS_PER_BATCH = 2**20
# Votes are weighted by cosine similarity raised to this power, so one close match outweighs several weak ones.
SHARPNESS = 16
# Similarities within this tolerance are tied, so rounding error never decides between equidistant neighbours.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A latent space projection and the labelled training texts embedded in it as unit vectors."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector in the latent space, or as the zero vector if it has no words."""
        return _l2_normalize(_term_frequencies(texts) * self.idf @ self.axes)

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted fraction of each text's nearest neighbours that have label 1."""
        vectors = self.embed(texts)
        if not len(self.labels):
            return np.where(
                np.isin(np.arange(len(texts)), split_words(texts)[1]), 0.5, 0.0
            )
        scores, k = [], min(neighbours, len(self.labels))
        for block in np.array_split(
            vectors, 1 + len(vectors) * len(self.labels) // _PRODUCTS_PER_BATCH
        ):
            similarities = block @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            row_idx, neighbour_idx = np.nonzero(
                similarities > np.maximum(kth_similarity - _EPSILON, _EPSILON)
            )
            weights = (
                similarities[row_idx, neighbour_idx] / similarities.max(axis=1)[row_idx]
            ) ** SHARPNESS
            positive_weight, total_weight = (
                np.bincount(row_idx, w, len(block))
                for w in (weights * self.labels[neighbour_idx], weights)
            )
            scores.append(positive_weight / np.maximum(total_weight, _EPSILON))
        return np.concatenate(scores)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8000,
    dimensions: int = 64,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled, which limits the broadcast to that many vectors of length
    ``dimensions``. Texts are deduplicated, and texts without words are excluded.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        frequencies = _term_frequencies(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_TERMS, frequencies.ravel()
        )

    examples = with_computed_column(
        sample_labelled_documents(docs, labels, label_col, max_examples),
        "terms",
        "array<float>",
        featurize,
    )
    sample = (
        examples.select(xxhash64("text").alias("order"), "terms", "label")
        .toArrow()
        .sort_by("order")
    )
    frequencies = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    has_words = frequencies.any(axis=1)

    idf = 1 + np.log(
        (1 + has_words.sum()) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    tfidf = _l2_normalize(frequencies[has_words] * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    return QualityModel(
        idf,
        components,
        _l2_normalize(tfidf @ components),
        sample["label"].to_numpy()[has_words],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col``, the similarity-weighted fraction (0 to 1) of nearest neighbours that have label 1.

    ``neighbours`` sets k. Ties with the k-th neighbour are included, and only positive similarities count. Texts with
    no qualifying neighbour score 0. Null, empty and blank texts always score 0; a model with no training examples
    scores all other texts 0.5.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return with_computed_column(
        docs,
        output_col,
        "double",
        lambda texts: pa.array(model_bc.value.vote(texts, neighbours)),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, with columns unchanged. Duplicate rows are all kept or all dropped."""
    scored = score_quality(docs.select("text", struct("*").alias("document")), model)
    return scored.where(col("score") >= threshold).select("document.*")


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's count in each text."""
    words, row_idx = split_words(texts.cast(pa.string()))
    lowercased = pc.utf8_lower(words).dictionary_encode()
    word_ids = lowercased.indices.to_numpy().astype(np.int64)
    data, offsets = texts_to_bytes(lowercased.dictionary)
    hashes = np.fromiter(
        map(
            xxhash.xxh32_intdigest,
            iter_slices(data.tobytes(), offsets[:-1], offsets[1:]),
        ),
        np.int64,
    )

    # A word shape is the character class of its first, middle and last byte. Each punctuation mark is its own class.
    char_class = np.arange(256)
    char_class[128:] = ord("a")
    for characters in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        char_class[list(characters.encode())] = ord(characters[0])
    data, offsets = texts_to_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = (
        char_class[data[first]] * 131 + char_class[data[(first + last) // 2]]
    ) * 131 + char_class[data[last]]

    vocab_size = max(len(hashes), 1)
    bigrams = np.sort(
        ((row_idx[1:] * vocab_size + word_ids[1:]) * vocab_size + word_ids[:-1])[
            row_idx[1:] == row_idx[:-1]
        ]
    )
    is_repeat = np.diff(bigrams, prepend=-1) == 0

    flat_indices = [
        row_idx * _NUM_TERMS + hashes[word_ids] % _WORD_COLUMNS,
        row_idx * _NUM_TERMS + _WORD_COLUMNS + shapes % _SHAPE_COLUMNS,
        bigrams // vocab_size**2 * _NUM_TERMS
        + _WORD_COLUMNS
        + _SHAPE_COLUMNS
        + is_repeat,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS
    )
    return np.sqrt(counts.reshape(-1, _NUM_TERMS)).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
