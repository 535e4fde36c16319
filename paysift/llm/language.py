"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is encoded in the
longest context in which it was observed, plus an escape cost for each longer context. Escapes use method C, with
full exclusion of the bytes that a longer context would have encoded. Counts are not updated during scoring, so a
text's code length is exact and independent of other texts. The prediction is the language with the shortest code.

Each byte n-gram is packed into one integer: a sentinel 1 followed by the bytes. Its context is all but the last byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from paysift.llm.blocks import (
    BATCH_BYTES,
    texts_to_bytes,
    map_blocks,
    broadcast_model,
    with_computed_column,
)
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint_and_count

UNDETERMINED = "und"

_MAX_ORDER = 6
_CHUNK_BYTES = 2**21
_MAX_BROADCAST_NGRAMS = 30_000_000


class ContextTree:
    """Static n-gram counts for one language. Must include every n-gram's suffixes, as counts from text always do."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, starts, self._followers = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, starts)

        # Counts of each context's successor bytes in the next shorter context, where they are excluded after an escape.
        suffix_counts = np.zeros_like(self._counts)
        for size in range(1, order + 1):
            mask = self._grams >> 8 * (size + 1) == 1
            suffix_counts[mask] = self._counts[
                np.searchsorted(self._grams, _ngram_suffix(self._grams[mask], size))
            ]
        self._excluded = np.add.reduceat(suffix_counts, starts)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        excluded_count, excluded_bytes = np.zeros((2, len(ngrams)), np.int64)
        for size in range(self._order + 1, 0, -1):
            rows = np.flatnonzero(is_pending & (ngrams >= 256**size))
            node, has_context = _search_sorted(
                self._contexts, _ngram_suffix(ngrams[rows], size) >> 8
            )
            rows, node = rows[has_context], node[has_context]
            idx, is_seen = _search_sorted(
                self._grams, _ngram_suffix(ngrams[rows], size)
            )
            escape = self._followers[node] - excluded_bytes[rows]
            total = self._totals[node] - excluded_count[rows] + escape
            # Escaping from a context costs zero bits if all of its successors are excluded.
            bits[rows] += np.log2(
                np.maximum(total, 1)
                / np.maximum(np.where(is_seen, self._counts[idx], escape), 1)
            )
            is_pending[rows[is_seen]] = False
            excluded_count[rows], excluded_bytes[rows] = (
                self._excluded[node],
                self._followers[node],
            )
        bits[is_pending] += np.log2(256 - excluded_bytes[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, bounds in _iter_ngram_chunks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            rows = np.flatnonzero(np.diff(bounds))
            for column, tree in enumerate(self.trees.values()):
                lengths[rows, column] += np.add.reduceat(
                    tree.bits(distinct)[indices], bounds[rows]
                )
        return lengths


def train_language_model(
    docs: DataFrame, order: int = 3, max_examples: int = 100_000
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on the rows with a non-null ``lang``.

    Languages with more than ``max_examples`` rows are downsampled to about that many by a hash of the text. This
    bounds the model size and keeps each language's tree independent of the others. Duplicate rows are counted
    separately, and languages with no text are omitted.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), col("text").cast("string")
    )
    is_sampled = (xxhash64("text") / 2.0**64 + 0.5) * col("count") <= max_examples
    examples = (
        join_lookups(labelled, Lookup.of(labelled.groupBy("lang").count(), "lang"))
        .where(is_sampled)
        .drop("count")
    )
    schema = "lang string, gram long, count long"
    longest_ngrams = map_blocks(
        examples, schema, partial(_count_ngrams, order), block_bytes=BATCH_BYTES
    )
    longest_ngrams = longest_ngrams.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )

    sentinel = explode(
        array(*(lit(256**size).cast("long") for size in range(1, order + 2)))
    )
    exploded = longest_ngrams.withColumn("lead", sentinel).where(
        col("gram") >= col("lead")
    )
    suffix = (col("gram") % col("lead") + col("lead")).alias("gram")
    counts, num_ngrams = checkpoint_and_count(
        exploded.groupBy("lang", suffix).agg(F.sum("count").alias("count"))
    )
    if num_ngrams > _MAX_BROADCAST_NGRAMS:
        raise ValueError(
            f"A model of {num_ngrams} strings is too large to broadcast. Lower the order or max_examples."
        )

    counts_table, trees = counts.toArrow(), {}
    for language in sorted(pc.unique(counts_table["lang"]).to_pylist()):
        lang_counts = counts_table.filter(pc.equal(counts_table["lang"], language))
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability among the model's languages as ``score``, and the text's ``code_bits``.

    Ties go to the language whose name sorts first. Texts that are null or contain no letters are labelled ``und``
    with score 0 and null ``code_bits``, as are all texts if the model is empty.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return_type = "struct<lang_pred: string, score: double, code_bits: double>"
    scored = with_computed_column(
        docs,
        "lang_pred",
        return_type,
        lambda texts: _predict_languages(model_bc.value, texts),
        "text",
        BATCH_BYTES,
    )
    return scored.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score", "code_bits")}
    )


def _count_ngrams(order: int, block: pa.RecordBatch) -> list:
    languages = pc.unique(block["lang"])
    partial_counts = [np.zeros((3, 0), np.int64)]
    for lang_idx, language in enumerate(languages):
        for ngrams, _ in _iter_ngram_chunks(
            block["text"].filter(pc.equal(block["lang"], language)), order
        ):
            distinct, counts = pc.value_counts(ngrams).flatten()
            partial_counts.append(
                [np.full(len(counts), lang_idx), distinct.to_numpy(), counts.to_numpy()]
            )
    lang_indices, ngrams, counts = np.hstack(partial_counts)
    return [languages.take(lang_indices), ngrams, counts]


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    has_letter = pc.match_substring_regex(texts.cast(pa.string()), r"\p{L}").fill_null(
        False
    )
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
    lang_idx, (score, bits) = np.zeros(len(texts), int), np.zeros((2, len(texts)))
    if is_scorable.any():
        lengths = model.code_lengths(texts.filter(is_scorable))
        lang_idx[is_scorable], bits[is_scorable] = 1 + lengths.argmin(
            axis=1
        ), lengths.min(axis=1)
        score[is_scorable] = 1 / np.exp2(bits[is_scorable, None] - lengths).sum(axis=1)
    fields = [
        pa.array([UNDETERMINED, *model.trees]).take(lang_idx),
        score,
        pa.array(bits, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "code_bits"])


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's n-grams (each byte with up to ``order`` preceding bytes of its text) and text offsets."""
    data, offsets = texts_to_bytes(texts)
    for start in range(0, len(data), _CHUNK_BYTES):
        overlap = min(start, order)
        chunk = data[start - overlap : start + _CHUNK_BYTES]
        ngrams = np.ones(len(chunk), np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams[lag:] |= chunk[: max(len(chunk) - lag, 0)]
        bounds = np.clip(offsets - start + overlap, 0, len(chunk))
        for position in range(order):
            truncate_idx = bounds[:-1][np.diff(bounds) > position] + position
            ngrams[truncate_idx] = _ngram_suffix(ngrams[truncate_idx], position + 1)
        yield ngrams[overlap:], np.maximum(bounds - overlap, 0)


def _ngram_suffix(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & (256**size - 1) | 256**size


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
