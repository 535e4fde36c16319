"""Deduplicates passages using sliding windows (spans) of sentences.

Every span is hashed, the hashes are joined across the corpus, and the sentences of all but the first occurrence are
removed. The search uses only hashes and positions; the text is shuffled once, to apply the removals.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, struct

from paysift.llm.blocks import hash_slices, map_blocks
from paysift.llm.corpus import select_valid_documents, eager_shuffle_cleanup
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint, staged

# Matches a newline, a full-width terminator, or ".", "!" or "?" followed by any closing quotes/brackets and whitespace.
_SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<![.!?])|["'”’»)\]]*\s)\s*""")


@dataclass(frozen=True)
class SpanRule:
    """Defines which runs of consecutive sentences form a span.

    Every run of ``sentences`` sentences is a span, regardless of byte length. Three-sentence spans repeat by chance
    too often in a large corpus, since many sentences are only a word or two long.

    A long passage may have fewer sentences, or start mid-sentence. If ``long_bytes`` is set, a window of that many
    bytes ending at any sentence boundary is also a span. A sentence's length is its UTF-8 size without surrounding
    whitespace, plus one. A partial sentence at the start of such a span must match, but is not removed.
    """

    sentences: int = 4
    long_bytes: int | None = None

    def __post_init__(self):
        if self.sentences < 1 or self.long_bytes is not None and self.long_bytes < 1:
            raise ValueError("A span needs at least one sentence and one byte.")


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that concatenating them restores the input."""
    bounds = [
        0,
        *(
            match.end()
            for match in _SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
        ),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(bounds) if start < end]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences of every span that also occurs under a smaller ``doc_id`` or earlier in the same text.

    Spans are matched exactly against the original input, ignoring whitespace between sentences. Returns ``doc_id``,
    the remaining ``text``, ``n_sentences`` and ``n_removed`` (sentences) for each row with a non-null id.
    Null text becomes an empty string. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash.
    """
    texts = select_valid_documents(docs).withColumn("version", F.hash("text"))
    schema = "doc_id long, version int, first int, end int, span binary"
    position = struct("doc_id", "version", "first")

    with eager_shuffle_cleanup(docs.sparkSession), staged(
        map_blocks(texts, schema, partial(_extract_spans, rule))
    ) as spans:
        span_counts = spans.groupBy("span").agg(
            count("*").alias("uses"), F.min(position).alias("origin")
        )
        repeated_spans = Lookup.of(
            span_counts.where(col("uses") > 1).drop("uses"), "span"
        )
        duplicates = join_lookups(spans, repeated_spans, how="inner").where(
            position != col("origin")
        )
        removals = checkpoint(
            duplicates.groupBy("doc_id", "version").agg(
                collect_set(array("first", "end")).alias("cuts")
            )
        )

    with_removals = texts.join(removals, ["doc_id", "version"], "left")
    return map_blocks(
        with_removals,
        "doc_id long, text string, n_sentences long, n_removed long",
        _remove_sentences,
    )


def _extract_spans(rule: SpanRule, block: pa.RecordBatch) -> list:
    """Extract the shortest span starting at each sentence and the shortest ending at each; these cover longer spans."""
    doc_sentences = [split_sentences(text) for text in block["text"].to_pylist()]
    encoded = [
        sentence.strip().encode()
        for sentences in doc_sentences
        for sentence in sentences
    ]
    text_bounds = np.cumsum([0, *map(len, doc_sentences)])
    boundary = np.arange(len(encoded) + 1)
    offset = np.cumsum([0, *map(len, encoded)]) + boundary

    forward_end = boundary + rule.sentences
    lookback = boundary - rule.sentences
    back_start = np.where(lookback < 0, -1, offset.take(lookback, mode="clip"))
    if rule.long_bytes:
        forward_end = np.minimum(
            forward_end, np.searchsorted(offset, offset + rule.long_bytes)
        )
        back_start = np.maximum(
            back_start, np.minimum(offset - rule.long_bytes, offset[boundary - 1])
        )
    back_first = np.searchsorted(offset, back_start)
    is_new_span = (back_start >= 0) & (
        (offset[back_first] != back_start) | (forward_end[back_first] != boundary)
    )
    start = np.concatenate([offset, back_start[is_new_span]])
    end = np.concatenate([forward_end, boundary[is_new_span]])

    row = np.searchsorted(offset[text_bounds], start, "right") - 1
    within_doc = (row == np.searchsorted(text_bounds, end - 1, "right") - 1) & (
        end <= len(encoded)
    )
    row = row[within_doc]
    start = start[within_doc]
    end = end[within_doc]
    first = np.searchsorted(offset, start)
    hashes = hash_slices(b"\n".join([b"", *encoded]), start, offset[end])
    return [
        block["doc_id"].take(row),
        block["version"].take(row),
        *([first, end] - text_bounds[row]),
        hashes,
    ]


def _remove_sentences(block: pa.RecordBatch) -> list:
    texts = []
    sentence_counts = []
    removed_counts = []
    for text, removals in zip(block["text"].to_pylist(), block["cuts"], strict=True):
        sentences = split_sentences(text)
        keep_mask = [True] * len(sentences)
        for first, end in (
            removals.values.flatten().to_numpy().reshape(-1, 2).tolist()
            if removals.is_valid
            else ()
        ):
            keep_mask[first:end] = [False] * (end - first)
        texts.append("".join(compress(sentences, keep_mask)))
        sentence_counts.append(len(keep_mask))
        removed_counts.append(keep_mask.count(False))
    return [block["doc_id"], texts, sentence_counts, removed_counts]
