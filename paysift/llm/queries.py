"""Queries that run each corpus operator with its production settings on the full tables of a data directory.

Model-based queries flag one fold of the documents as ``held_out`` so that accuracy can be measured on unseen data.
As job entry points, the text queries also configure the session with ``limit_arrow_batches``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from paysift.llm.blocks import limit_arrow_batches
from paysift.llm.content_sort import find_exact_duplicates
from paysift.llm.corpus import in_fold, read_corpus_table
from paysift.llm.filter_audit import audit_filters, compute_text_signals
from paysift.llm.language import identify_language, train_language_model
from paysift.llm.lexical_search import build_lexical_index, search
from paysift.llm.maximal_repeats import RepeatSearchConfig, remove_repeats
from paysift.llm.mixing import mix_sources
from paysift.llm.pieces import load_piece_model, round_trip
from paysift.llm.quality import QualityModel, score_quality, train_quality_model
from paysift.llm.secret_scan import SHAPE_RULES, find_secrets
from paysift.llm.sentence_spans import SpanRule, remove_repeated_spans
from paysift.llm.simhash import find_near_duplicates
from paysift.llm.toxicity import score_toxicity, train_toxicity_model
from paysift.llm.vantage_trees import build_index, nearest_neighbours

SPAN_RULE = SpanRule(sentences=4, long_bytes=240)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, SIMHASH_RADIUS = 3, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3

# Each pair is (number of folds, held-out fold index).
_TOXICITY_FOLD = (3, 1)
_QUALITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (4, 2)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and count the removed sentences."""
    return remove_repeated_spans(_read_documents(spark, data_dir), SPAN_RULE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is at least 0.7."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*_TOXICITY_FOLD)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the group member to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.where(col("vec_id") % 100 == 0), k=10
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and whether it is at least 0.3."""
    scored = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold(*_QUALITY_FOLD), QUALITY_THRESHOLD)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*_QUALITY_FOLD)
    )
    return train_quality_model(_read_documents(spark, data_dir), labels)


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = round_trip(_read_documents(spark, data_dir), load_piece_model(model_path))
    return encoded.select(
        "doc_id", "token_ids", size("token_ids").alias("n_tokens"), "round_trip"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's repeated substrings of 400+ bytes, and count words in repeated passages of 51+ words."""
    return remove_repeats(
        _read_documents(spark, data_dir),
        RepeatSearchConfig(min_bytes=400),
        passage_words=51,
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        col("kept").alias("cleaned"),
        col("removed").alias("runs"),
        "n_repeated_words",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by minimum code length."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_FOLD)
    predictions = identify_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking at Hamming distance <= 2."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    return mix_sources(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    ).words_taken()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of those detected by format alone."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in SHAPE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each benchmark item, to detect benchmark contamination."""
    index = build_lexical_index(_read_documents(spark, data_dir))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"), k=20)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that five common filters remove, in total and by label, per language and filter order."""
    fail_conditions = {
        "A": col("words") < 200,
        "B": 100 * col("distinct_words") < 50 * col("words"),
        "C": 100 * col("capitals") > 3 * col("code_points"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    label_flags = (
        bool_or(col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_flags)
    )
    signals = compute_text_signals(_read_documents(spark, data_dir)).join(
        labels, "doc_id", "left"
    )
    return audit_filters(
        signals,
        fail_conditions,
        losses={"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_corpus_table(spark, data_dir, "documents")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
