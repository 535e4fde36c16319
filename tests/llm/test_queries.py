"""The operators with their production settings, on the supplied tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from paysift.llm import queries, queries_sql
from paysift.llm.corpus import read_corpus_table
from tests.helpers import assert_same_table, collect_sorted_rows, run_sql
from tests.llm import (
    test_maximal_repeats,
    test_secret_scan,
    test_simhash,
    test_vantage_trees,
)


def read_column(data_dir, table: str, sort_key: str, name: str) -> list:
    return (
        pq.read_table(f"{data_dir}/{table}.parquet").sort_by(sort_key)[name].to_pylist()
    )


def test_exact_dedup_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        queries.exact_dedup(spark, medium_dir),
        run_sql(queries_sql.EXACT_DEDUP, medium_dir),
    )


def test_benchmark_search_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        queries.benchmark_search(spark, medium_dir),
        run_sql(queries_sql.BENCHMARK_SEARCH, medium_dir),
    )


def test_filter_interactions_match_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.FILTER_INTERACTIONS, medium_dir)
    assert_same_table(queries.filter_interactions(spark, medium_dir), expected)


def test_secret_spans_include_all_regex_matches(spark, medium_dir):
    actual = collect_sorted_rows(queries.secret_spans(spark, medium_dir))
    for row, text in zip(
        actual, read_column(medium_dir, "documents", "doc_id", "text"), strict=True
    ):
        spans = [
            "{}:{}:{}".format(*span)
            for span in test_secret_scan.find_secrets_by_pattern(text or "")
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row[5].split(","))
    assert any(n_assign and n_hex for _, n_assign, _, n_hex, *_ in actual)


def test_suffix_array_dedup_matches_brute_force(spark, small_dir):
    texts = read_column(small_dir, "documents", "doc_id", "text")
    expected = test_maximal_repeats.brute_force_repeats(texts, 400)
    repeated_word_counts = test_maximal_repeats.count_repeated_words(texts, 51)
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, small_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(ranges),
            hashlib.sha256(deduped).hexdigest(),
            deduped,
            ranges,
            repeated_word_counts[doc_id],
        )
        for doc_id, n_bytes, ranges, deduped in expected
    ]


def test_simhash_dedup_matches_brute_force(spark, small_dir):
    fingerprints = [
        test_simhash.fingerprint(text)
        for text in read_column(small_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in test_simhash.components(fingerprints, 2)
    ]
    assert collect_sorted_rows(queries.simhash_dedup(spark, small_dir)) == expected


def test_embedding_neighbours_meet_recall_target(spark, supplied_data):
    embeddings = np.array(
        read_column(supplied_data / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    expected = test_vantage_trees.brute_force_knn(
        embeddings, range(0, len(embeddings), 100)
    )
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, supplied_data / "sf0.1"),
        "query_id",
        "vec_id",
        "score",
    )
    assert len(actual) == len(expected)
    assert len(
        set(actual)
        & {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
    ) >= 0.95 * len(expected)


# About 5% of documents labelled toxic contain no abusive words, so no classifier can detect them.
@pytest.mark.parametrize(
    ("query", "label", "least_rates"),
    [
        (queries.toxicity_scores, "toxic", (0.99, 0.9)),
        (queries.quality_scores, "quality", (0.95, 0.99)),
    ],
)
def test_classifiers_meet_per_class_recall_targets_on_held_out_documents(
    spark, supplied_data, query, label, least_rates
):
    data_dir = supplied_data / "sf0.1"
    labelled_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = collect_sorted_rows(
        labelled_df.groupBy(label).agg(
            avg((col("predicted") == col(label)).cast("int"))
        )
    )
    assert all(
        recall > min_recall
        for (_, recall), min_recall in zip(recalls, least_rates, strict=True)
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.toxicity_scores, 3, 1), (queries.quality_scores, 5, 0)],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query, folds, fold
):
    docs_pdf, labels_pdf = (
        pq.read_table(f"{small_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in labels_pdf.doc_id
    ]
    labels_pdf.loc[held_out_mask, ["quality", "toxic"]] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_pdf.assign(lang="xx", source="other", n_chars=0)[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_same_table(query(spark, tmp_path), query(spark, small_dir))


def test_language_prediction_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).where("held_out")
    labelled_df = predictions_df.join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        > 0.98
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.sentence_span_dedup,
        queries.exact_dedup,
        queries.embedding_neighbours,
        queries.suffix_array_dedup,
        queries.simhash_dedup,
        queries.source_mix,
        queries.benchmark_search,
        queries.filter_interactions,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, request, query):
    expected = query(spark, small_dir).toArrow()
    request.getfixturevalue("executors_keep_dying")
    assert_same_table(query(spark, small_dir), expected)
