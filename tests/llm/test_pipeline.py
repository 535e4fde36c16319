import random
from collections import Counter

import pytest

import corpus_pipeline
from paysift.llm.corpus import read_corpus_table
from paysift.llm.simhash import find_near_duplicates
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def test_pipeline_applies_every_stage(spark, supplied_data, tmp_path):
    data_dir = supplied_data / "sf0.1"
    tokens_df = corpus_pipeline.run(spark, data_dir, tmp_path)
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    stage_dfs = [
        read_corpus_table(spark, tmp_path, name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    passed_ids = {doc_id for doc_id, _ in filtered}
    label_matches = [
        (doc_id in passed_ids) == quality
        for doc_id, quality in collect_sorted_rows(labels_df, "doc_id", "quality")
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
    assert filtered.keys() > exact_deduped.keys() > near_deduped.keys() > mixed.keys()
    assert len(exact_deduped) == len({"".join(text.split()) for _, text in filtered})
    assert find_near_duplicates(stage_dfs[2]).where("doc_id != component_id").isEmpty()

    n_deduped_words, n_mixed_words = (
        sum(len(text.split()) for _, text in row_counts.elements())
        for row_counts in (near_deduped, mixed)
    )
    assert max(mixed.values()) in (2, 3) and n_mixed_words == pytest.approx(
        n_deduped_words, rel=0.03
    )
    assert collect_sorted_rows(tokens_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id, _ in mixed.elements()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, name, stage):
    long_text = generate_prose(random.Random(1), 10_000)
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            (50, long_text),
            (50, long_text),
        ],
    )
    result_df = stage(spark, docs_df, small_dir)
    assert name == "tokenize" or result_df.dtypes == docs_df.dtypes
    doc_ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
    assert doc_ids.count(50) == (1 if name.endswith("dedup") else 2)
    # The first four texts are blank: one null, one empty and two whitespace-only.
    expected_blank_ids = {
        "quality_filter": [],
        "exact_dedup": [3],
        "simhash_dedup": [0],
        "source_mix": [],
        "tokenize": range(4),
    }
    assert [doc_id for doc_id in doc_ids if doc_id in range(4)] == list(
        expected_blank_ids[name]
    )
    assert (
        collect_sorted_rows(stage(spark, documents(spark, []), small_dir), "doc_id")
        == []
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.dedup_exact, corpus_pipeline.dedup_near]
)
def test_dedup_breaks_id_and_text_ties_by_remaining_columns(spark, small_dir, stage):
    docs_df = documents(spark, [(1, "same", "en", source) for source in "dbeacf"])
    assert collect_sorted_rows(stage(spark, docs_df, small_dir), "source") == [("a",)]
    assert collect_sorted_rows(
        stage(spark, docs_df.select("doc_id", "text"), small_dir)
    ) == [(1, "same")]
