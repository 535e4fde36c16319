import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from paysift.llm.content_sort import drop_exact_duplicates, find_exact_duplicates
from paysift.session import session_settings
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents


def brute_force_duplicates(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("ranges", [1, 8, 50])
def test_matches_brute_force_for_any_partition_count(spark, ranges):
    rng = random.Random(ranges)
    texts = ["".join(rng.choices("aé \n\x00", k=rng.randrange(5))) for _ in range(400)]
    texts += [
        "one long opening that all share " + rng.choice("xy ") for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += ["z" * 1_000_000 + suffix for suffix in ("a", " a", "b")]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        assert collect_sorted_rows(
            find_exact_duplicates(documents(spark, enumerate(texts)))
        ) == brute_force_duplicates(texts)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = documents(
        spark, [(1, "ab"), (3, "a  b"), (2, "a\tb\n"), (4, "a b"), (5, "AB")]
    )
    assert collect_sorted_rows(find_exact_duplicates(docs_df), "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 5),
    ]


def test_skewed_group_is_split_across_partitions(spark):
    text = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    duplicates_df = find_exact_duplicates(
        spark.range(20_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert (
        max(
            size
            for _, size in duplicates_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5000
    )
    assert collect_sorted_rows(
        duplicates_df.where("keep_id = 0").groupBy("group_size", "kept").count()
    ) == [
        (10_000, False, 9999),
        (10_000, True, 1),
    ]


def test_deduplicates_identical_rows_and_drops_null_ids(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a  "), (3, "b")])
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), "doc_id", "group_size", "kept"
    ) == [
        (1, 3, False),
        (1, 3, True),
        (2, 3, False),
        (3, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (3, "b"),
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
