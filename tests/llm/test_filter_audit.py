import random
from itertools import permutations

import pytest
from pyspark.sql.functions import col, when

from paysift.llm.filter_audit import audit_filters, compute_text_signals
from tests.helpers import collect_sorted_rows
from tests.llm.samples import documents


def apply_filters_sequentially(rows, filter_names: str) -> list[tuple]:
    """Compute the expected audit by filtering ``(group key, failed filters, flag)`` rows in every filter order."""
    steps = []
    for group_key in {row[0] for row in rows}:
        group_rows = [row[1:] for row in rows if row[0] == group_key]
        for order in permutations(filter_names):
            remaining, already_removed = group_rows, []
            for step, name in enumerate(order, start=1):
                removed, remaining = [row for row in remaining if name in row[0]], [
                    row for row in remaining if name not in row[0]
                ]
                redundant = sum(name in row[0] for row in already_removed)
                unique_fails = sum(row[0] == name for row in group_rows)
                flagged_removed = sum(bool(row[1]) for row in removed)
                steps.append(
                    (
                        group_key,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique_fails,
                        flagged_removed,
                    )
                )
                already_removed = already_removed + removed

    def sum_removed_across_orders(group_key, name):
        return sum(
            row[4]
            for row in steps
            if row[0] == group_key and row[1][row[2] - 1] == name
        )

    return [
        (*row, sum_removed_across_orders(row[0], row[1][row[2] - 1])) for row in steps
    ]


@pytest.mark.parametrize("names", ["A", "ZY", "ABCDE"])
def test_audit_matches_sequential_filtering_in_every_order(spark, names):
    rng = random.Random(5)
    failures = (
        "".join(name for name in names if rng.random() < 0.3) for _ in range(300)
    )
    rows = [
        (rng.choice(["en", "", None]), failed, rng.choice([True, False, None]))
        for failed in failures
    ]
    df = spark.createDataFrame(
        [*rows, ("one", "", None)], "cell string, counts string, kept boolean"
    )
    fail_conditions = {
        name: when(col("counts") != "", col("counts").contains(name)) for name in names
    }
    audit_df = audit_filters(df, fail_conditions, "cell", {"marked lost": col("kept")})
    assert audit_df.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "marked lost",
        "shapley",
    ]
    actual = collect_sorted_rows(audit_df)
    expected = apply_filters_sequentially([*rows, ("one", "", None)], names)
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_signals_for_edge_case_texts(spark, either_plan):
    texts = [None, "", " \t\x0b", "Ab ab Ab É😀|", "x " * 400_000 + "#"]
    rows = [
        *((doc_id, text, "en") for doc_id, text in enumerate(texts)),
        (0, None, "en"),
        (7, texts[3]),
        (None, "a"),
    ]
    assert collect_sorted_rows(compute_text_signals(documents(spark, rows))) == [
        (0, "en", 0, 0, 0, 0, False, False),
        (0, "en", 0, 0, 0, 0, False, False),
        (1, "en", 0, 0, 0, 0, False, True),
        (2, "en", 0, 0, 0, 3, False, False),
        (3, "en", 3, 3, 2, 12, True, False),
        (4, "en", 400_001, 2, 0, 800_001, True, False),
        (7, "", 3, 3, 2, 12, True, True),
    ]


def test_flags_all_but_first_occurrence_in_large_duplicate_group(
    spark, large_scale_plans
):
    signals_df = compute_text_signals(
        documents(spark, [(n, "same" if n % 3 else str(n)) for n in range(3000)])
    )
    assert collect_sorted_rows(signals_df, "doc_id", "is_copy") == [
        (doc_id, doc_id > 1 and doc_id % 3 > 0) for doc_id in range(3000)
    ]


def test_empty_input_returns_empty_audit_and_invalid_filter_name_raises(spark):
    signals_df = compute_text_signals(documents(spark, []))
    assert audit_filters(signals_df, {"E": col("is_copy")}).isEmpty()
    with pytest.raises(ValueError):
        audit_filters(signals_df, {"copy": col("is_copy")})
