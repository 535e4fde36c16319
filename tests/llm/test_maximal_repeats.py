import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from paysift.llm.maximal_repeats import (
    RepeatSearchConfig,
    to_byte_texts,
    remove_repeats,
    with_repeats,
)
from paysift.llm.repeat_groups import index_repeats, repeat_groups
from paysift.llm.suffix_arrays import (
    Segment,
    longest_repeats,
    prefix_intervals,
    scan_bucket,
)
from paysift.sources.workspace import checkpoint, staged
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def brute_force_repeats(texts: list[str | None], min_bytes: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + min_bytes]
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    rows = []
    for doc_id, data in enumerate(encoded):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if window_counts[data[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        ranges = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                ranges,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return rows


def generate_near_duplicates(
    rng: random.Random, count: int, base_length: int
) -> list[str]:
    """Generate overlapping substrings of a random text over a three-letter alphabet, each with a few substitutions."""
    original = rng.choices("abé", k=base_length)
    texts = []
    for _ in range(count):
        substring = original[
            rng.randrange(base_length // 2) : rng.randrange(
                base_length // 2, base_length
            )
        ]
        texts.append(
            "".join(
                rng.choice("abé") if rng.random() < 0.06 else char for char in substring
            )
        )
    return texts


def test_prefix_intervals_of_sorted_strings():
    assert list(prefix_intervals([b"a", b"ab", b"abc", b"abc", b"b"])) == [
        (3, 2, 4),
        (2, 1, 4),
        (1, 0, 4),
        (0, 0, 5),
    ]


def test_scan_bucket_returns_only_left_diverse_repeats_with_all_occurrences():
    segments = [
        Segment(b"xab#cd1", 3, 1),
        Segment(b"yab#cd2", 3, 1),
        Segment(b"xab#ce", 3, 1),
        Segment(b"b#q", 1, 2),
    ]
    actual = {}
    for suffixes, repeats in scan_bucket(segments, min_bytes=3):
        for length, first, end in repeats:
            segment_index, start = suffixes[first]
            actual[segments[segment_index].text[start : start + length]] = set(
                suffixes[first:end]
            )
    assert actual == {
        b"xab#c": {(0, 0), (2, 0)},
        b"ab#cd": {(0, 1), (1, 1)},
        b"ab#c": {(0, 1), (1, 1), (2, 1)},
        b"b#q": {(3, 0)},
    }


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(30, 8),
        RepeatSearchConfig(30, 2, max_bucket=3),
        RepeatSearchConfig(12, 12),
    ],
    ids=["whole buckets", "crowded buckets", "anchor is the window"],
)
def test_remove_repeats_matches_brute_force(spark, search):
    texts = [
        *generate_near_duplicates(random.Random(1), 60, 300),
        "z" * 31,
        "y" * 30,
        "xw" * 200,
        "pq" * 15 + "p",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, enumerate(texts)), search)
    ) == brute_force_repeats(texts, search.min_bytes)


def test_min_bytes_threshold_is_exact_for_long_texts(spark, large_scale_plans):
    long_text = generate_prose(random.Random(2), 4000)
    excerpts = [
        long_text[32_500:32_900],
        long_text[99_000:99_399],
        long_text[-200:] + "#",
        "#" + long_text[:5000],
    ]
    texts = [long_text, *excerpts, "a" * 100_000]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, enumerate(texts)))
    ) == brute_force_repeats(texts, 400)


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = generate_prose(random.Random(3), 80)
    docs_df = documents(
        spark,
        [
            (1, f"a{passage}b"),
            (2, f"cd{passage}e{passage}"),
            (3, generate_prose(random.Random(4), 80)),
        ],
    )
    groups_df = repeat_groups(docs_df)
    length = len(passage)
    assert collect_sorted_rows(groups_df, "doc_id", "start", "length") == [
        (1, 1, length),
        (2, 2, length),
        (2, length + 3, length),
    ]
    assert groups_df.select("repeat_id").distinct().count() == 1


def brute_force_maximal_repeats(texts: list[str | None], min_bytes: int) -> list[tuple]:
    """Return (length, positions) for each repeated substring that cannot be extended left or right."""
    encoded = [(text or "").encode() for text in texts]
    occurrences = defaultdict(list)
    for doc_id, data in enumerate(encoded):
        for start in range(len(data)):
            for end in range(start + min_bytes, len(data) + 1):
                adjacent_bytes = (
                    data[offset] if 0 <= offset < len(data) else object()
                    for offset in (start - 1, end)
                )
                occurrences[data[start:end]].append(((doc_id, start), *adjacent_bytes))
    candidates = (
        (len(substring), *zip(*matches, strict=True))
        for substring, matches in occurrences.items()
    )
    return sorted(
        (length, list(positions))
        for length, positions, left, right in candidates
        if len({*left}) > 1 and len({*right}) > 1
    )


def group_occurrences(occurrences_df) -> list[tuple]:
    groups = defaultdict(list)
    for repeat_id, length, doc_id, start in collect_sorted_rows(occurrences_df):
        groups[repeat_id, length].append((doc_id, start))
    return sorted((length, positions) for (_, length), positions in groups.items())


@pytest.mark.parametrize(
    ("search", "max_task_bytes"),
    [
        (RepeatSearchConfig(25, 6), 10**6),
        (RepeatSearchConfig(25, 6, max_bucket=8), 250),
    ],
    ids=["whole groups", "crowded groups"],
)
def test_repeat_groups_match_brute_force_maximal_repeats(spark, search, max_task_bytes):
    texts = [
        *generate_near_duplicates(random.Random(5), 25, 200),
        "xw" * 17,
        "z" * 30,
        "z" * 30,
        *EDGE_CASE_TEXTS,
    ]
    groups_df = repeat_groups(
        documents(spark, enumerate(texts)), search, max_task_bytes
    )
    assert group_occurrences(groups_df) == brute_force_maximal_repeats(texts, 25)


def test_deep_tree_of_near_duplicates_is_split_with_few_checkpoints(spark):
    original = generate_prose(random.Random(6), 8)
    texts = [original[:end] + "#" for end in range(25, 125)]
    with patch(
        "paysift.llm.repeat_groups.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        groups_df = repeat_groups(
            documents(spark, enumerate(texts)),
            RepeatSearchConfig(25, 6),
            max_task_bytes=1000,
        )
    assert checkpoint_spy.call_count < 15
    assert group_occurrences(groups_df) == brute_force_maximal_repeats(texts, 25)


@pytest.mark.parametrize(
    "max_task_bytes", [10**6, 10], ids=["whole nodes", "crowded nodes"]
)
def test_index_counts_occurrences_and_lists_them_for_filtered_groups(
    spark, max_task_bytes
):
    docs_df = documents(
        spark,
        [(1, "1abcdefgh2"), (2, "3abcdefgh4"), (3, "abcde5abcde"), (4, "3abcdefgh4")],
    )
    index = index_repeats(docs_df, RepeatSearchConfig(5, 2), max_task_bytes)
    assert collect_sorted_rows(index.groups, "length", "n_occurrences") == [
        (5, 5),
        (8, 3),
        (10, 2),
    ]
    occurrences_df = index.where(col("n_occurrences") > 3).occurrences()
    assert collect_sorted_rows(occurrences_df, "doc_id", "start") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 6),
        (4, 1),
    ]


def test_suffixes_of_long_near_duplicates_are_truncated_at_next_edit(
    spark, large_scale_plans
):
    original = generate_prose(random.Random(7), 1000)[:40_000]
    edit_interval = 1000
    edited = "".join(
        "#" if offset % edit_interval == 0 else char
        for offset, char in enumerate(original)
    )
    with patch("paysift.llm.repeat_groups.staged", wraps=staged) as staged_spy:
        groups_df = repeat_groups(
            documents(spark, enumerate([original, original, edited]))
        )
    repeats_between_edits = [
        (999, [(doc_id, start) for doc_id in range(3)])
        for start in range(1, len(original), edit_interval)
    ]
    assert group_occurrences(groups_df) == [
        *repeats_between_edits,
        (len(original), [(0, 0), (1, 0)]),
    ]
    (suffixes_df,) = staged_spy.call_args.args
    assert suffixes_df.agg(F.sum(F.length("text"))).first()[0] < 4 * len(original)


def test_duplicate_rows_count_as_repeats_and_null_ids_are_ignored(spark):
    docs_df = documents(
        spark, [(1, "abcdef"), (1, "abcdef"), (1, "uvwxyz"), (None, "uvwxyz")]
    )
    assert collect_sorted_rows(
        remove_repeats(docs_df, RepeatSearchConfig(4, 2)), "doc_id", "kept"
    ) == [(1, b""), (1, b""), (1, b"uvwxyz")]
    assert (
        collect_sorted_rows(
            repeat_groups(docs_df, RepeatSearchConfig(4, 2)),
            "length",
            "doc_id",
            "start",
        )
        == [(6, 1, 0)] * 2
    )


def test_heavily_duplicated_row_does_not_skew_buckets_or_duplicate_ranges(spark):
    texts_df = to_byte_texts(documents(spark, [(1, "abcd")] * 300))
    with patch("paysift.llm.maximal_repeats.staged", wraps=staged) as staged_spy:
        result_df = with_repeats(
            texts_df, RepeatSearchConfig(4, 2, max_bucket=8), longest_repeats
        )
    assert staged_spy.call_count == 2
    assert (
        collect_sorted_rows(result_df.select(size("ranges").alias("ranges")))
        == [(1,)] * 300
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    assert repeat_groups(documents(spark, [])).count() == 0


def count_repeated_words(texts: list[str | None], ngram_size: int) -> list[int]:
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for i in range(ngram_size)
            }
        )
        for ngrams in ngrams_by_doc
    ]


def test_repeated_word_count_ignores_whitespace_differences(spark):
    rng = random.Random(8)
    separators = [" ", "\n", "  \t"]
    texts = [
        "".join(
            rng.choice(["a", "bé", "ccc"]) + rng.choice(separators)
            for _ in range(n_words)
        )
        for n_words in range(40)
    ]
    texts += EDGE_CASE_TEXTS
    result_df = remove_repeats(documents(spark, enumerate(texts)), passage_words=7)
    assert collect_sorted_rows(result_df, "doc_id", "n_repeated_words") == list(
        enumerate(count_repeated_words(texts, 7))
    )
