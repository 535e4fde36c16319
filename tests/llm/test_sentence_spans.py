import random
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysift.llm.blocks import map_blocks
from paysift.llm.sentence_spans import SpanRule, remove_repeated_spans, split_sentences
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, words


def encode_sentences(sentences: list[str]) -> bytes:
    return "".join("\n" + sentence.strip() for sentence in sentences).encode()


def brute_force_spans(texts: list[str | None], rule: SpanRule) -> list[tuple]:
    """Deduplicate by checking every sentence span of any length, with and without preceding context."""
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        sentences, removed = split_sentences(text or ""), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                prefix, span = (
                    encode_sentences(part)
                    for part in (sentences[:start], sentences[start:end])
                )
                is_eligible = end - start >= rule.sentences
                if rule.long_bytes and not is_eligible:
                    span = (prefix + span)[-max(len(span), rule.long_bytes) :]
                    is_eligible = len(span) >= rule.long_bytes
                if is_eligible:
                    removed.update(
                        range(start, end) if (span, end - start) in seen else ()
                    )
                    seen.add((span, end - start))
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        rows.append((doc_id, deduped_text, len(sentences), len(removed)))
    return rows


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    text = '\n Pi is 3.14. "Why?" she asked\n\nno stop。好！end'
    assert split_sentences(text) == [
        "\n Pi is 3.14. ",
        '"Why?" ',
        "she asked\n\n",
        "no stop。",
        "好！",
        "end",
    ]


@given(st.text('ab .!\n\t"。'))
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text


@pytest.mark.parametrize(
    "rule",
    [SpanRule(3), SpanRule(3, 40)],
    ids=["three sentences", "or fewer long ones"],
)
def test_remove_repeated_spans_matches_brute_force(spark, either_plan, rule):
    rng = random.Random(1)
    sentences = ["A.", "Bé?", "C c c c!", "Dd dd dd dd dd dd dd.", "E" * 45 + "."]
    texts = [
        "".join(
            rng.choice(sentences) + rng.choice([" ", "\n"])
            for _ in range(rng.randrange(9))
        )
        for _ in range(60)
    ]
    texts += EDGE_CASE_TEXTS
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, enumerate(texts)), rule)
    ) == brute_force_spans(texts, rule)


def test_keeps_only_first_occurrence_of_passage(spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 7)
    long_text = generate_prose(rng, 30_000)
    prefix = generate_prose(rng, 3)
    suffix = generate_prose(rng, 3)
    rows = [(5, f"{long_text} {passage}"), (9, f"{prefix} {passage} {suffix}")]
    rows += [(11, "No. Yes. No."), (12, "No. Yes. No.")]
    result_df = remove_repeated_spans(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed") == [
        (*rows[0], 0),
        (9, f"{prefix} {suffix}", 7),
        (*rows[2], 0),
        (*rows[3], 0),
    ]


def test_default_span_threshold_counts_sentences_not_bytes(spark):
    footer = "Home. Help. Log in. Top."
    long_sentence = "word " * 60 + "end."
    rows = [
        (1, f"One. {footer}"),
        (2, f"Two. {footer}"),
        (3, f"Three. {long_sentence}"),
        (4, f"Four. {long_sentence}"),
    ]
    result_df = remove_repeated_spans(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, "Two. "),
        *rows[2:],
    ]


def test_removes_only_complete_sentences_when_repeat_starts_mid_sentence(spark):
    rng = random.Random(5)
    opening, closing, other_opening = (
        " ".join(words(rng, count)) + ". " for count in (40, 12, 40)
    )
    rows = [
        (1, opening + closing),
        (2, f"As they say {opening}{closing}Bye."),
        (3, other_opening + closing),
    ]
    result_df = remove_repeated_spans(documents(spark, rows), SpanRule(long_bytes=180))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, f"As they say {opening}Bye."),
        rows[2],
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_are_dropped(spark):
    text = generate_prose(random.Random(3), 6)
    other_text = generate_prose(random.Random(4), 5)
    docs_df = documents(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, other_text)]
    )
    assert sorted(collect_sorted_rows(remove_repeated_spans(docs_df))) == [
        (1, text, 6, 0)
    ] * 2 + [(2, "", 6, 6), (2, other_text, 5, 0)]


def test_heavily_duplicated_row_does_not_duplicate_cut_ranges(spark):
    docs_df = documents(spark, [(1, "A. B. C."), *[(2, "A. B. C. D.")] * 300])
    with patch(
        "paysift.llm.sentence_spans.map_blocks", wraps=map_blocks
    ) as map_blocks_spy:
        result_df = remove_repeated_spans(docs_df, SpanRule(3))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "A. B. C."),
        *[(2, "D.")] * 300,
    ]
    assert map_blocks_spy.call_args.args[0].where("doc_id = 2").first().cuts == [[0, 3]]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
