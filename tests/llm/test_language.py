import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paysift.llm.language import identify_language, train_language_model
from tests.helpers import collect_sorted_rows
from tests.llm.samples import documents, generate_prose

STYLES = {"north": "sk ø rn ed ha", "south": "la mi ño sa e"}


def code_length(text: str, training_texts: list[str], order: int) -> float:
    """Compute the reference code length in bits, byte by byte, using PPM method C with full exclusion."""
    next_byte_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for position, byte in enumerate(data):
            for context_len in range(min(order, position) + 1):
                next_byte_counts[data[position - context_len : position]][byte] += 1
    data, bits = text.encode(), 0.0
    for position, byte in enumerate(data):
        excluded = set()
        for context_len in range(min(order, position), -1, -1):
            counts = {
                symbol: n
                for symbol, n in next_byte_counts[
                    data[position - context_len : position]
                ].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return {
        lang: [generate_prose(rng, 4, syllables=syllables) for _ in range(10)]
        + ["", "x"]
        for lang, syllables in STYLES.items()
    }


def train_model(spark, training, **options):
    rows = [(None, text, lang) for lang, texts in training.items() for text in texts]
    return train_language_model(
        documents(spark, [*rows, (1, "ignored", None), (2, None, "silent")]), **options
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, training, order):
    texts = [
        "",
        "x",
        "Sk",
        "unseen 漢字\x00",
        training["north"][0],
        generate_prose(random.Random(2), 5, syllables="la ø sa rn"),
    ]
    expected = [
        [code_length(text, examples, order) for examples in training.values()]
        for text in texts
    ]
    assert train_model(spark, training, order=order).code_lengths(
        pa.array(texts)
    ) == pytest.approx(np.array(expected))


def test_adding_languages_does_not_change_existing_code_lengths(spark, training):
    texts = pa.array(training["north"] + training["south"])
    extended_training = training | {
        f"tiny {index}": ["one line"] for index in range(96)
    }
    base_lengths, extended_lengths = (
        train_model(spark, corpus, max_examples=6).code_lengths(texts)
        for corpus in (training, extended_training)
    )
    assert np.array_equal(extended_lengths[:, :2], base_lengths)
    assert not np.array_equal(
        train_model(spark, training).code_lengths(texts), base_lengths
    )


def test_next_byte_probabilities_sum_to_one(spark, training):
    model = train_model(spark, training, max_examples=6)
    for context in (b"", b"la m", b"zzsk", b"\xc3"):
        context_bits = model.code_lengths(pa.array([context]))
        extended_bits = model.code_lengths(
            pa.array([context + bytes([byte]) for byte in range(256)])
        )
        assert np.exp2(context_bits - extended_bits).sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_code_lengths_do_not_truncate_long_texts(spark, training):
    bits_once, bits_twice, bits_long = train_model(spark, training).code_lengths(
        pa.array(["lami sa " * n for n in (1, 2, 700_000)])
    )
    assert bits_long == pytest.approx(
        bits_once + (bits_twice - bits_once) * 699_999, rel=1e-11
    )


def test_predicts_language_and_labels_texts_without_letters_undetermined(
    spark, training
):
    texts = ["Lamiño sa.", "Lamiño sa.", "Skørn ha.", None, "", "12 + 3!"]
    predictions_df = identify_language(
        documents(spark, enumerate(texts)), train_model(spark, training)
    )
    high_confidence = pytest.approx(1, abs=1e-3)
    expected = [
        ("south", high_confidence),
        ("south", high_confidence),
        ("north", high_confidence),
        ("und", 0),
        ("und", 0),
        ("und", 0),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ] == expected


def test_long_duplicate_rows_are_classified_on_full_text(spark, training):
    rows = [(1, "Skørn ha. " * 1000 + "Lamiño sa. " * 600_000)] * 2
    assert (
        collect_sorted_rows(
            identify_language(documents(spark, rows), train_model(spark, training)),
            "lang_pred",
        )
        == [("south",)] * 2
    )


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    assert (
        collect_sorted_rows(
            identify_language(docs_df, train_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert identify_language(documents(spark, []), model).count() == 0
    assert collect_sorted_rows(
        identify_language(documents(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [("und", 0)]
