import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from paysift.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    load_piece_model,
    round_trip,
)
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
FRAGMENTS = [
    *"aeht .,-=\n\r▁é漢😀\x00",
    "the",
    "ing",
    "tion",
    "    ",
    "<s>",
    "<0x0A>",
    "12",
    "');",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


def write_modified_model(output_dir: Path, modify) -> Path:
    proto = model_format.ModelProto.FromString(MODEL_FILE.read_bytes())
    modify(proto)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return output_dir / "altered.model"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=8,
    )
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    encoded = model.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path, library):
    unigram = load_piece_model(
        write_modified_model(
            tmp_path, lambda proto: proto.trainer_spec.ClearField("model_type")
        )
    )
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(len(library))
    }

    @cache
    def get_best_score(suffix: str) -> float:
        prefixes = (
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in scores
        )
        return (
            max(
                scores[piece] + get_best_score(suffix[len(piece) :])
                for piece in prefixes
            )
            if suffix
            else 0
        )

    texts = [generate_prose(random.Random(seed), 2) for seed in range(30)]
    encoded = unigram.encode(pa.array(texts))
    assert unigram.decode(encoded).to_pylist() == texts
    for text, token_ids in zip(texts, encoded.to_pylist(), strict=True):
        assert sum(map(library.get_score, token_ids)) == get_best_score(
            "▁" + text.replace(" ", "▁")
        )


def test_handles_edge_case_duplicate_and_long_rows(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 1_000_001 + " b",
        generate_prose(random.Random(1), 20_000),
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    actual = collect_sorted_rows(
        round_trip(documents(spark, rows), model), "doc_id", "token_ids", "round_trip"
    )
    assert actual == [
        (doc_id, library.encode(text or ""), True) for doc_id, text in rows
    ]


def test_decode_handles_null_special_and_invalid_token_ids(spark, model, library):
    [word_id], lead_byte_id = library.encode("word"), library.piece_to_id("<0xC3>")
    sequences = [
        None,
        [],
        [library.bos_id(), word_id, library.eos_id()],
        [None, -1, 10**6, library.unk_id(), lead_byte_id],
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(sequences)), "id int, token_ids array<int>"
    )
    assert [
        text
        for _, text in collect_sorted_rows(
            decode_pieces(tokens_df, model), "id", "decoded"
        )
    ] == ["", "", "word", "�" * 5]


def test_rejects_model_with_lossy_normalization(tmp_path):
    path = write_modified_model(
        tmp_path,
        lambda proto: proto.normalizer_spec.ClearField("remove_extra_whitespaces"),
    )
    with pytest.raises(ValueError, match="keeps texts intact"):
        load_piece_model(path)


def test_handles_empty_input(spark, model):
    assert (
        collect_sorted_rows(round_trip(documents(spark, []), model), "token_ids") == []
    )
