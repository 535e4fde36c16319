import random
from collections import Counter, defaultdict

import pytest

from paysift.llm.mixing import mix_sources
from paysift.session import session_settings
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.samples import documents

SOURCES = ["B", "a", "b", "hot", "é", None]


def allocate_capped_shares(
    source_sizes: dict, weights: dict, max_epochs: int = 3
) -> dict:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining_words = sum(source_sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [9, 1, 6, 60, 20, 4], k=400)
    return [
        (doc_id, "w\t" * rng.randrange(60), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return mix_sources(documents(spark, corpus), (1, 2, 3), block_words=16)


def test_each_source_meets_its_target_word_count(mix, corpus):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in corpus:
        source_sizes[source] += len(text.split())
    targets = allocate_capped_shares(
        source_sizes, dict(zip(SOURCES, (1, 2, 3, 1, 2, 3), strict=True))
    )
    assert sum(targets[source] == 3 * source_sizes[source] for source in SOURCES) >= 2

    actual = collect_sorted_rows(mix.words_taken().drop("slots"))
    for (_, text, _, source), (_, doc_size, source_size, target, n_sampled) in zip(
        corpus, actual, strict=True
    ):
        assert (doc_size, source_size, target) == (
            len(text.split()),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            int(target // source_size) * doc_size
            <= n_sampled
            <= min(3, int(target // source_size) + 1) * doc_size
        )
        sampled_words[source] += n_sampled
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_are_equal_sized_and_every_prefix_preserves_source_proportions(mix):
    block_sizes = defaultdict(int)
    for slot, position, source, n_words in collect_sorted_rows(
        mix.schedule, "slot", "position", "source", "words"
    ):
        assert position == block_sizes[slot, source]
        block_sizes[slot, source] += n_words
    source_order = [source for _, source in block_sizes]
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert max(block_sizes.values()) == 16 and sum(
        n_words < 16 for n_words in block_sizes.values()
    ) <= len(SOURCES)
    for source in SOURCES:
        share = source_order.count(source) / len(source_order)
        assert all(
            abs(source_order[:end].count(source) - end * share) < 4
            for end in range(len(source_order))
        )


def test_slots_and_word_counts_match_sequential_reference_schedule(spark, mix, corpus):
    actual = collect_sorted_rows(mix.words_taken())
    shuffled = collect_sorted_rows(
        documents(spark, corpus).selectExpr(
            "xxhash64(doc_id, 0)", "doc_id", "text", "source"
        )
    )
    blocks = {}
    for source in SOURCES:
        word_doc_ids = [
            doc_id
            for _, doc_id, text, doc_source in shuffled
            if doc_source == source
            for _ in text.split()
        ]
        stream = (word_doc_ids * 3)[: round(actual[word_doc_ids[0]][3])]
        blocks[source] = [
            stream[start : start + 16] for start in range(0, len(stream), 16)
        ]

    block_sources = [source for source in [None, *SOURCES[:-1]] for _ in blocks[source]]
    n_slots = 2 ** (len(block_sources) - 1).bit_length()
    sampled_words = Counter()
    slots_by_doc = defaultdict(set)
    for slot in range(n_slots):
        block_index = int(
            n_slots
            * sum(
                (slot >> bit & 1) / 2 ** (bit + 1) for bit in range(slot.bit_length())
            )
        )
        for doc_id in (
            blocks[block_sources[block_index]].pop(0)
            if block_index < len(block_sources)
            else ()
        ):
            sampled_words[doc_id] += 1
            slots_by_doc[doc_id].add(slot)
    assert [row[4:] for row in actual] == [
        (sampled_words[row[0]], sorted(slots_by_doc[row[0]])) for row in corpus
    ]


def test_schedule_uses_native_operators_and_is_independent_of_partitioning(
    spark, mix, corpus, large_scale_plans
):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.paysift.maxGroupRows": "4"}
    ):
        repartitioned_mix = mix_sources(
            documents(spark, corpus[::-1]), (1, 2, 3), block_words=16
        )
        assert collect_sorted_rows(
            repartitioned_mix.schedule.drop("row")
        ) == collect_sorted_rows(mix.schedule.drop("row"))
    assert not any(
        node in get_physical_plan(mix.words_taken())
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_named_weights_and_whole_documents(spark):
    rows = [
        (1, "a b", "en", "rare"),
        (2, "c " * 500_000, None, "unnamed"),
        (3, None),
        (None, "d", "en", "rare"),
    ]
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, {"rare": 1, None: 5})
    assert collect_sorted_rows(mix.words_taken()) == [
        (1, 2, 2, 6.0, 6, [0]),
        (2, 500_000, 500_000, 0.0, 0, []),
        (3, 0, 0, 0.0, 0, []),
    ]
    sampled_df = mix.whole_documents(docs_df)
    assert sampled_df.columns == docs_df.columns
    assert collect_sorted_rows(sampled_df, "doc_id", "text") == [(1, "a b")] * 3


def test_duplicate_rows_count_as_separate_documents(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (2, ""), (2, "")])
    mix = mix_sources(docs_df, [1])
    assert (
        collect_sorted_rows(mix.words_taken().drop("slots"))
        == [(1, 2, 4, 4.0, 2)] * 2 + [(2, 0, 4, 4.0, 0)] * 2
    )
    assert collect_sorted_rows(mix.whole_documents(docs_df), "doc_id") == [(1,), (1,)]


def test_whole_documents_uses_max_text_for_duplicate_ids(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "c d")])
    assert (
        collect_sorted_rows(mix_sources(docs_df, [1]).whole_documents(docs_df), "text")
        == [("c d",)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert collect_sorted_rows(
        mix_sources(documents(spark, rows), [1]).words_taken()
    ) == [(1, 0, 0, 0.0, 0, [])] * len(rows)
