import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from paysift.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
    with_fingerprints,
)
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    component_ids = {}
    for root in range(len(fingerprints)):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate, candidate_fingerprint in enumerate(fingerprints):
                if (
                    candidate not in component_ids
                    and (fingerprints[node] ^ candidate_fingerprint).bit_count()
                    <= radius
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return sorted(component_ids.items())


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "ONE\ttwo",
        "É É É",
        "a b c d",
        "a a a a b",
        generate_prose(rng, 20),
        generate_prose(rng, 9000),
    ]
    actual = collect_sorted_rows(
        with_fingerprints(documents(spark, enumerate(texts))), "doc_id", "fingerprint"
    )
    assert [value % 2**64 for _, value in actual] == [
        fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("bits", [2**64 - 1, 0b1011_0010_0001])
def test_at_least_one_mask_excludes_all_differing_bits(bits, radius):
    masks = covering_masks(bits, radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        mask and mask & bits == mask for mask in masks
    )
    for differing_bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(mask & sum(differing_bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 256), (2, 12), (3, 256)])
def test_components_match_brute_force_even_when_buckets_are_split(
    spark, radius, max_bucket
):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1, 2**63]
    for _ in range(500):
        base_fingerprint = rng.choice(
            [fingerprints[0], fingerprints[-1], rng.choice(fingerprints)]
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    rng.shuffle(fingerprints)
    signed_fingerprints = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(len(fingerprints)), "fingerprint": signed_fingerprints}
        )
    )
    components_df = group_fingerprints(fingerprints_df, radius, max_bucket)
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == components(
        fingerprints, radius
    )


def test_keeps_one_document_per_component(spark, either_plan):
    text = generate_prose(random.Random(3), 900)
    other_text = generate_prose(random.Random(4), 50)
    rows = [
        (4, text),
        (4, text),
        (7, text.upper() + " more"),
        (2, None),
        (3, " "),
        (None, other_text),
        (9, other_text),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id"
    ) == [(2, 2), (3, 2), (4, 4), (4, 4), (7, 4), (9, 9)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [(2,), (4,), (9,)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
