"""Clusters near-duplicates using SimHash fingerprints and covering locality-sensitive hashing.

For any ``radius`` bit positions, a covering family of bit masks contains a mask that excludes them all (Pagh,
"Locality-sensitive Hashing without False Negatives", 2016). Two fingerprints within that Hamming distance are
therefore guaranteed to share a bucket under some mask, so there are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively with a new covering family over
the excluded bits. Each level halves the bits in which members can differ, so a few levels bound every bucket's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    size,
)

from paysift.graph.components import connected_components
from paysift.graph.in_task import compute_component_labels
from paysift.llm.blocks import (
    texts_to_bytes,
    map_blocks,
    iter_slices,
    with_computed_column,
    split_words,
)
from paysift.llm.corpus import select_valid_documents, filter_documents_by_id
from paysift.session import task_count
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint, checkpoint_and_count

_BITS = 64
_SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in over half the XXH64 hashes of the text's shingles.

    Only A to Z are lower-cased, and repeated shingles count each time. A text with fewer than ``shingle_words``
    words is treated as a single shingle. Null text, or text with no words, gets fingerprint 0.
    """
    return with_computed_column(
        docs, "fingerprint", "long", partial(_compute_fingerprints, shingle_words)
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row with an id; see ``group_fingerprints``."""
    fingerprints = with_fingerprints(
        select_valid_documents(docs), shingle_words
    ).select("doc_id", "fingerprint")
    return group_fingerprints(checkpoint(fingerprints), radius, max_bucket)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns and dropping duplicate rows."""
    components = find_near_duplicates(docs, shingle_words, radius)
    return filter_documents_by_id(
        docs, components.where(col("doc_id") == col("component_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable via edges of Hamming distance at most ``radius``.

    Duplicate rows are preserved and get the same result. ``max_bucket`` caps the number of fingerprints compared
    pairwise in one bucket and does not affect the result.
    """
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "The radius must not be negative, and max_bucket must be at least 2 to its power."
        )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    buckets = reduce(
        DataFrame.union,
        _bounded_buckets(distinct.select("fingerprint"), radius, max_bucket),
    )
    edges = map_blocks(
        buckets,
        "src long, dst long",
        partial(_build_spanning_links, radius),
        source="members",
    )
    edges, edge_count = checkpoint_and_count(edges.distinct())

    roots = connected_components(
        edges, task_count(fingerprints.sparkSession, edge_count)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_ids = (
        distinct.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("doc_id").alias("smallest"))
    )
    with_min_ids = join_lookups(
        with_roots, Lookup.of(min_ids, "root"), before_shuffle=checkpoint
    )
    components = with_min_ids.select(
        "fingerprint", coalesce("smallest", "doc_id").alias("component_id")
    )
    return join_lookups(
        fingerprints.select("doc_id", "fingerprint"),
        Lookup.of(components, "fingerprint"),
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of ``bits`` such that any ``radius`` positions are all excluded by at least one mask.

    Each position is assigned a non-zero vector of ``radius + 1`` bits, and a vector's mask contains the positions that
    are not orthogonal to it. For any ``radius`` vectors, some non-zero vector is orthogonal to all of them.
    """
    # Assign unit vectors first so that no mask is empty when there are more than ``radius`` positions.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    assignments = list(
        zip(
            (1 << position for position in range(_BITS) if bits >> position & 1),
            cycle(vectors),
        )
    )
    return [
        sum(
            bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``members`` arrays (2 to ``max_bucket`` fingerprints) covering all pairs within ``radius``."""
    rows = fingerprints.withColumn("mask", _to_signed_long(0))
    masks = [0]
    while masks:
        entries = []
        for mask in masks:
            entries += [
                _to_signed_long(mask),
                array(
                    *(
                        _to_signed_long(mask | submask)
                        for submask in covering_masks(~mask, radius)
                    )
                ),
            ]
        rows = rows.select(
            "fingerprint", explode(create_map(*entries)[col("mask")]).alias("mask")
        )
        if masks != [0]:
            # Deduplicate, since different oversized buckets can produce the same sub-bucket.
            rows = checkpoint(rows.distinct())
        rows = rows.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))

        sizes = rows.groupBy("mask", "bucket").count()
        oversized = Lookup.of(sizes.where(col("count") > max_bucket), "mask", "bucket")
        within_limit, masks = rows, []
        if oversized.size:
            flagged = join_lookups(rows, oversized)
            within_limit = flagged.where(col("count").isNull())
            rows = flagged.where(col("count").isNotNull())
            masks = [
                row.mask for row in oversized.table.select("mask").distinct().collect()
            ]
        buckets = within_limit.groupBy("mask", "bucket").agg(
            collect_list("fingerprint").alias("members")
        )
        yield buckets.select("members").where(size("members") > 1)


def _to_signed_long(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def _build_spanning_links(radius: int, block: pa.RecordBatch) -> list:
    """Build a forest connecting all same-bucket pairs within ``radius``, emitting at most one edge per fingerprint."""
    members = block["members"].flatten().to_numpy()
    sizes = pc.list_value_length(block["members"]).to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    src = []
    dst = []
    indices = np.arange(len(members))
    for gap in range(1, sizes.max()):
        indices = indices[indices + gap < bucket_end[indices]]
        matches = indices[
            np.bitwise_count(
                (members[indices] ^ members[indices + gap]).view(np.uint64)
            )
            <= radius
        ]
        src.append(node_ids[matches])
        dst.append(node_ids[matches + gap])
    roots = fingerprints[
        compute_component_labels(
            len(fingerprints), np.concatenate(src), np.concatenate(dst)
        )
    ]
    return [roots[roots != fingerprints], fingerprints[roots != fingerprints]]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, rows = split_words(pc.ascii_lower(texts.cast(pa.string())))
    word_bytes, offsets = texts_to_bytes(pc.binary_join_element_wise(words, "", " "))
    text_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    word_idx = np.arange(len(rows))
    text_end = text_bounds[rows + 1]
    starts = np.flatnonzero(
        (word_idx + shingle_words <= text_end) | (word_idx == text_bounds[rows])
    )
    ends = np.minimum(starts + shingle_words, text_end[starts])
    shingles = iter_slices(word_bytes.tobytes(), offsets[starts], offsets[ends] - 1)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # A histogram per byte needs one eighth as many passes as counting each bit separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = rows[starts] * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(rows[starts], minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())
