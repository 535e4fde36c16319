"""Exact substring deduplication using the longest common prefix (LCP) interval tree of a suffix array.

A single suffix array over the whole corpus would shuffle many bytes per byte of text. However, the suffixes of a long
repeat all start with the same window and so share an anchor (see ``suffix_arrays``), which allows sharding by anchor:

1. Split the texts into segments, and shuffle only their hashes and positions.
2. Drop anchors that occur once, as they cannot be in a repeat. For the rest, fetch one copy of each distinct segment.
3. Sort each bucket's suffixes and scan them for maximal repeats and all their occurrences.
4. Join each segment's results back to every occurrence of that segment.

Segments in an oversized bucket are processed recursively as standalone texts, with longer anchors. This splits the
bucket without losing repeats, so bucket sizes stay bounded without truncation.

To list the repeats instead of removing them, see ``repeat_groups``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from paysift.llm.blocks import (
    texts_to_bytes,
    hash_slices,
    list_lengths,
    map_blocks,
    iter_slices,
    bytes_to_texts,
    split_words,
)
from paysift.llm.corpus import select_valid_documents, eager_shuffle_cleanup
from paysift.llm.suffix_arrays import (
    Segment,
    SuffixArraySlice,
    split_into_segments,
    longest_repeats,
    scan_bucket,
)
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint, staged

# Converts a bucket's repeats into (segment index, start offset in the segment, length) ranges.
RepeatReporter = Callable[[Iterator[SuffixArraySlice]], Iterator[tuple[int, int, int]]]

_WORD_CODE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The minimum repeat length, plus two tuning parameters that affect performance only.

    Longer anchors produce more segments but fewer false positives. ``max_bucket`` limits the number of distinct
    segments that are sorted together.
    """

    min_bytes: int = 400
    anchor_bytes: int = 100
    max_bucket: int = 1024

    def __post_init__(self):
        if not 1 <= self.anchor_bytes <= self.min_bytes or self.max_bucket < 1:
            raise ValueError(
                "An anchor must have 1 to min_bytes bytes, and a bucket room for one segment."
            )


def remove_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    passage_words: int = 0,
) -> DataFrame:
    """Remove all occurrences of every substring of at least ``min_bytes`` bytes that appears more than once.

    Texts are compared as UTF-8 bytes, null is treated as empty, and matches never span texts. Occurrences are detected
    on the original input, and may overlap or be in the same text. Duplicate rows count as repeats too. For each row
    with an id, returns ``doc_id``, ``n_bytes``, the merged ``removed`` ranges as ``start`` and ``end`` offsets, and the
    ``kept`` bytes. ``kept`` is binary because a range boundary can split a multi-byte character.

    A byte threshold misses duplicated passages that use short words or different line wrapping. Set ``passage_words``
    to run a second, word-level search that adds ``n_repeated_words``: the number of words in repeated sequences of at
    least that many words, ignoring whitespace. This search removes nothing and compares words by 32-bit hash.
    """
    texts = to_byte_texts(docs)
    annotated = with_repeats(texts, search, _covered_range)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    if passage_words:
        annotated = annotated.join(
            _count_repeated_words(texts, passage_words), "text_id", "left"
        ).fillna({"n_repeated_words": 0})
        schema += ", n_repeated_words long"
    return map_blocks(
        annotated.withColumn("doc_id", col("text_id.doc_id")).drop("text_id", "copies"),
        schema,
        _remove_ranges,
    )


def to_byte_texts(docs: DataFrame) -> DataFrame:
    """Prepare documents for ``with_repeats``. A hash in ``text_id`` distinguishes different texts that share an id."""
    text_id = struct("doc_id", xxhash64("text").alias("version")).alias("text_id")
    return select_valid_documents(docs).select(
        text_id, col("text").cast("binary"), lit(1).alias("copies")
    )


def with_repeats(
    texts: DataFrame, search: RepeatSearchConfig, report: RepeatReporter
) -> DataFrame:
    """Add the ``ranges`` that ``report`` produces from each text's repeats, for use with ``merge_ranges``."""
    return texts.join(_checkpoint_ranges(texts, search, report), "text_id", "left")


def merge_ranges(
    ranges: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort a block's ranges and return each one's row, start, and end after merging overlapping or adjacent ranges."""
    starts, lengths = ranges.flatten().flatten()
    row = np.repeat(
        np.repeat(np.arange(len(ranges)), list_lengths(ranges)), list_lengths(starts)
    )
    start = starts.flatten().to_numpy() + offsets[row]
    order = np.argsort(start)
    max_end = np.maximum.accumulate(
        (start + np.repeat(lengths.to_numpy(), list_lengths(starts)))[order]
    )
    row, start = row[order], start[order]
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = (start[1:] > max_end[:-1]) | (row[1:] != row[:-1])
    return row, start, max_end[is_boundary[1:]][np.cumsum(is_boundary[:-1]) - 1]


def _checkpoint_ranges(
    texts: DataFrame, search: RepeatSearchConfig, report: RepeatReporter
) -> DataFrame:
    with eager_shuffle_cleanup(texts.sparkSession):
        ranges = collect_set(struct("starts", "length")).alias("ranges")
        return checkpoint(
            _find_repeats(texts, search, report).groupBy("text_id").agg(ranges)
        )


def _count_repeated_words(texts: DataFrame, min_words: int) -> DataFrame:
    """Count the words in repeated passages by running the byte-level search on fixed-width word codes."""
    id_field = f"text_id {texts.schema['text_id'].dataType.simpleString()}"
    encoded = map_blocks(texts, f"{id_field}, text binary, copies int", _encode_words)
    ranges = _checkpoint_ranges(
        encoded,
        RepeatSearchConfig(
            _WORD_CODE_DTYPE.itemsize * min_words, anchor_bytes=min_words
        ),
        _covered_range,
    )
    return map_blocks(
        ranges, f"{id_field}, n_repeated_words long", _count_codes, source="ranges"
    )


def _encode_words(block: pa.RecordBatch) -> list:
    words, rows = split_words(bytes_to_texts(*texts_to_bytes(block["text"])))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    codes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        _WORD_CODE_DTYPE,
    )
    offsets = _WORD_CODE_DTYPE.itemsize * np.searchsorted(
        rows, np.arange(len(block) + 1)
    )
    encoded_texts = iter_slices(
        codes[encoded.indices.to_numpy()].tobytes(), offsets[:-1], offsets[1:]
    )
    return [block["text_id"], list(encoded_texts), block["copies"]]


def _count_codes(block: pa.RecordBatch) -> list:
    row, start, merged_end = merge_ranges(block["ranges"], np.arange(len(block)) << 32)
    end, first_idx = np.unique(merged_end, return_index=True)
    code_counts = (
        end // _WORD_CODE_DTYPE.itemsize
        - (start[first_idx] + _WORD_CODE_DTYPE.itemsize - 1)
        // _WORD_CODE_DTYPE.itemsize
    )
    return [
        block["text_id"],
        np.bincount(row[first_idx], code_counts, len(block)).astype(np.int64),
    ]


def _find_repeats(
    texts: DataFrame, search: RepeatSearchConfig, report: RepeatReporter
) -> DataFrame:
    """Find repeats in ``texts`` and return the ranges from ``report`` as ``text_id``, ``starts`` and ``length``."""
    id_type = texts.schema["text_id"].dataType.simpleString()
    schema = f"text_id {id_type}, starts array<int>, segment binary, size int, anchor int, bucket long, copies long"
    with staged(
        map_blocks(texts, schema, partial(_locate_segments, search))
    ) as occurrences:
        bucket_counts = occurrences.groupBy("bucket").agg(F.sum("copies").alias("uses"))
        repeated_buckets = Lookup.of(
            bucket_counts.where(col("uses") > 1).select("bucket"), "bucket"
        )
        candidates = checkpoint(
            join_lookups(occurrences, repeated_buckets, how="inner")
        )

    first_occurrence = F.min(struct("text_id", col("starts")[0].alias("start"))).alias(
        "place"
    )
    distinct_segments = candidates.groupBy("segment", "size", "anchor", "bucket").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    segment_specs = collect_list(
        struct("place.start", "size", "segment", "anchor", "bucket", "copies")
    ).alias("wanted")
    # Deduplicate rows so each segment is extracted once. Otherwise copies inflate a bucket no longer anchor can split.
    source_texts = texts.select("text_id", "text").join(
        distinct_segments.groupBy("place.text_id").agg(segment_specs), "text_id"
    )
    source_texts = source_texts.dropDuplicates(["text_id"])
    schema = "text binary, segment binary, anchor int, bucket long, copies long"
    with staged(map_blocks(source_texts, schema, _extract_segments)) as segments:
        segment_repeats = Lookup.of(_scan_segments(segments, search, report), "segment")

    repeats = join_lookups(
        candidates.select("text_id", "starts", "segment"), segment_repeats, how="inner"
    )
    repeats = repeats.select("text_id", "starts", inline("found"))
    return repeats.withColumn(
        "starts", transform("starts", lambda start: start + col("start"))
    ).drop("start")


def _scan_segments(
    segments: DataFrame, search: RepeatSearchConfig, report: RepeatReporter
) -> DataFrame:
    """Return each ``segment`` that contains repeats, with its repeat ranges in ``found``."""

    def scan_by_bucket(df: DataFrame) -> DataFrame:
        members = collect_list(struct("segment", "text", "anchor", "copies")).alias(
            "members"
        )
        schema = "segment binary, found array<struct<start: int, length: int>>"
        buckets = df.groupBy("bucket").agg(members)
        return map_blocks(
            buckets,
            schema,
            partial(_scan_buckets, search.min_bytes, report),
            source="members",
        )

    oversized_buckets = Lookup.of(
        segments.groupBy("bucket").count().where(col("count") > search.max_bucket),
        "bucket",
    )
    # Once the anchor spans the whole window, each bucket contains a single segment.
    if not oversized_buckets.size or search.anchor_bytes == search.min_bytes:
        return scan_by_bucket(segments)

    flagged = join_lookups(segments, oversized_buckets)
    texts_to_split = flagged.where(col("count").isNotNull()).select(
        col("segment").alias("text_id"), "text", "copies"
    )
    refined_search = replace(
        search,
        anchor_bytes=search.min_bytes - (search.min_bytes - search.anchor_bytes) // 8,
    )
    nested_repeats = _find_repeats(
        checkpoint(texts_to_split), refined_search, report
    ).withColumn("start", explode("starts"))
    segment_repeats = nested_repeats.groupBy("text_id").agg(
        collect_list(struct("start", "length"))
    )
    return scan_by_bucket(flagged.where(col("count").isNull())).union(segment_repeats)


def _covered_range(
    stretches: Iterator[SuffixArraySlice],
) -> Iterator[tuple[int, int, int]]:
    """Return the byte range that repeats cover in each segment. It is contiguous, as they all contain the anchor."""
    covered = {}
    for segment_idx, start, length in longest_repeats(stretches):
        low, high = covered.get(segment_idx, (start, start))
        covered[segment_idx] = min(low, start), max(high, start + length)
    return (
        (segment_idx, low, high - low) for segment_idx, (low, high) in covered.items()
    )


def _locate_segments(search: RepeatSearchConfig, block: pa.RecordBatch) -> list:
    """Emit one row per distinct segment of each text, which keeps the row count low for repetitive texts."""
    data, offsets = texts_to_bytes(block["text"])
    row, start, end, anchor, bucket = split_into_segments(
        data, offsets, search.min_bytes, search.anchor_bytes
    )
    segment_hashes = hash_slices(data.tobytes(), start, end)
    group_keys = row * len(row) + segment_hashes.dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(group_keys, return_index=True, return_counts=True)
    relative_starts = (start - offsets[row])[np.argsort(group_keys, kind="stable")]
    starts = pa.ListArray.from_arrays(np.cumsum(np.append(0, counts)), relative_starts)
    metadata = [
        segment_hashes.take(first_idx),
        (end - start)[first_idx],
        (anchor - start)[first_idx],
        bucket[first_idx],
    ]
    return [
        block["text_id"].take(row[first_idx]),
        starts,
        *metadata,
        counts * block["copies"].to_numpy()[row[first_idx]],
    ]


def _extract_segments(block: pa.RecordBatch) -> list:
    data, offsets = texts_to_bytes(block["text"])
    start, size, *metadata = block["wanted"].flatten().flatten()
    start = start.to_numpy() + np.repeat(offsets[:-1], list_lengths(block["wanted"]))
    return [
        list(iter_slices(data.tobytes(), start, start + size.to_numpy())),
        *metadata,
    ]


def _scan_buckets(
    min_bytes: int, report: RepeatReporter, block: pa.RecordBatch
) -> list:
    segment_hashes, *fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in block["members"].flatten().flatten()
    )
    segments = list(map(Segment, *fields))
    ranges_by_segment = {}
    for start, end in pairwise(
        [0, *np.cumsum(list_lengths(block["members"])).tolist()]
    ):
        bucket = segments[start:end]
        for segment_idx, *repeat_range in report(scan_bucket(bucket, min_bytes)):
            ranges_by_segment.setdefault(
                segment_hashes[start + segment_idx], []
            ).append(tuple(repeat_range))
    return [list(ranges_by_segment), list(ranges_by_segment.values())]


def _remove_ranges(block: pa.RecordBatch) -> list:
    data, offsets = texts_to_bytes(block["text"])
    row, start, merged_end = merge_ranges(block["ranges"], offsets)
    end, first_idx = np.unique(merged_end, return_index=True)
    row, start = row[first_idx], start[first_idx]
    removed = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    removed_offsets = np.searchsorted(row, np.arange(len(block) + 1))

    kept_bytes = b"".join(
        iter_slices(data.tobytes(), np.append(0, end), np.append(start, len(data)))
    )
    kept_offsets = offsets - np.cumsum(np.append(0, end - start))[removed_offsets]
    kept_texts = list(iter_slices(kept_bytes, kept_offsets[:-1], kept_offsets[1:]))
    passthrough = block.drop_columns(["doc_id", "text", "ranges"]).columns
    return [
        block["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(removed_offsets, removed),
        kept_texts,
        *passthrough,
    ]
