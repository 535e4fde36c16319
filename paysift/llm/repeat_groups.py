"""Find the full-length maximal repeats of a corpus and all of their occurrences.

The search in ``maximal_repeats`` truncates repeats at segment boundaries. That is enough to identify the *passages*
(contiguous byte ranges covered by repeats) and the few suffixes where a repeat can start. Then:

1. Identical passages are deduplicated and counted.
2. Prefixes of doubling length are hashed to find how far each suffix matches another with a different preceding
   byte (left diversity). No maximal repeat extends further, so only that part of the suffix is shuffled.
3. Suffixes that share their first window form a *node*, which is sorted and scanned. Each repeat is an interval in
   that order, so the result stays compact even when near-duplicates have millions of nested occurrences.

A node too large for one task is partitioned as in quicksort. Every suffix is compared with one pivot, which yields
all intervals on the pivot's path. Subtrees that branch off this path are partitioned the same way until they fit, so
the number of iterations is logarithmic in the node size, regardless of tree depth.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    conv,
    desc,
    explode,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from paysift.llm.blocks import (
    texts_to_bytes,
    hash_slices,
    list_lengths,
    map_blocks,
    iter_slices,
)
from paysift.llm.corpus import eager_shuffle_cleanup
from paysift.llm.maximal_repeats import (
    RepeatSearchConfig,
    to_byte_texts,
    merge_ranges,
    with_repeats,
)
from paysift.llm.suffix_arrays import (
    NO_BYTE,
    common_prefix,
    longest_repeats,
    maximal_intervals,
)
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint, staged

_GROUP_SCHEMA = (
    "repeat_id string, length int, n_occurrences long, first_rank int, last_rank int"
)


@dataclass(frozen=True)
class RepeatIndex:
    """The maximal repeats of a corpus, stored as suffix array intervals.

    ``groups`` has one row per repeat: ``repeat_id``, ``length``, ``n_occurrences``, and the ``first_rank`` and
    ``last_rank`` of its occurrences within a ``node``. ``suffixes`` maps each ``node`` and ``rank`` to its
    ``doc_id`` and ``start`` positions.
    """

    groups: DataFrame
    suffixes: DataFrame

    def where(self, condition: Column | str) -> RepeatIndex:
        """Return a copy of the index with ``groups`` filtered by ``condition``."""
        return replace(self, groups=self.groups.where(condition))

    def occurrences(self) -> DataFrame:
        """Return one row of ``repeat_id``, ``length``, ``doc_id`` and ``start`` per occurrence of each group."""
        rank = explode(sequence("first_rank", "last_rank"))
        repeats = collect_list(struct("repeat_id", "length")).alias("repeats")
        by_rank = Lookup.of(
            self.groups.withColumn("rank", rank).groupBy("node", "rank").agg(repeats),
            "node",
            "rank",
        )
        return join_lookups(self.suffixes, by_rank, how="inner").select(
            inline("repeats"), "doc_id", "start"
        )


def index_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    max_task_bytes: int = 2**25,
) -> RepeatIndex:
    """Index every repeated substring of at least ``min_bytes`` that loses an occurrence if extended left or right.

    Texts are compared as UTF-8 bytes, and repeats may nest and overlap. Null text is treated as empty, rows without
    an id are ignored, and rows with the same id and text count as ordinary duplicates. ``max_task_bytes`` limits the
    total size of the suffixes sorted together and does not affect the result.

    A string repeated n times consecutively starts n suffixes, so that run is shuffled about n/2 times.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        repeat_ranges = with_repeats(
            to_byte_texts(docs), config, longest_repeats
        ).select("text_id.doc_id", "text", "ranges")
        schema = (
            "doc_id long, offset long, passage binary, text binary, starts array<int>"
        )
        with staged(
            map_blocks(repeat_ranges, schema, _extract_passages)
        ) as all_passages:
            passage_locations = checkpoint(
                all_passages.select("passage", "doc_id", "offset")
            )
            # Duplicate passages can differ only in start offsets where no repeat begins, so any copy can be kept.
            first_values = (F.first(name).alias(name) for name in ("text", "starts"))
            passages = checkpoint(
                all_passages.groupBy("passage").agg(
                    *first_values, F.count("*").alias("copies")
                )
            )
        with staged(
            _find_left_diverse_suffixes(passages, config.min_bytes)
        ) as suffixes:
            suffix_starts = checkpoint(suffixes.select("suffix", "passage", "start"))
            distinct_suffixes = checkpoint(_merged(suffixes, "node", "suffix", "text"))

        groups, ranks = _rank(distinct_suffixes, max_task_bytes)
        by_suffix = ranks.groupBy("suffix").agg(
            collect_list(struct("node", "rank")).alias("ranks")
        )
        ranked = join_lookups(suffix_starts, Lookup.of(by_suffix, "suffix")).select(
            "passage", "start", inline("ranks")
        )
        by_passage = ranked.groupBy("passage").agg(
            collect_list(struct("node", "rank", "start")).alias("ranked")
        )
        doc_suffixes = join_lookups(
            passage_locations, Lookup.of(by_passage, "passage")
        ).select("doc_id", "offset", inline("ranked"))
    return RepeatIndex(
        groups,
        doc_suffixes.withColumn("start", col("offset") + col("start")).drop("offset"),
    )


def repeat_groups(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    max_task_bytes: int = 2**25,
) -> DataFrame:
    """Return one row per occurrence of each repeat found by ``index_repeats``.

    Large near-duplicate groups produce very many rows. To limit the output, filter the index's ``groups`` first.
    """
    return index_repeats(docs, config, max_task_bytes).occurrences()


def _merged(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``copies`` and ``before`` by key. ``before`` is ``NO_BYTE`` if the preceding bytes differ."""
    prev_byte = when(F.min("before") == F.max("before"), F.min("before")).otherwise(
        NO_BYTE
    )
    return suffixes.groupBy(*keys).agg(
        prev_byte.alias("before"), F.sum("copies").alias("copies")
    )


def _find_left_diverse_suffixes(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return suffixes that start a maximal repeat, truncated past their longest repeat to at most twice its length."""
    start, size = col("start"), col("size")
    prev_byte_value = conv(F.hex(substring("text", start, 1)), 16, 10).cast("int")
    prev_byte = when(start > 0, prev_byte_value).otherwise(NO_BYTE).alias("before")
    prefix = substring("text", start + 1, size)

    prefix_sizes = lit(
        [min_bytes << step for step in range(32 - min_bytes.bit_length())]
    )
    candidates = passages.withColumn("end", F.length("text")).withColumn(
        "start", explode("starts")
    )
    candidates = candidates.withColumn("size", explode(prefix_sizes)).where(
        size <= col("end") - start
    )
    # A hash collision only makes a suffix longer than necessary and does not affect the result.
    prefixes = checkpoint(
        candidates.select(
            "passage",
            start,
            size,
            xxhash64(prefix).alias("prefix"),
            prev_byte,
            "copies",
        )
    )
    left_diverse = _merged(prefixes, "prefix").where(
        (col("before") == NO_BYTE) & (col("copies") > 1)
    )
    shared_prefixes = join_lookups(
        prefixes, Lookup.of(left_diverse.select("prefix"), "prefix"), how="left_semi"
    )

    size_limits = shared_prefixes.groupBy("passage", "start").agg(
        (2 * F.max(size)).alias("size")
    )
    slices = size_limits.groupBy("passage").agg(
        collect_list(struct(start, size)).alias("wanted")
    )
    suffixes = passages.join(slices, "passage").select(
        "passage", "text", "copies", inline("wanted")
    )
    suffixes = suffixes.select(
        "passage", start, prefix.alias("text"), prev_byte, "copies"
    )
    hash_inputs = {"suffix": col("text"), "node": substring("text", 1, min_bytes)}
    return suffixes.withColumns(
        {
            name: unhex(sha2(content, 256).substr(1, 32))
            for name, content in hash_inputs.items()
        }
    )


def _rank(suffixes: DataFrame, max_task_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the repeat groups and the ``rank`` of each ``suffix`` in every ``node`` that contains it."""
    is_oversized = (F.count("*") > 1) & (F.sum(F.length("text")) > max_task_bytes)
    pivot = min_by("text", xxhash64("node", "suffix")).alias("pivot")
    schema = "node binary, suffix binary, text binary, before int, copies long, repeat binary, length int"
    within_limit, comparisons = [], []
    while (
        oversized := Lookup.of(
            suffixes.groupBy("node").agg(is_oversized.alias("split")).where("split"),
            "node",
        )
    ).size:
        flagged = join_lookups(suffixes, oversized)
        within_limit.append(
            flagged.where(col("split").isNull()).select(suffixes.columns)
        )
        to_split = flagged.where("split")
        with_pivot = join_lookups(
            to_split, Lookup.of(to_split.groupBy("node").agg(pivot), "node")
        )
        comparisons.append(
            checkpoint(map_blocks(with_pivot, schema, _compare_with_pivot))
        )
        child_node = concat("repeat", substring("text", col("length") + 1, 1))
        remaining = comparisons[-1].where(F.length("text") > col("length"))
        suffixes = remaining.withColumn("node", child_node).select(suffixes.columns)

    members = collect_list(struct("text", "suffix", "before", "copies")).alias(
        "members"
    )
    nodes = reduce(DataFrame.union, within_limit, suffixes).groupBy("node").agg(members)
    schema = (
        f"node binary, suffixes array<binary>, groups array<struct<{_GROUP_SCHEMA}>>"
    )
    scanned = checkpoint(map_blocks(nodes, schema, _scan_nodes, source="members"))
    groups = scanned.select(inline("groups"), "node")
    ranks = scanned.select("node", posexplode("suffixes").alias("rank", "suffix"))
    if not comparisons:
        return groups, ranks
    path_groups, path_ranks = _rank_along_pivots(reduce(DataFrame.union, comparisons))
    return groups.union(path_groups.select(groups.columns)), ranks.union(
        path_ranks.select(ranks.columns)
    )


def _rank_along_pivots(comparisons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank suffixes by common prefix length with their pivot. A pivot path has at most one branch point per byte."""
    subtree_window = Window.partitionBy("node").orderBy(desc("length"))
    min_prev_byte = F.min("before").over(subtree_window)
    max_prev_byte = F.max("before").over(subtree_window)
    branch_points = _merged(comparisons, "node", "repeat", "length").select(
        "node",
        "length",
        lower(F.hex("repeat")).alias("repeat_id"),
        F.sum("copies").over(subtree_window).alias("n_occurrences"),
        (row_number().over(subtree_window) - 1).alias("rank"),
        ((min_prev_byte == NO_BYTE) | (min_prev_byte != max_prev_byte)).alias(
            "is_diverse"
        ),
    )
    branch_points = Lookup.of(branch_points, "node", "length")
    maximal = branch_points.table.where(col("is_diverse") & (col("n_occurrences") > 1))
    groups = maximal.withColumns({"first_rank": lit(0), "last_rank": col("rank")})
    return groups, join_lookups(
        comparisons.select("node", "length", "suffix"), branch_points
    )


def _extract_passages(block: pa.RecordBatch) -> list:
    data, offsets = texts_to_bytes(block["text"])
    row_idx, start, run_end = merge_ranges(block["ranges"], offsets)
    start, unique_idx = np.unique(start, return_index=True)
    passage_end, first_idx, passage_idx = np.unique(
        run_end[unique_idx], return_index=True, return_inverse=True
    )
    row_idx = row_idx[unique_idx][first_idx]
    passage_start = start[first_idx]
    relative_starts = pa.ListArray.from_arrays(
        np.append(first_idx, len(start)), start - passage_start[passage_idx]
    )
    passages = data.tobytes(), passage_start, passage_end
    return [
        block["doc_id"].take(row_idx),
        passage_start - offsets[row_idx],
        hash_slices(*passages),
        list(iter_slices(*passages)),
        relative_starts,
    ]


def _compare_with_pivot(block: pa.RecordBatch) -> list:
    pairs = zip(block["text"].to_pylist(), block["pivot"].to_pylist(), strict=True)
    prefixes = [text[: common_prefix(text, pivot)] for text, pivot in pairs]
    passthrough_cols = block.select(
        ["node", "suffix", "text", "before", "copies"]
    ).columns
    return [
        *passthrough_cols,
        list(map(xxhash.xxh3_128_digest, prefixes)),
        list(map(len, prefixes)),
    ]


def _scan_nodes(block: pa.RecordBatch) -> list:
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in block["members"].flatten().flatten()
    )
    members = list(zip(*fields, strict=True))
    suffix_arrays = []
    groups = []
    for low, high in pairwise([0, *np.cumsum(list_lengths(block["members"]))]):
        texts, suffix_ids, prev_bytes, copies = zip(
            *sorted(members[low:high]), strict=True
        )
        cumulative_copies = list(accumulate(copies, initial=0))
        # Cap each suffix at two copies, since additional copies produce no new repeats.
        ranks = [
            rank for rank, count in enumerate(copies) for _ in range(min(count, 2))
        ]
        node_groups = []
        for length, first, end in maximal_intervals(
            [texts[rank] for rank in ranks], [prev_bytes[rank] for rank in ranks]
        ):
            first, last = ranks[first], ranks[end - 1]
            repeat_id = xxhash.xxh3_128_hexdigest(texts[first][:length])
            node_groups.append(
                (
                    repeat_id,
                    length,
                    cumulative_copies[last + 1] - cumulative_copies[first],
                    first,
                    last,
                )
            )
        suffix_arrays.append(suffix_ids)
        groups.append(node_groups)
    return [block["node"], suffix_arrays, groups]
