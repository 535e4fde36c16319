"""Mixes sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled into a word stream, which repeats when exhausted and is split into fixed-size
blocks. Each source is assigned an interval proportional to its block count. Slot ``i`` of the schedule goes to the
source whose interval contains the ``i``-th van der Corput point, and a source's ``n``-th slot gets its ``n``-th block.
Any contiguous range of the schedule therefore approximates the source proportions, and the full schedule matches them.

No source has to fit in a single task, and the mix is deterministic across task retries and reruns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from paysift.llm.corpus import WORD_PATTERN, select_valid_documents
from paysift.session import shuffle_partitions
from paysift.skew.groups import Groups, apply_per_group
from paysift.skew.joins import Lookup, join_lookups, join_hot_key_table
from paysift.sources.workspace import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class MixPlan:
    """The document metadata and block schedule for a source mix.

    ``documents`` has one row per input row that has an id, with a unique ``row`` number, its ``size`` in words and
    its source's ``source_size`` and ``target``. ``schedule`` has one row per contiguous run of ``words`` that the block
    in ``slot`` takes from a document, starting at the zero-based ``first_word``, in the given ``epoch`` of the source.
    ``position`` is the run's offset in the block. Read slots in ascending order; their numbers are not consecutive.
    """

    documents: DataFrame
    schedule: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` (with repeats) and ``slots``."""
        aggs = F.sum("words").alias("taken"), sort_array(collect_set("slot")).alias(
            "slots"
        )
        usage = self.documents.join(
            self.schedule.groupBy("row").agg(*aggs), "row", "left"
        ).fillna({"taken": 0})
        slots = coalesce("slots", array()).alias("slots")
        return usage.select("doc_id", "size", "source_size", "target", "taken", slots)

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in schedule order, once per epoch that takes at least half of their words.

        Texts are not truncated, so a source misses its target by at most half a document. Rows that share an id are
        deduplicated, keeping the one whose text sorts last.
        """
        doc_epochs = self.schedule.groupBy("row", "doc_id", "size", "epoch").agg(
            F.sum("words").alias("words"),
            F.min(struct("slot", "position")).alias("turn"),
        )
        selected = doc_epochs.where(2 * col("words") >= col("size")).select(
            "doc_id", "turn"
        )
        doc_structs = docs.select("doc_id", struct("*").alias("document"))
        row_num = row_number().over(
            Window.partitionBy("doc_id").orderBy(
                desc("document.text"), "document.source"
            )
        )
        deduplicated = doc_structs.withColumn("choice", row_num).where(
            col("choice") == 1
        )
        return (
            deduplicated.join(selected, "doc_id").orderBy("turn").select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs``, allocated across ``source`` values by weight.

    ``weights`` is either a mapping by source, where unlisted sources get zero weight, or a sequence cycled over the
    sources in code point order, nulls last. Targets are capped at ``max_epochs`` times the source size, and the excess
    is redistributed by weight. Each source supplies its target rounded to whole words, so only its last block can be
    partial.

    Null is treated as a regular source. Texts with no words have size 0 and are never scheduled. Duplicate rows count
    as separate documents.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "Give weights and a share that are not negative, and at least one epoch and word a block."
        )

    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = checkpoint(
        select_valid_documents(docs, "source").select(
            row_id, "doc_id", source_key, word_count
        )
    )

    def allocate_blocks(sources: DataFrame, global_group: Groups) -> DataFrame:
        targets = _with_targets(
            _with_weights(sources, global_group, weights),
            global_group,
            share,
            max_epochs,
        )
        quotas = targets.withColumn("quota", F.round("target").cast("long"))
        quotas = quotas.withColumn(
            "blocks", _integer_divide(col("quota") + block_words - 1, block_words)
        )
        return global_group.with_total_before(
            quotas, ["origin"], col("blocks"), "first_point"
        )

    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = Lookup.of(apply_per_group(source_sizes, [], allocate_blocks), "origin")
    documents = join_lookups(doc_sizes, sources)
    num_ranges = _RANGES_PER_TASK * shuffle_partitions(docs.sparkSession)
    runs = _compute_block_runs(documents, block_words, seed, num_ranges)
    schedule = runs.join(_rank_slots(sources.table, num_ranges), ["origin", "block"])
    return MixPlan(
        documents.select(
            "row", "doc_id", "origin.source", "size", "source_size", "target"
        ),
        schedule.select(
            "slot",
            "position",
            "origin.source",
            "row",
            "doc_id",
            "size",
            "epoch",
            "first_word",
            "words",
        ),
    )


def _with_weights(
    sources: DataFrame, global_group: Groups, weights: Weights
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    indexed = global_group.with_total_before(
        sources, [source.asc_nulls_last()], lit(1), "number"
    )
    weight = lit([float(weight) for weight in weights])[
        (col("number") % len(weights)).cast("int")
    ]
    return indexed.withColumn("weight", weight).drop("number")


def _with_targets(
    sources: DataFrame, global_group: Groups, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: a common level times its weight, limited to its cap.

    This is equivalent to repeatedly redistributing the excess. Sources reach their caps in order of ``cap / weight``.
    Assuming the first k are capped gives a lower bound on the level that is exact for the correct k, so the maximum
    over all k is the true level.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    totals = sources.agg(
        (F.sum("source_size") * float(share)).alias("budget"),
        F.sum(weight).alias("all_weights"),
    )
    weighted = join_hot_key_table(sources.where(weight > 0), totals, [])
    order_by = [cap / weight, "origin"]
    weighted = global_group.with_total_before(weighted, order_by, cap, "caps_before")
    weighted = global_group.with_total_before(
        weighted, order_by, weight, "weights_before"
    )
    level = try_divide(
        col("budget") - col("caps_before"), col("all_weights") - col("weights_before")
    )
    with_level = join_hot_key_table(
        sources, weighted.agg(coalesce(F.max(level), lit(0.0)).alias("level")), []
    )
    target = least(cap.cast("double"), col("level") * weight)
    return with_level.select("origin", "source_size", target.alias("target"))


def _rank_slots(sources: DataFrame, num_ranges: int) -> DataFrame:
    """Assign each ``slot`` to a source and add its zero-based rank within that source as ``block``."""
    source_count, total_blocks = sources.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    # The first 2^m van der Corput points, scaled by 2^m, are the bit-reversed integers below 2^m. Each block
    # covers one unit of that range, and points beyond the last block are skipped.
    num_bits = max(total_blocks - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(2**num_bits).select(
        col("id").alias("slot"), point.alias("point")
    )

    # Equal-width bins turn the range join into an equi-join, with two candidate sources per point on average.
    bin_size = total_blocks // max(source_count, num_ranges) + 1
    first_point = col("first_point")
    last_point = col("first_point") + col("blocks") - 1
    bin_id = explode(
        sequence(
            _integer_divide(first_point, bin_size),
            _integer_divide(last_point, bin_size),
        )
    ).alias("cell")
    source_bins = sources.where(col("blocks") > 0).select(
        "origin", "first_point", "blocks", bin_id
    )
    candidates = points.withColumn(
        "cell", _integer_divide(col("point"), bin_size)
    ).join(source_bins, "cell")
    slots = candidates.where(col("point").between(first_point, last_point)).select(
        "origin", "slot"
    )
    range_id = _integer_divide(col("slot"), 2**num_bits // num_ranges + 1)
    return _with_prefix_sum(checkpoint(slots), range_id, ["slot"], lit(1), "block")


def _compute_block_runs(
    documents: DataFrame, block_words: int, seed: int, num_ranges: int
) -> DataFrame:
    """Compute the contiguous word runs that each ``block`` of a source's stream takes from its documents."""
    hashed = documents.where(col("size") > 0).withColumn(
        "draw", xxhash64("doc_id", lit(seed))
    )
    range_id = floor(col("draw") / 2.0**64 * num_ranges)
    with_offsets = _with_prefix_sum(
        hashed, range_id, ["draw", "doc_id", "size", "row"], col("size"), "offset"
    )

    last_epoch = _integer_divide(col("quota") - col("offset") - 1, col("source_size"))
    within_quota = with_offsets.where(col("offset") < col("quota"))
    doc_epochs = within_quota.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    doc_start = col("epoch") * col("source_size") + col("offset")
    doc_end = least(doc_start + col("size"), "quota")
    runs = doc_epochs.withColumn(
        "block",
        explode(
            sequence(
                _integer_divide(doc_start, block_words),
                _integer_divide(doc_end - 1, block_words),
            )
        ),
    )
    block_start = col("block") * block_words
    run_start = greatest(doc_start, block_start)
    run_end = least(doc_end, block_start + block_words)
    return runs.withColumns(
        {
            "position": run_start - block_start,
            "first_word": run_start - doc_start,
            "words": run_end - run_start,
        }
    )


def _with_prefix_sum(
    df: DataFrame, range_id: Column, order_by: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per source. ``range_id`` must be non-decreasing along ``order_by``.

    Windows are partitioned by source and range, and one row per range supplies the total of the preceding ranges.
    """

    def exclusive_sum(value: Column, keys: Sequence[str], *sort_cols: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    keys = ["origin", "stretch"]
    df = df.withColumn("stretch", range_id)
    range_totals = df.groupBy(keys).agg(F.sum(amount).alias("carried"))
    joined = df.join(
        range_totals.withColumn(
            "carried", exclusive_sum(col("carried"), ["origin"], "stretch")
        ),
        keys,
    )
    return joined.withColumn(
        name, col("carried") + exclusive_sum(amount, keys, *order_by)
    ).drop("stretch", "carried")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which unlike ``/`` stays exact beyond 2^53."""
    return call_function("div", dividend, lit(divisor))
