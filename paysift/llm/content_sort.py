"""Sort-based exact deduplication using only DataFrame functions.

Sampled splitters partition the normalised texts into ranges of roughly equal size. Spark sorts each range, spilling
to disk if needed, so that identical texts are adjacent, and each text is compared in full with the previous one.
Equality is never decided by a hash.

A splitter is a fixed-width key: a text's prefix, its digest and a hash of its id. The digest separates texts with a
common prefix, and the id hash splits a duplicate group that is too large for one range. The fragments of such a group
are merged afterwards using one row from each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lag,
    length,
    lit,
    lower,
    md5,
    replace,
    row_number,
    rpad,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from paysift.llm.corpus import (
    WHITE_SPACE,
    select_valid_documents,
    filter_documents_by_id,
    eager_shuffle_cleanup,
)
from paysift.session import shuffle_partitions
from paysift.sources.workspace import checkpoint

_OPENING_BYTES = 16
_DIGEST_BYTES = 32
_ID_BYTES = 8
_CONTENT_BYTES = _OPENING_BYTES + _DIGEST_BYTES
_KEY_BYTES = _CONTENT_BYTES + _ID_BYTES
_SAMPLES_PER_RANGE = 40


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points in its original text, with ties going to the smallest ``doc_id``.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text for
    each row with a non-null id. Null, empty and blank texts form one group. Duplicate rows count as separate members
    of their group, so exactly one row per group is ``kept``.
    """
    spark = docs.sparkSession
    splitters = _sample_splitters(
        select_valid_documents(docs), shuffle_partitions(spark)
    )
    routed = _with_sort_key(select_valid_documents(docs)).withColumn(
        "range", _find_range_index(col("key"), splitters)
    )
    routed = routed.withColumn(
        "at_splitter", _is_at_range_boundary(col("key"), col("range"), splitters)
    ).drop("key")
    with eager_shuffle_cleanup(spark):
        runs = checkpoint(
            _group_duplicate_runs(routed.repartitionById(len(splitters) + 1, "range"))
        )

    # Each range has at most one fragment at either end, which bounds the size of this window and the broadcast.
    by_content = Window.partitionBy("content")
    group_stats = struct(
        F.min("best").over(by_content).alias("best"),
        F.sum("size").over(by_content).alias("size"),
    )
    is_best = row_number().over(by_content.orderBy("best", "range")) == 1
    fragments = runs.where(col("content").isNotNull()).select(
        "range", "run", group_stats.alias("whole"), is_best.alias("leads")
    )
    return runs.join(broadcast(fragments), ["range", "run"], "left").select(
        "doc_id",
        coalesce("whole.best.doc_id", "best.doc_id").alias("keep_id"),
        coalesce("whole.size", "size").alias("group_size"),
        (col("opens") & coalesce("leads", lit(True))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns. An id is kept if any of its texts is."""
    return filter_documents_by_id(docs, find_exact_duplicates(docs).where("kept"))


def _with_sort_key(docs: DataFrame) -> DataFrame:
    normalised = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, col("text")
    )
    priority = struct((-length("text")).alias("shortness"), "doc_id")
    content_df = docs.select(
        "doc_id", priority.alias("merit"), normalised.cast("binary").alias("content")
    )
    key = concat(
        rpad("content", _OPENING_BYTES, lit(b"\0")),
        "digest",
        substring(unhex(md5(col("doc_id").cast("string"))), 1, _ID_BYTES),
    )
    return content_df.withColumn("digest", unhex(sha2("content", 256))).withColumn(
        "key", key
    )


def _sample_splitters(docs: DataFrame, num_ranges: int) -> list[bytes]:
    """Sample fewer than ``num_ranges`` ascending keys. They affect only load balancing, never the resulting groups."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(docs.count(), 1))
    keys = _with_sort_key(docs.sample(fraction=fraction, seed=0)).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    stride = ceil(size("keys") / num_ranges)
    return keys.select(
        F.filter("keys", lambda _, index: (index > 0) & (index % stride == 0))
    ).first()[0]


def _splitter_prefix(splitters: list[bytes], index: Column, width: int) -> Column:
    """Return the first ``width`` bytes of the splitter at the 1-based ``index``. Index 0 is the minimum key."""
    return substring(
        lit(b"".join([bytes(_KEY_BYTES), *splitters])), index * _KEY_BYTES + 1, width
    )


def _find_range_index(key: Column, splitters: list[bytes]) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = (index + step <= len(splitters)) & (
            _splitter_prefix(splitters, index + step, _KEY_BYTES) <= key
        )
        return when(can_advance, index + step).otherwise(index)

    steps = [2**power for power in range(len(splitters).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _is_at_range_boundary(
    key: Column, range_index: Column, splitters: list[bytes]
) -> Column:
    """Check whether this text's duplicate group may span either boundary of its range."""
    boundaries = (
        _splitter_prefix(splitters, range_index + offset, _CONTENT_BYTES)
        for offset in (0, 1)
    )
    return substring(key, 1, _CONTENT_BYTES).isin(*boundaries)


def _group_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Add each row's run id, run size and best row. Only the first row of a run at a boundary keeps its content."""
    sort_window = Window.partitionBy("range").orderBy("content", "merit")
    flagged = partitioned.withColumns(
        {
            "opens": ~col("content").eqNullSafe(lag("content").over(sort_window)),
            "place": row_number().over(sort_window),
        }
    )
    pruned = flagged.withColumn(
        "content", when(col("opens") & col("at_splitter"), col("content"))
    )
    cumulative = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    by_run = Window.partitionBy("range", "run")
    with_run_id = pruned.withColumn("run", count_if("opens").over(cumulative))
    with_run_stats = with_run_id.withColumns(
        {"best": F.min("merit").over(by_run), "size": count("*").over(by_run)}
    )
    return with_run_stats.drop("merit", "place", "at_splitter")
