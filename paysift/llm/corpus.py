"""Shared operator helpers for reading documents, sampling training examples and filtering the corpus."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    struct,
    xxhash64,
)

from paysift.session import session_settings
from paysift.sources.folders import Folder

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table from ``data_dir``."""
    return (Folder(spark, str(data_dir)) / f"{name}.parquet").read()


def select_valid_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` from rows with a non-null id. Null text becomes empty."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text, *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Uses CRC32 so other systems can reproduce the assignment."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` ids from ``labels``, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored, and conflicts resolve to the larger label. Texts are deduplicated.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    # Keep one text per id so the limit holds even with duplicate ids.
    grouped = (
        select_valid_documents(docs)
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
    )
    return (
        grouped.agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def filter_documents_by_id(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``keep_ids``.

    Deduplicates on id and text, keeping the row whose other columns sort first when cast to a string.
    """
    ids = keep_ids.select(col("doc_id").alias("kept_id"))
    matched = docs.join(ids, docs["doc_id"] == ids["kept_id"], "left_semi")
    keys = ["doc_id", "text"]
    aliases = [
        name if name in keys else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    other_cols = struct(*(name for name in aliases if name not in keys))
    deduped = (
        matched.toDF(*aliases)
        .groupBy(keys)
        .agg(min_by(other_cols, other_cols.cast("string")).alias("others"))
    )
    return deduped.select(*keys, "others.*").select(aliases).toDF(*docs.columns)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which a step's shuffle files are deleted as soon as its result is materialised."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
