"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input schema, including extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from paysift.llm import queries
from paysift.llm.blocks import limit_arrow_batches
from paysift.llm.content_sort import drop_exact_duplicates
from paysift.llm.corpus import read_corpus_table
from paysift.llm.mixing import mix_sources
from paysift.llm.pieces import load_piece_model, round_trip
from paysift.llm.quality import drop_low_quality
from paysift.llm.simhash import drop_near_duplicates
from paysift.sources.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail the quality classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Duplicate rows and rows with a null id are also dropped.
    """
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each group.

    Duplicate rows and rows with a null id are also dropped.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight and return whole documents in schedule order.

    A document can appear up to three times with the same id. Documents with a null id or no words are dropped.
    """
    return mix_sources(
        docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS
    ).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and check that decoding restores the text. Empty text has no tokens."""
    encoded = round_trip(docs.select("doc_id", "source", "text"), load_piece_model())
    return encoded.select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").alias("n_tokens"),
        "round_trip",
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_dedup", dedup_near),
    ("source_mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written to ``<stage>.parquet`` and read back."""
    limit_arrow_batches(spark)
    output_folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (output_folder / f"{name}.parquet").write(stage(spark, docs, sf_dir))
    return docs
