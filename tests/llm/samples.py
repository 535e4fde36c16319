"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "\x00",
    "É é 😀 漢字。 x",
    "  two   gaps \r\n",
    "1 2 3 ...",
]

# Column names that the operators use internally, plus one that differs only in case and one containing a dot.
_CONFLICTING_COLUMNS = """
    Score a.b best block bucket choice component_id content copies count cuts digest document draw embedding_id epoch
    fingerprint group_size keep_id kept kept_id key label lang_pred mask origin position radius range rank row run
    round_trip shard size slot span taken target text_id token_ids turn version weight words
""".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit("made"), lit("up")) for name in _CONFLICTING_COLUMNS}
    )


def labels(spark, name: str, rows) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), name: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def words(
    rng: random.Random, count: int, syllables: str = "ba ko ri ten ul sa mi on"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int, **word_options: str) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12), **word_options)).capitalize() + "."
        for _ in range(num_sentences)
    )
