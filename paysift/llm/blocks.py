"""Runs NumPy and Arrow code on columns inside Spark tasks, in blocks of bounded size.

Rows are never split across blocks, so task memory scales with the longest text rather than the table size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.session import get_setting_as_bytes

Model = TypeVar("Model")

BLOCK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Minimum size assumed for each row, which also caps the number of rows per block.
_ROW_BYTES = 1024
_LIST_ITEM_BYTES = 8


def with_computed_column(
    table: DataFrame,
    name: str,
    data_type: str,
    compute: Callable[[pa.Array], pa.Array],
    source: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the column ``name`` by applying ``compute`` to each block of the ``source`` column."""

    @arrow_udf(data_type)
    def process_batch(values: pa.Array) -> pa.Array:
        computed = pa.concat_arrays(
            [compute(values[rows]) for rows in split_into_blocks(values, block_bytes)]
        )
        # Python workers are reused across tasks and would otherwise retain this memory through all later stages.
        pa.default_memory_pool().release_unused()
        return computed

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return table.withColumn(name, process_batch.asNondeterministic()(source))


def map_blocks(
    table: DataFrame,
    columns: str,
    compute: Callable[[pa.RecordBatch], list],
    source: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each block of rows, sized by ``source``. ``columns`` is the output schema in DDL format."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_into_blocks(batch[source], block_bytes):
                yield pa.RecordBatch.from_arrays(compute(batch[rows]), schema=schema)

    return table.mapInArrow(process_batches, columns)


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size together with its code."""
    return spark.sparkContext.broadcast(_ModelWithCode(model))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous UTF-8 buffer and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a UTF-8 buffer and its boundary offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts on ASCII whitespace and return the non-empty words in order, with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    rows = pc.list_parent_indices(word_lists)
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return words.filter(is_non_empty), rows.filter(is_non_empty).to_numpy()


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Iterate over ``data[start:end]`` for each pair of start and end offsets."""
    return map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a 128-bit hash of each slice, wide enough to make collisions negligible among 10^15 slices."""
    return pa.array(
        map(xxhash.xxh3_128_digest, iter_slices(data, starts, ends)), pa.binary()
    )


def split_into_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices that split an array of texts or lists into blocks of about ``block_bytes`` each."""
    if pa.types.is_nested(values.type):
        sizes = list_lengths(values) * _LIST_ITEM_BYTES
    else:
        sizes = pc.binary_length(values.cast(pa.large_binary())).fill_null(0).to_numpy()
    block_ids = np.cumsum(np.maximum(sizes, _ROW_BYTES)) // block_bytes
    bounds = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(values)]
    return [slice(start, end) for start, end in pairwise(bounds)]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to reduce executor memory usage during corpus processing.

    Spark reads the limit at execution time, so it must remain set on the session. For that reason, operators never
    set it themselves.
    """
    if get_setting_as_bytes(spark, _BATCH_BYTES_CONF) > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


class _ModelWithCode:
    """A cloudpickle wrapper that unpickles as the model. A plain broadcast pickles the class only by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
