"""Numbers the lines of raw CSV files and tracks quote state with a prefix scan, without shuffling the text.

Each task counts the lines in its splits, and those with an odd number of quotes, which open or close a multiline field.
The lines are materialized once with these counts. Only the totals per chunk (``piece``) of a split are shuffled,
accumulated per file and joined back. This gives each line its number and whether it may be inside a multiline record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    octet_length,
    replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from paysift.skew.joins import Transform, join_hot_key_table
from paysift.sources.csv_records import HEADER_LINE, TEXT_FIELD
from paysift.sources.folders import Folder
from paysift.sources.workspace import stored_copy

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "\ufeff"

_ENDS_INSIDE_FIELD = rf'\A(?:(?:{TEXT_FIELD}),)*+"(?:[^"]++|"")*+\z'
_STARTS_INSIDE_FIELD = rf'\A(?:[^"]++|"")*+"(?:,(?:{TEXT_FIELD}))*+\r?\z'
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_LINE_COUNT_COLUMNS = {
    "piece": "long",
    "line": "long",
    "odd_lines": "long",
    "is_inside": "boolean",
}


def read_lines(source: Folder) -> DataFrame:
    """Recursively read ``source`` into rows of ``line_text`` and ``file_name`` (a URI), for ``number_lines``.

    The text retains the carriage return of a CRLF line ending.
    """
    text_df = source.spark.read.text(
        source.path, lineSep="\n", recursiveFileLookup=True
    )
    metadata_columns = (
        f"_metadata.file_{name}" for name in ("path", "size", "block_start")
    )
    return text_df.select(*metadata_columns, "value").toDF(
        "file_name", "file_size", "split", "line_text"
    )


def number_lines(
    lines_df: DataFrame, before_storing: Transform | None = None
) -> DataFrame:
    """Add each line's 1-based ``line_no`` within its file, along with its quote state.

    ``is_odd`` is 1 if the line has an odd number of quotes, and ``span`` is the file's running count of such lines.
    ``may_join`` is true for these lines, and for lines between one that can open a record and the next if that can
    close it. Columns appended by ``before_storing`` are materialized with the text and included in the result.
    """
    text = col("line_text")
    is_odd = col("is_odd") == 1
    annotated_df = lines_df.withColumn(
        "is_odd", (octet_length(text) - octet_length(replace(text, lit('"')))) % 2
    )
    annotated_df = annotated_df.withColumns(
        {
            "can_open": is_odd & text.rlike(_ENDS_INSIDE_FIELD),
            "can_close": is_odd & text.rlike(_STARTS_INSIDE_FIELD),
            "bytes": octet_length(text) + 1,
            "order": monotonically_increasing_id(),
        }
    )
    schema = StructType(list(annotated_df.schema))
    for name, data_type in _LINE_COUNT_COLUMNS.items():
        schema.add(name, data_type)
    counted_df = annotated_df.mapInArrow(_count_lines_per_piece, schema)
    counted_df = stored_copy(
        before_storing(counted_df) if before_storing else counted_df, "csv-lines"
    )

    is_inside = when(col("odd_lines") == 0, col("head_is_inside")).otherwise(
        nvl("is_inside", "tail_is_closed")
    )
    line_no = col("lines_before") + col("line")
    had_bom = col("has_mark") & (line_no == HEADER_LINE)
    derived_columns = {
        "line_text": when(had_bom, concat(lit(BYTE_ORDER_MARK), text)).otherwise(text),
        "line_no": line_no,
        "span": col("odd_lines_before") + col("odd_lines"),
        "may_join": is_odd | is_inside.eqNullSafe(True),
    }
    passthrough_columns = (
        lines_df.drop("file_size", "split", "line_text").columns
        + counted_df.columns[len(schema) :]
    )
    return (
        join_hot_key_table(counted_df, _prefix_scan(counted_df), ["piece"])
        .withColumns(derived_columns)
        .select(*passthrough_columns, "is_odd", *derived_columns)
    )


def _prefix_scan(counted_df: DataFrame) -> DataFrame:
    """Compute the line offsets, boundary quote state and BOM flag for each ``piece`` from the rest of its file."""
    odd_line = when(col("is_odd") == 1, col("line"))
    pieces_df = counted_df.groupBy("file_name", "file_size", "split", "piece").agg(
        count("*").alias("lines"),
        F.sum("is_odd").alias("odd_lines"),
        F.sum("bytes").alias("bytes"),
        min_by("can_close", odd_line).alias("closes"),
        max_by("can_open", odd_line).alias("opens"),
    )
    file_window = Window.partitionBy("file_name")
    exclusive_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_window = exclusive_window.orderBy("split", "piece")
    following_window = exclusive_window.orderBy(desc("split"), desc("piece"))
    is_opened = last("opens", True).over(preceding_window)
    is_closed = last("closes", True).over(following_window)
    # The text reader strips the byte-order mark (BOM), leaving 3 bytes missing, or 2 if there is no trailing newline.
    missing_bytes = col("file_size") - F.sum("bytes").over(file_window)
    return pieces_df.select(
        "piece",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in ("lines", "odd_lines")
        ),
        (is_opened & coalesce("closes", is_closed)).alias("head_is_inside"),
        is_closed.alias("tail_is_closed"),
        (
            missing_bytes.isin(2, 3) & ~col("file_name").rlike(_COMPRESSED_FILE_PATTERN)
        ).alias("has_mark"),
    )


def _count_lines_per_piece(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append the ``_LINE_COUNT_COLUMNS``. ``is_inside`` is null where it depends on another piece.

    A piece covers one split, but ends early if a batch ends with a possibly open record, so lines are never buffered.
    """
    current_split, is_open = None, False
    for batch in _slice_batches_by_split(batches):
        if is_open or current_split != (batch["file_name"][0], batch["split"][0]):
            current_split = (batch["file_name"][0], batch["split"][0])
            piece_id = batch["order"][0]
            line_count = 0
            odd_line_count = 0
        is_odd = batch["is_odd"].to_numpy()
        odd_cumsum = np.cumsum(is_odd, dtype=np.int64)
        odd_lines = batch.select(["can_open", "can_close"]).filter(is_odd == 1)
        prev_can_open = pa.concat_arrays([pa.array([False]), odd_lines["can_open"]])
        next_can_close = pa.concat_arrays(
            [odd_lines["can_close"], pa.nulls(1, pa.bool_())]
        )
        line_numbers = np.arange(line_count, line_count + len(batch)) + 1
        new_columns = [
            pa.repeat(piece_id, len(batch)),
            line_numbers,
            odd_line_count + odd_cumsum,
            pc.and_kleene(prev_can_open, next_can_close).take(odd_cumsum),
        ]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *new_columns], [*batch.schema.names, *_LINE_COUNT_COLUMNS]
        )
        line_count = line_count + len(batch)
        odd_line_count = odd_line_count + len(odd_lines)
        is_open = prev_can_open[-1].as_py()


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_name", "split")
            )
        )
        for start, end in pairwise(
            [0, *(pc.indices_nonzero(is_boundary).to_numpy() + 1).tolist(), len(batch)]
        ):
            yield batch[start:end]
