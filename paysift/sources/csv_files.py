"""Finds record boundaries in raw CSV files of any size, using multiple tasks per file.

A quoted field may contain line breaks and a malformed line may contain an unbalanced quote, so a task cannot find
record boundaries from its own split alone. However, a multiline record starts on a line with an odd number of quotes
and ends on the next such line. Files are therefore read as plain lines, and each such span is merged only if it
matches the schema. All other lines are validated individually, so a malformed line never invalidates adjacent ones.

Only lines that may belong to a multiline record are shuffled; see ``paysift.sources.csv_lines``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    explode,
    format_string,
    inline,
    left,
    length,
    lit,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from paysift.operators.frames import union_all
from paysift.skew.groups import apply_per_group
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.csv_lines import BYTE_ORDER_MARK, number_lines, read_lines
from paysift.sources.csv_records import HEADER_LINE, parse_records
from paysift.sources.folders import Folder
from paysift.sources.workspace import checkpoint, stored_copy

_FILE_KEYS = ["source_table", "file_name"]


def read_csv_table(source: Folder, schema: StructType) -> DataFrame:
    """Read a raw CSV file, or a folder of them, into typed rows. Empty fields are null, quoted or not.

    Blank lines are skipped. A mismatched header or malformed record raises an error eagerly, so no downstream
    filter can hide it. To quarantine such records instead, see ``paysift.plans.ingestion.load_csv_files``.

    Lines are parsed and materialized in a single pass. Every later scan of the result reads the stored typed
    columns, with column pruning and predicate pushdown.
    """
    # Use positional field names, since the table's column names may collide with the line metadata columns.
    positional_schema = StructType(
        [
            StructField(f"field_{index}", field.dataType)
            for index, field in enumerate(schema)
        ]
    )
    parse = partial(parse_records, text="line_text", schema=positional_schema)
    lines_df = number_lines(
        read_lines(source).withColumn("source_table", lit("only")), before_storing=parse
    )
    is_header = col("line_no") == HEADER_LINE
    is_valid = col("is_valid") == 1
    is_valid_single_line = is_valid & ~is_header & ~col("may_join")

    remaining_df = _merge_multiline_records(
        lines_df.where(~is_valid_single_line).drop(
            "is_valid", *positional_schema.names
        ),
        {"only": positional_schema},
    )
    header_matches = regexp_replace(
        "line_text", f'^{BYTE_ORDER_MARK}|"', ""
    ) == ",".join(schema.names)
    error_message = format_string(
        "Line %d of %s does not fit the table's schema.", "line_no", "file_name"
    )
    matches_schema = when(is_header, header_matches).otherwise(is_valid)
    row_array = when(~matches_schema, raise_error(error_message)).when(
        ~is_header, array(struct(*positional_schema.names))
    )
    validated_df = stored_copy(
        parse(remaining_df.where(col("line_text") != "")).select(inline(row_array)),
        "csv-records",
    )
    return (
        lines_df.where(is_valid_single_line)
        .select(positional_schema.names)
        .union(validated_df)
        .toDF(*schema.names)
    )


def assemble_records(
    lines_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Merge the lines of each multiline record that matches the schema of its ``source_table``.

    Every line from ``read_lines`` ends up in exactly one output row, which has the first ``line_no``, the
    ``line_count`` and the ``line_text`` without its trailing line terminator.
    """
    return _merge_multiline_records(number_lines(lines_df), schemas)


def _merge_multiline_records(
    numbered_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    candidates_df = numbered_df.where("may_join")
    assigned_df = join_lookups(
        candidates_df,
        Lookup.of(
            _assign_spans_to_records(_find_valid_spans(candidates_df, schemas)),
            "file_name",
            "span",
            "is_odd",
        ),
    )
    single_line_df = union_all(
        [
            numbered_df.where("NOT may_join"),
            assigned_df.where(col("first_line").isNull()),
        ]
    )
    single_line_df = single_line_df.select(*_FILE_KEYS, "line_no", lit(1), "line_text")
    lines_by_record = assigned_df.where(col("first_line").isNotNull()).groupBy(
        *_FILE_KEYS, col("first_line").alias("line_no")
    )
    records_df = lines_by_record.agg(
        count("*").alias("line_count"), _concat_line_text()
    ).union(single_line_df)
    return _strip_trailing_cr(records_df)


def _find_valid_spans(
    lines_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the spans from one odd-quote line to the next that parse as valid records, with their ``first_line``.

    An unbalanced quote can open an arbitrarily long span. However, only lines with an unescaped quote determine
    validity, and a valid span has at most one such line per field, plus one.
    """
    has_unescaped_quote = replace("line_text", lit('""')).contains('"')
    quote_lines_df = lines_df.where(
        has_unescaped_quote & (col("span") > 0) & (col("line_no") != HEADER_LINE)
    )
    span_lines_df = quote_lines_df.withColumn("own_span", col("span")).withColumn(
        "span", explode(sequence(col("span") - col("is_odd"), "span"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_FILE_KEYS, "span").orderBy("line_no")
    )
    leading_lines_df = span_lines_df.withColumn("place", row_number).where(
        col("place") <= 1 + max(map(len, schemas.values()))
    )
    is_span_start = (col("is_odd") == 1) & (col("own_span") == col("span"))
    first_line = F.min(when(is_span_start, col("line_no"))).alias("first_line")
    spans_df = leading_lines_df.groupBy(*_FILE_KEYS, "span").agg(
        first_line, _concat_line_text()
    )
    spans_df = _strip_trailing_cr(spans_df.where(col("first_line").isNotNull()))
    valid_dfs = (
        parse_records(
            spans_df.where(col("source_table") == table_name), "line_text", schema
        ).where("is_valid = 1")
        for table_name, schema in schemas.items()
    )
    return checkpoint(
        union_all(
            valid_df.select("file_name", "span", "first_line") for valid_df in valid_dfs
        )
    )


def _assign_spans_to_records(spans_df: DataFrame) -> DataFrame:
    """Map each file's (``span``, ``is_odd``) pairs to the ``first_line`` of the record containing those lines.

    A line that closes a record cannot also open one, so only every other span in a run of valid spans is a record.
    """
    numbered_df = apply_per_group(
        spans_df,
        ["file_name"],
        lambda df, groups: groups.with_position(df, ["span"], "number"),
    )
    runs_df = numbered_df.withColumn("chain", col("span") - col("number"))
    run_starts = Lookup.of(
        runs_df.groupBy("file_name", "chain").agg(F.min("span").alias("head")),
        "file_name",
        "chain",
    )
    records_df = join_lookups(runs_df, run_starts).where(
        (col("span") - col("head")) % 2 == 0
    )
    return records_df.selectExpr(
        "file_name",
        "stack(3, span, 1, span, 0, span + 1, 1) AS (span, is_odd)",
        "first_line",
    )


def _concat_line_text() -> Column:
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    return array_join(sorted_lines["line_text"], "\n").alias("line_text")


def _strip_trailing_cr(df: DataFrame) -> DataFrame:
    text = col("line_text")
    return df.withColumn(
        "line_text",
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
    )
