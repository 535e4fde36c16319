"""Strict parsing of CSV records, one record per input row.

Spark's CSV reader accepts padded numbers, unclosed quotes and "NaN". Every line of a delivery must be accounted
for, so each record is matched against a regex built from its table's schema before it is cast.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from paysift.sources.schemas import SCHEMAS

HEADER_LINE = 1

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
TEXT_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_VALUE_PATTERNS = {
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    IntegerType(): r"[+-]?\d++",
    LongType(): r"[+-]?\d++",
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?",
}


def parse_export(lines_df: DataFrame, table_name: str) -> DataFrame:
    """Parse one table's export with ``parse_records``, skipping header lines."""
    records = lines_df.where(
        (col("source_table") == table_name) & (col("line_no") != HEADER_LINE)
    )
    return parse_records(records, "line_text", SCHEMAS[table_name])


def parse_records(records: DataFrame, text: str, schema: StructType) -> DataFrame:
    """Add ``is_valid`` and the typed columns of ``schema`` to rows that each contain one RFC 4180 record.

    A record is valid if its field count and types match the schema. Empty fields are null, quoted or not.
    Invalid records get nulls in all typed columns and never raise an error.
    """
    record_pattern = ",".join(f"(?:{_field_pattern(field)})" for field in schema)
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({TEXT_FIELD}),"), 1
    )
    raw_fields = when(col(text).contains('"'), quoted_fields).otherwise(
        split(text, ",")
    )
    well_formed_fields = when(col(text).rlike(rf"\A{record_pattern}\z"), raw_fields)
    # Emit the fields from a generator so that they are split only once. Spark would inline a plain column into
    # every downstream filter and re-evaluate the regexes for each reference.
    split_df = records.select("*", explode(array(well_formed_fields)).alias("_fields"))

    unquoted_columns = {
        field.name: _unquote_field(get("_fields", index))
        for index, field in enumerate(schema)
    }
    unquoted_df = split_df.withColumns(unquoted_columns)

    non_string_fields = [field for field in schema if field.dataType != StringType()]
    cast_checks = [
        col(field.name).isNull() | _cast_field(field).isNotNull()
        for field in non_string_fields
    ]
    validated_df = unquoted_df.withColumn(
        "is_valid", reduce(and_, cast_checks, col("_fields").isNotNull()).cast("int")
    )
    typed_columns = [
        when(col("is_valid") == 1, _cast_field(field)).alias(field.name)
        for field in schema
    ]
    return validated_df.select(*records.columns, "is_valid", *typed_columns)


def _field_pattern(field: StructField) -> str:
    if field.dataType == StringType():
        return TEXT_FIELD
    value_pattern = f"(?:{_VALUE_PATTERNS[field.dataType]})?"
    return f'"{value_pattern}"|{value_pattern}'


def _unquote_field(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    """Cast the field to its type. Well-formed but out-of-range values, such as 30 February or 1e999, become null."""
    value = col(field.name).try_cast(field.dataType)
    return (
        when(F.abs(value) < float("inf"), value)
        if field.dataType == DoubleType()
        else value
    )
