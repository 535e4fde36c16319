"""Tests for raw CSV ingestion. The malformed lines are synthetic and intentionally corrupted."""

import csv
import gzip
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from paysift.plans.ingestion import load_csv_files
from paysift.session import session_settings
from paysift.sources.csv_files import assemble_records
from paysift.sources.csv_lines import read_lines
from paysift.sources.folders import Folder
from paysift.sources.schemas import EXPORT_LINES, REQUESTS, SCHEMAS
from paysift.sources.tables import read_table
from tests.helpers import (
    make_arrow_table,
    sum_operator_metric,
    get_physical_plan,
    collect_sorted_rows,
)

HEADER = ",".join(SCHEMAS[REQUESTS].names)
TEXT = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
RECORD_PATTERN = re.compile(rf'({TEXT},(?:\d*|"\d*"),{TEXT})\r?\n')
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def parse_sequentially(content: str) -> list[tuple]:
    """Parse the CSV content sequentially as a reference for the distributed reader."""
    rows, line_no = [], 1
    while content:
        record_match = RECORD_PATTERN.match(content) if line_no > 1 else None
        match = record_match or re.match(r"([^\n]*?)\r?\n", content)
        verdict = (
            "accepted" if record_match else "rejected" if line_no > 1 else "header"
        )
        rows.append((line_no, match[0].count("\n"), verdict, match[1]))
        content = content[match.end() :]
        line_no = line_no + match[0].count("\n")
    return rows


def test_parallel_parsing_matches_sequential_parsing(spark, tmp_path, either_plan):
    rng = random.Random(1)
    lines = [
        "a,1,b",
        '"a","2",""',
        'a,1,"',
        'b"',
        '"',
        "",
        'x""y',
        '",3,"',
        '",4,c',
        'a"b,1,c',
        "a,x,b",
        "é,,",
    ]
    lines_by_file = {
        f"{REQUESTS}/a b+c%.csv": [HEADER, *rng.choices(lines, k=1200)],
        f"{REQUESTS}.csv": [
            'odd"header',
            'b"',
            'a,1,"',
            *['"a","2",""'] * 300,
            'a,1,"',
            *["long"] * 700,
            'b"',
        ],
    }
    expected = []
    for file_name, file_lines in sorted(lines_by_file.items()):
        content = "".join(line + rng.choice(["\n", "\r\n"]) for line in file_lines)
        (tmp_path / "raw in" / REQUESTS).mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw in" / file_name).write_bytes(content.encode())
        expected += [(REQUESTS, file_name, *row) for row in parse_sequentially(content)]
    (tmp_path / "raw in" / "refunds.csv").write_text("id\na,1,b")
    expected += [
        ("refunds", "refunds.csv", *row)
        for row in [(1, 1, "header", "id"), (2, 1, "rejected", "a,1,b")]
    ]

    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        assert (
            collect_sorted_rows(
                load_csv_files(spark, tmp_path / "raw in", tmp_path / "out")
            )
            == expected
        )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_records.parquet"))
    assert collect_sorted_rows(rejected_df, "file_name", "line_no") == [
        row[1:3] for row in expected if row[4] == "rejected"
    ]
    assert read_table(spark, tmp_path / "out", REQUESTS).count() == sum(
        row[4] == "accepted" for row in expected
    )


def test_quoted_empty_fields_are_read_as_null(spark, tmp_path):
    rows = [
        (f"p{number}", None, 'two\r\n"lines"' if number % 2 else None)
        for number in range(300)
    ]
    with (tmp_path / f"{REQUESTS}.csv").open("w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
            [SCHEMAS[REQUESTS].names, *rows, []]
        )
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        assert collect_sorted_rows(
            read_table(spark, tmp_path, REQUESTS)
        ) == collect_sorted_rows(make_arrow_table(REQUESTS, rows))


@pytest.mark.parametrize(
    ("content", "line"),
    [(f"{HEADER}\na,1,b\na,one,b\n", 3), ("other,header,names\na,1,b\n", 1)],
)
def test_read_table_reports_line_number_on_schema_mismatch(
    spark, tmp_path, content, line
):
    (tmp_path / f"{REQUESTS}.csv").write_text(content)
    with pytest.raises(SparkRuntimeException, match=f"Line {line} of .*{REQUESTS}.csv"):
        read_table(spark, tmp_path, REQUESTS).collect()


def test_filter_does_not_suppress_malformed_record_error(spark, tmp_path):
    (tmp_path / f"{REQUESTS}.csv").write_text(f"{HEADER}\na,1,b\na,one,b\n")
    with pytest.raises(SparkRuntimeException, match="Line 3"):
        read_table(spark, tmp_path, REQUESTS).where("dpt_id = 'a'").count()


def test_scan_pushes_down_filters_and_prunes_columns_without_reparsing(spark, tmp_path):
    (tmp_path / f"{REQUESTS}.csv").write_text(
        f'{HEADER}\na,1,b\nc,7,"looks like\nd,8,a record\n"\n\ne,9,f\n'
    )
    fees_df = (
        read_table(spark, tmp_path, REQUESTS)
        .where("total_fee_amount > 5")
        .select("dpt_id")
    )
    plan = get_physical_plan(fees_df)
    assert collect_sorted_rows(fees_df) == [("c",), ("e",)]
    assert plan.count("GreaterThan(field_1,5.0)") == 2
    assert not re.search("line_text|field_2|hashpartitioning", plan)


def test_table_columns_do_not_collide_with_line_reader_columns(spark, tmp_path):
    rows = [
        (7, "companies", "a.csv", 1, "one line"),
        (8, "companies", "a.csv", 2, 'two,\n"lines"'),
    ]
    with (tmp_path / f"{EXPORT_LINES}.csv").open("w", newline="") as file:
        csv.writer(file).writerows([SCHEMAS[EXPORT_LINES].names, *rows])
    assert collect_sorted_rows(read_table(spark, tmp_path, EXPORT_LINES)) == rows


def test_shuffles_only_multiline_records_and_materializes_text_once(
    spark, tmp_path, monkeypatch
):
    single_line_records = ['"a","1","b"'] * 5000
    materialized_dfs = []
    lines = [
        HEADER,
        *single_line_records,
        'cut,1,"off',
        *single_line_records,
        'a,1,"three',
        "short",
        'lines"',
        *single_line_records,
    ]
    (tmp_path / f"{REQUESTS}.csv").write_text("\n".join(lines))

    def make_spy(method):
        return lambda *args: materialized_dfs.append(args[-1]) or method(*args)

    monkeypatch.setattr(Folder, "write", make_spy(Folder.write))
    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", make_spy(type(spark.range(0)).checkpoint)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40000"}):
        lines_df = read_lines(Folder(spark, str(tmp_path))).selectExpr(
            "*", "'only' AS source_table"
        )
        records_df = assemble_records(lines_df, {"only": SCHEMAS[REQUESTS]})
    assert collect_sorted_rows(
        records_df.where("line_count > 1"), "line_no", "line_count"
    ) == [(10_003, 3)]
    assert (
        sum(
            sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")
            for df in [*materialized_dfs, records_df]
        )
        < 50
    )
    assert [count for df in materialized_dfs if (count := df.count()) > 20] == [
        len(lines)
    ]


def test_byte_order_mark_is_preserved_without_breaking_header_validation(
    spark, tmp_path
):
    folder = tmp_path / "in" / f"{REQUESTS}.csv"
    folder.mkdir(parents=True)
    contents = [
        f"{bom}{HEADER}\r\na,1,b{line_ending}"
        for bom in ("", "\ufeff")
        for line_ending in ("", "\n")
    ]
    for number, content in enumerate(contents):
        (folder / f"{number}.csv").write_bytes(content.encode())
    (folder / "packed.csv.gz").write_bytes(gzip.compress(contents[0].encode()))
    headers_df = load_csv_files(spark, tmp_path / "in", tmp_path / "out").where(
        "verdict = 'header'"
    )
    expected = [HEADER, HEADER, f"\ufeff{HEADER}", f"\ufeff{HEADER}", HEADER]
    assert [
        text for _, text in collect_sorted_rows(headers_df, "file_name", "record_text")
    ] == expected
    assert (
        collect_sorted_rows(read_table(spark, tmp_path / "in", REQUESTS))
        == [("a", 1.0, "b")] * 5
    )
