import csv
import datetime as dt
import io
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from paysift.sources.csv_records import parse_records
from paysift.sources.folders import Folder
from paysift.sources.schemas import (
    COMPANIES,
    PAYMENT_TABLES,
    REQUESTS,
    SCHEMAS,
    TRANSACTIONS,
)
from paysift.sources.tables import SchemaError, check_schemas, read_table
from paysift.sources.workspace import (
    checkpoint,
    estimated_bytes,
    get_shared_folder,
    staged,
)
from tests.helpers import (
    make_arrow_table,
    assert_same_table,
    payment,
    payments,
    collect_sorted_rows,
    table,
    write_data_folder,
)

TRICKY_TEXT = st.text(
    st.sampled_from(list('ab ,"\\\n\r\t\x00#é\U0001f600')), max_size=6
)
REQUEST_ROWS = st.lists(
    st.tuples(
        st.none() | TRICKY_TEXT,
        st.none() | st.floats(allow_nan=False, allow_infinity=False),
        st.none() | TRICKY_TEXT,
    ),
    min_size=60,
    max_size=80,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def parse_texts(spark, texts, schema) -> list[tuple]:
    records = spark.createDataFrame(
        pa.table({"line": range(len(texts)), "text": pa.array(texts, pa.string())})
    )
    return [
        row[2:] for row in collect_sorted_rows(parse_records(records, "text", schema))
    ]


def make_single_column_schema(data_type: str):
    return StructType.fromDDL(f"value {data_type}")


# The unparseable values are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "+2.": 2.0, '"1E-2"': 0.01, "": None, '""': None},
            [
                " 1",
                "1 ",
                "1\n",
                "1d",
                "0x10",
                "NaN",
                "Infinity",
                "1e999",
                "1_000",
                ".",
                "١",
            ],
        ),
        (
            "int",
            {"007": 7, "-2147483648": -(2**31), "+1": 1},
            ["1.0", "1e3", "2147483648", "-"],
        ),
        (
            "timestamp_ntz",
            {
                "2023-03-12 02:30:00.5": dt.datetime(2023, 3, 12, 2, 30, 0, 500_000),
                "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
            },
            [
                "2023-02-29 10:00:00",
                "2023-01-01",
                "2023-01-01T10:00:00",
                "2023-01-01 24:00:00",
                "2023-01-01 10:00:60",
                "2023-01-01 10:00:00.",
                "2023-01-01 10:00:00.1234567",
                "2023-01-01 10:00:00Z",
            ],
        ),
        (
            "string",
            {
                " a\\": " a\\",
                '"a,""b""\r\n"': 'a,"b"\r\n',
                '""""': '"',
                f'"{"x, " * 50_000}"': "x, " * 50_000,
            },
            ['"open', 'a"b', '"a"b', ' "a"', "a,b", "a\nb", None],
        ),
    ],
    ids=["double", "int", "time", "text"],
)
def test_csv_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    expected = [(1, value) for value in readable.values()] + [(0, None)] * len(
        unreadable
    )
    assert (
        parse_texts(spark, [*readable, *unreadable], make_single_column_schema(kind))
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(rows=REQUEST_ROWS, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_parses_records_from_stdlib_csv_writer(spark, rows, quoting):
    def to_csv_record(row) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [(1, *(None if value == "" else value for value in row)) for row in rows]
    assert (
        parse_texts(spark, [to_csv_record(row) for row in rows], SCHEMAS[REQUESTS])
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(rows=REQUEST_ROWS)
def test_csv_round_trip_preserves_all_values(spark, tmp_path_factory, rows):
    rows = [
        *rows,
        (None, None, None),
        ("", None, ""),
        ('q\x00"z', None, "\x00"),
        ("dpt_id", None, "document_type"),
    ]
    folder = Folder(spark, str(tmp_path_factory.mktemp("csv") / "requests.csv"))
    assert collect_sorted_rows(
        folder.write(table(spark, REQUESTS, rows))
    ) == collect_sorted_rows(make_arrow_table(REQUESTS, rows))


def test_data_folder_supports_csv_tables(spark, awkward_dir, tmp_path):
    for name in PAYMENT_TABLES:
        Folder(spark, str(tmp_path / f"{name}.csv")).write(
            read_table(spark, awkward_dir, name)
        )
        assert_same_table(
            read_table(spark, str(tmp_path), name), read_table(spark, awkward_dir, name)
        )
    check_schemas(spark, str(tmp_path))


def test_single_file_csv_export_is_read_with_table_schema(spark, tmp_path):
    lines = [
        ",".join(SCHEMAS[TRANSACTIONS].names),
        "p1,A,B,10,card,,2023-01-01 10:00:00,2023-01-01 10:00:00.25,",
    ]
    (tmp_path / f"{TRANSACTIONS}.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    timestamps = dt.datetime(2023, 1, 1, 10), dt.datetime(2023, 1, 1, 10, 0, 0, 250_000)
    expected = ("p1", "A", "B", 10.0, "card", None, *timestamps, None)
    assert collect_sorted_rows(read_table(spark, str(tmp_path), TRANSACTIONS)) == [
        expected
    ]


def test_schema_validation_reports_all_errors(spark, tmp_path):
    data_dir = write_data_folder(tmp_path)
    pq.write_table(
        pa.table({"dpt_id": [1], "total_fee_amount": [1.0]}),
        tmp_path / f"{REQUESTS}.parquet",
    )
    (tmp_path / f"{COMPANIES}.parquet").unlink()
    with pytest.raises(
        SchemaError,
        match="dpt_id is bigint.*document_type is missing.*companies: nothing at",
    ):
        check_schemas(spark, data_dir)


def test_staged_data_is_written_to_shared_folder_and_cleaned_up(spark):
    shared_folder = get_shared_folder(spark)
    assert shared_folder.path == spark.conf.get("spark.checkpoint.dir")
    entries_before = shared_folder.names()
    with staged(payments(spark, [payment()])) as staged_df:
        assert all(shared_folder.path in file for file in staged_df.inputFiles())
    assert shared_folder.names() == entries_before


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(12):
        df = checkpoint(df.join(df, "id"))
    assert estimated_bytes(df) < 10**1000
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
