"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import io
import itertools
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from paysift.session import GROUP_ROWS_SETTING, session_settings
from paysift.sources.schemas import COMPANIES, SCHEMAS, TRANSACTIONS

NOON = dt.datetime(2023, 3, 1, 12)

LARGE_SCALE_SETTINGS = {
    GROUP_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_numbers = itertools.count()


def payment(
    buyer="A",
    seller="B",
    amount=100.0,
    at=NOON,
    promotion=None,
    id=None,
    updated=None,
    provider="bank",
):
    """Build a payment row. ``at`` is a datetime, an ISO timestamp string, or an offset in seconds from ``NOON``."""
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    elif not isinstance(at, dt.datetime):
        at = NOON + dt.timedelta(seconds=at)
    amount = None if amount is None else float(amount)
    return (
        id or f"p{next(_numbers):07d}",
        buyer,
        seller,
        amount,
        "transfer",
        provider,
        at,
        updated,
        promotion,
    )


def company(
    id,
    fraud=0,
    blacklist=0,
    kyc="VALID",
    kyb="VALID",
    verified=1,
    testing=0,
    kind="limited",
    year=2020,
):
    """Build a company row."""
    return (
        id,
        kind,
        kyc,
        kyb,
        verified,
        verified,
        fraud,
        blacklist,
        testing,
        dt.datetime(year, 1, 1),
    )


def make_arrow_table(name: str, rows) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def payments(spark, rows) -> DataFrame:
    return table(spark, TRANSACTIONS, rows)


def companies(spark, rows) -> DataFrame:
    return table(spark, COMPANIES, rows)


def write_data_folder(folder: Path, **tables) -> str:
    """Write each table to ``folder`` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_delivery(inbox: Path, name: str, rows) -> None:
    """Write payment rows to the inbox as a new delivery."""
    (inbox / name).mkdir(parents=True)
    pq.write_table(
        make_arrow_table(TRANSACTIONS, rows), inbox / name / "payments.parquet"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float columns and then float columns, with nulls first."""
    result = result.select(list(columns)) if columns else result
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = sorted(
        range(arrow_table.num_columns),
        key=lambda index: pa.types.is_floating(arrow_table.schema[index].type),
    )
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = f"counted-{next(_numbers)}"
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def sum_operator_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the operators whose name starts with ``operator_prefix``."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    nodes = [plan]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(operator_prefix)
    )
