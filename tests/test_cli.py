import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from paysift import cli
from paysift.catalog import entry_points
from tests.helpers import company, payment, collect_sorted_rows, write_data_folder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_all_jobs_and_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(entry_points()) <= set(capsys.readouterr().out.split())


def test_report_accepts_month_option(small_dir, capsys):
    cli.main(["monthly_fraud_report", small_dir, "--month", "2023-07"])
    assert "2023-07" in capsys.readouterr().out


def test_save_writes_result_and_fails_if_path_exists(spark, small_dir, tmp_path):
    args = [
        "spike_day_summary",
        small_dir,
        "--days",
        "2023-05-02",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(args)
    assert collect_sorted_rows(spark.read.parquet(args[-1]), "transaction_date") == [
        (dt.date(2023, 5, 2),)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)


def test_job_that_writes_tables_requires_output_dir(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["clean_payment_tables", small_dir])
    assert "required: --output-dir" in capsys.readouterr().err


def test_preview_shows_most_severe_findings_first(tmp_path, capsys):
    rows = [
        payment(buyer, "F", amount)
        for buyer, amount in [("mild", 1), ("worst", 1), ("worst", 1), ("bad", 9)]
    ]
    data_dir = write_data_folder(
        tmp_path, payment_transactions=rows, companies=[company("F", fraud=1)]
    )
    cli.main(["flagged_connections", data_dir])
    output = capsys.readouterr().out
    assert output.index("worst") < output.index("bad") < output.index("mild")
