"""Tests for publishing the analyst handover folder and reading it from a new Spark session."""

import gzip
import re
import shutil
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from paysift.catalog import entry_points, get_reference_sql
from paysift.dataset import store_cleaned
from paysift.operators.promotions import promo_usage
from paysift.plans import analysis, handover, reporting_sql
from paysift.skew import groups
from paysift.sources.feature_tables import FEATURE_SCHEMAS
from paysift.sources.folders import Folder
from tests.helpers import (
    assert_same_table,
    company,
    sum_operator_metric,
    payment,
    payments,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)

QUERY_BY_TABLE = {
    **{name: name for name in FEATURE_SCHEMAS},
    "cleaned_transactions": "clean_payment_tables",
    "cleaned_companies": "clean_companies",
    "suspicious_buyer_seller_pairs": "suspicious_pairs",
    "flagged_users_transactions": "flagged_user_transactions",
    "monthly_fraud_reports": "monthly_fraud_report_backfill",
    "monthly_fraud_report('2023-03')": "monthly_fraud_report",
    "promo_misuse_report()": "promo_misuse_report",
}


@pytest.fixture(scope="module")
def published(spark, small_dir, awkward_dir, tmp_path_factory):
    """Publish a handover folder, overwrite it with different data, and return a copy at a new path."""
    folder = tmp_path_factory.mktemp("handover")
    for data_dir in (small_dir, awkward_dir):
        handover.sql_analyst_handover(spark.newSession(), data_dir, folder / "first")
    return shutil.copytree(folder / "first", folder / "analyst's copy")


@pytest.fixture(scope="module")
def analyst(spark, published):
    session = spark.newSession()
    handover.open_handover(Folder(session, str(published)))
    return session


@pytest.mark.parametrize("name", QUERY_BY_TABLE)
def test_tables_views_and_reports_match_reference_sql(analyst, awkward_dir, name):
    result = analyst.sql(f"SELECT * FROM {name}")
    assert_same_table(
        result,
        run_sql(get_reference_sql(entry_points()[QUERY_BY_TABLE[name]]), awkward_dir),
    )
    assert "Python" not in get_physical_plan(result)


def test_flagged_transactions_plan_has_no_join(analyst):
    assert "Join" not in get_physical_plan(analyst.table("flagged_users_transactions"))


def test_csv_export_has_headers(published):
    for name, schema in FEATURE_SCHEMAS.items():
        files = (published / "export" / f"{name}.csv").glob("part-*")
        assert {file.read_text().partition("\n")[0] for file in files} == {
            ",".join(schema.names)
        }


def test_report_functions_accept_arguments(analyst, awkward_dir):
    assert collect_sorted_rows(analyst.sql("FROM monthly_fraud_report('1999-01')")) == [
        ("1999-01", None, 0, 0, 0)
    ]
    with pytest.raises(SparkRuntimeException, match="YYYY-MM"):
        analyst.sql("FROM monthly_fraud_report('2023-3')").collect()
    reference_sql = (
        f"FROM ({reporting_sql.PROMO_MISUSE_REPORT}) WHERE consecutive_count >= 5"
    )
    assert_same_table(
        analyst.sql("FROM promo_misuse_report(min_uses => 5)"),
        run_sql(reference_sql, awkward_dir),
    )


def test_monthly_report_prunes_files_by_month(analyst):
    single_month_files, all_months_files = (
        sum_operator_metric(analyst.sql(f"FROM {report}"), "Scan parquet", "numFiles")
        for report in ("monthly_fraud_report('2023-03')", "monthly_fraud_reports")
    )
    assert 0 < single_month_files < all_months_files


def test_cli_runs_sql_statement_in_separate_process(published):
    statement = (
        "SELECT concat('month ', report_month) FROM monthly_fraud_report('2023-04')"
    )
    command = [
        sys.executable,
        "-m",
        "paysift",
        "run_sql",
        published,
        "--statement",
        statement,
        "--master",
        "local[1]",
    ]
    result = subprocess.run(
        command,
        capture_output=True,
        text=True,
        cwd=Path(__file__).parents[1],
        timeout=300,
    )
    assert "month 2023-04" in result.stdout, result.stderr


def test_overview_matches_hand_computed_values(spark, tmp_path):
    rows = [
        payment("F", "B", 10.5, at=f"2023-0{month}-01", promotion="P")
        for month in (1, 1, 2)
    ]
    rows += [
        payment("A", "X", -1, at="2023-02-02"),
        payment("A", None, None, at="2023-05-31 23:59:59"),
    ]
    company_rows = [company("F", fraud=1), company("F"), company("X", blacklist=1)]
    data_dir = write_data_folder(
        tmp_path, payment_transactions=rows * 2, companies=company_rows
    )
    assert collect_sorted_rows(
        handover.sql_analyst_handover(spark.newSession(), data_dir)
    ) == [
        ("2022-12", None, 0, 0, 0, 0, 0, 0),
        ("2023-01", 21, 1, 1, 0, 2, 2, 2),
        ("2023-02", 10, 1, 1, 0, 1, 2, 1),
        ("2023-05", None, 0, 0, 0, 0, 0, 0),
    ]


def test_features_and_monthly_counts_are_not_recomputed(
    spark, awkward_dir, monkeypatch
):
    features = {}
    hot_key_calls = []
    store_features = analysis.store_features
    find_hot_keys = groups.find_hot_keys

    def store_features_spy(df, target, compressed):
        features[Path(target.path).stem] = df
        return store_features(df, target, compressed)

    def find_hot_keys_spy(df, keys):
        hot_key_calls.append(keys)
        return find_hot_keys(df, keys)

    monkeypatch.setattr(analysis, "store_features", store_features_spy)
    monkeypatch.setattr(groups, "find_hot_keys", find_hot_keys_spy)
    overview = handover.sql_analyst_handover(spark.newSession(), awkward_dir)
    scan_counts = {
        name: get_physical_plan(df).count(") Scan parquet")
        for name, df in features.items()
    }
    assert (
        scan_counts["promotion_exploitation"],
        scan_counts["relationship_score"],
        hot_key_calls,
    ) == (1, 0, [])
    input_tables = set(re.findall(r"/(\w+)\.parquet/", " ".join(overview.inputFiles())))
    assert input_tables == {"transaction_frequency_metrics", "company_flags"}


def test_single_scan_promo_usage_matches_default_with_nulls_and_duplicates(spark):
    buyer_promotions = [
        (buyer, promotion)
        for buyer in ("A", "", None)
        for promotion in ("P", "", "no promotion", None)
    ]
    rows = [
        payment(buyer, promotion=promotion, id="p")
        for buyer, promotion in buyer_promotions
    ]
    for df in (payments(spark, rows * 2), payments(spark, [])):
        assert_same_table(promo_usage(df, one_scan=True), promo_usage(df))


def test_partially_published_folder_cannot_be_opened(
    spark, small_dir, published, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("simulated crash")

    folder = shutil.copytree(published, tmp_path / "copy")
    monkeypatch.setattr(handover, "store_cleaned", simulate_crash)
    with pytest.raises(OSError, match="simulated crash"):
        handover.sql_analyst_handover(spark, small_dir, folder)
    with pytest.raises(FileNotFoundError):
        handover.run_sql(spark, folder, "SELECT 1")


def test_large_export_is_compressed_and_round_trips(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.paysift.maxPlainExportBytes", "0")
    handover.sql_analyst_handover(session, awkward_dir, tmp_path)
    for name, schema in FEATURE_SCHEMAS.items():
        file_contents = (
            gzip.decompress(file.read_bytes())
            for file in (tmp_path / "export" / f"{name}.csv").glob("part-*")
        )
        assert {content.decode().partition("\n")[0] for content in file_contents} == {
            ",".join(schema.names)
        }
        assert_same_table(
            session.table(name),
            run_sql(get_reference_sql(entry_points()[name]), awkward_dir),
        )


@pytest.mark.parametrize("flood", [0, 500], ids=["few copies", "a hot row"])
def test_deduplication_reuses_bucketing_shuffle_unless_duplicates_cause_skew(
    spark, tmp_path, large_scale_plans, flood
):
    rows = [payment(f"b{i}" if i % 2 else "hot") for i in range(100)]
    plans = []

    def deduplicate(df):
        plans.append(get_physical_plan(df.distinct()))
        return df.distinct()

    raw_df = payments(spark, rows * 2 + rows[:1] * flood)
    assert_same_table(
        store_cleaned(raw_df, Folder(spark, str(tmp_path)), deduplicate),
        payments(spark, rows),
    )
    [plan] = plans
    assert plan.count(") Exchange") == 1 and ("_task" in plan) == (not flood)
