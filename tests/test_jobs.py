"""Tests for batch job outputs and rerun behaviour."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paysift.catalog import entry_points, get_reference_sql
from paysift.plans import analysis, full_run, ingestion, networks, reporting
from paysift.queries import activity, graphs_sql, quality_sql
from paysift.sources.feature_tables import CREATED_MONTH
from paysift.sources.folders import Folder
from paysift.sources.tables import SchemaError, check_schemas, read_table
from tests.helpers import (
    assert_same_table,
    company,
    payment,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


def assert_table_matches_query(spark, path, data_dir) -> None:
    """Assert that the stored table matches the reference SQL result for the query of the same name."""
    expected = run_sql(get_reference_sql(entry_points()[path.stem]), data_dir)
    assert_same_table(spark.read.parquet(str(path)).drop(CREATED_MONTH), expected)


def list_data_files(folder) -> set:
    return set(folder.rglob("part-*"))


def test_ingestion_writes_typed_tables_and_quarantines_invalid_records(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingestion.load_raw_exports(spark, awkward_dir, str(tmp_path))
    check_schemas(spark, str(tmp_path))
    loaded_df = read_table(spark, str(tmp_path), "payment_transactions")
    assert collect_sorted_rows(loaded_df, "dpt_id", "transaction_amount") == [
        (None, None),
        ("p1", 10.5),
        ("p1", 10.5),
        ("p2", 1000),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_records.parquet"))
    records = collect_sorted_rows(rejected_df, "file_name", "line_no", "line_text")
    assert len(records) == 13
    assert {("refunds/1.csv", 2, "r1"), ("payment_requests/1.csv", 4, "p1,5")} <= set(
        records
    )


def test_cleaning_writes_csv_tables_and_row_counts(spark, awkward_dir, tmp_path):
    ingestion.clean_payment_tables(spark, awkward_dir, str(tmp_path))
    expected_counts = []
    for name, cleaned_sql in quality_sql.CLEANED_TABLES.items():
        expected = run_sql(f"FROM {cleaned_sql}", awkward_dir)
        assert_same_table(read_table(spark, str(tmp_path), name), expected)
        expected_counts.append(
            (name, run_sql(f"FROM {name}", awkward_dir).num_rows, expected.num_rows)
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "cleaning_report.parquet"))
    ) == sorted(expected_counts)


def test_downstream_jobs_skip_cleaning_for_cleaned_input(spark, awkward_dir, tmp_path):
    ingestion.clean_payment_tables(spark, awkward_dir, str(tmp_path), as_parquet=True)
    for job in (activity.pair_frequency, analysis.run_detection_rules):
        assert_same_table(
            job(spark, str(tmp_path)), run_sql(get_reference_sql(job), awkward_dir)
        )
    plan = get_physical_plan(activity.pair_frequency(spark, str(tmp_path)))
    assert "ReadSchema: struct<buyer_id:string,seller_id:string>" in plan


@pytest.mark.parametrize(
    "job", [ingestion.load_raw_exports, ingestion.clean_payment_tables]
)
def test_input_tables_are_never_overwritten(spark, tmp_path, job):
    data_dir = write_data_folder(tmp_path)
    with pytest.raises(ValueError, match="input"):
        job(spark, data_dir, f"file://{data_dir}/")


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (analysis.build_feature_tables, 4),
        (analysis.run_detection_rules, 5),
        (analysis.exploration_report, 9),
    ],
)
def test_rerun_overwrites_all_output_tables(
    spark, small_dir, awkward_dir, tmp_path, job, tables
):
    for data_dir in (small_dir, awkward_dir):
        job(spark, data_dir, str(tmp_path))
    table_paths = [path for path in tmp_path.iterdir() if path.stem != "headlines"]
    assert len(table_paths) == tables
    for path in table_paths:
        assert_table_matches_query(spark, path, awkward_dir)


def test_fraud_ring_analysis_writes_graph_and_coverage_report(
    spark, awkward_dir, tmp_path
):
    networks.fraud_ring_analysis(spark, awkward_dir, str(tmp_path))
    sizes_sql = f"SELECT * EXCLUDE (graph_name) FROM ({graphs_sql.COMPONENT_SIZES}) WHERE graph_name = 'fraud'"
    reference_queries = {
        "fraud_ring_edges": graphs_sql.FRAUD_GRAPH_EDGES,
        "fraud_ring_sizes": sizes_sql,
    }
    for name, sql in reference_queries.items():
        assert_same_table(
            spark.read.parquet(str(tmp_path / f"{name}.parquet")),
            run_sql(sql, awkward_dir),
        )
    coverage_report = json.loads((tmp_path / "registration_coverage.json").read_text())
    assert [coverage_report] == run_sql(
        graphs_sql.REGISTRATION_COVERAGE, awkward_dir
    ).to_pylist()


def test_republishing_replaces_views(spark, small_dir, awkward_dir):
    for data_dir in (small_dir, awkward_dir):
        reporting.publish_fraud_views(spark, data_dir)
    query_by_view = {
        "suspicious_buyer_seller_pairs": "suspicious_pairs",
        "flagged_users_transactions": "flagged_user_transactions",
    }
    for view, query in query_by_view.items():
        expected = run_sql(get_reference_sql(entry_points()[query]), awkward_dir)
        assert_same_table(spark.sql(f"SELECT * FROM {view}"), expected)


def test_backfill_adds_missing_months_and_recomputes_only_requested_months(
    spark, tmp_path
):
    def backfill(amount, months, recompute_months=()):
        rows = [payment("F", amount=amount, at=f"2023-{month}-15") for month in months]
        tables = {"payment_transactions": rows, "companies": [company("F", fraud=1)]}
        data_dir = write_data_folder(tmp_path / f"data-{amount}", **tables)
        history = reporting.monthly_fraud_report_backfill(
            spark, data_dir, str(tmp_path / "history"), recompute_months
        )
        return collect_sorted_rows(history, "report_month", "fraud_transaction_amounts")

    assert backfill(1, ["01", "02"]) == [("2023-01", 1), ("2023-02", 1)]
    assert backfill(2, ["01", "02", "03"], recompute_months=["2023-01"]) == [
        ("2023-01", 2),
        ("2023-02", 1),
        ("2023-03", 2),
    ]
    files_before = list_data_files(tmp_path / "history")
    backfill(3, ["01", "02", "03"])
    assert list_data_files(tmp_path / "history") == files_before
    assert backfill(4, ["01", "03"], recompute_months=["2023-02", "2030-01"]) == [
        ("2023-01", 2),
        ("2023-03", 2),
    ]


def test_stored_features_update_incrementally_and_are_reused_by_reports(
    spark, awkward_dir, tmp_path
):
    def run_reference_query(name):
        return run_sql(get_reference_sql(entry_points()[name]), awkward_dir)

    reporting.refresh_stored_features(
        spark, awkward_dir, tmp_path, cutoff=dt.date(2023, 3, 15)
    )
    files_before = list_data_files(tmp_path)
    replay_result = reporting.deliver_to_features(spark, awkward_dir, tmp_path)
    assert (
        set(collect_sorted_rows(replay_result, "change_kind")) == {("kept",)}
        and list_data_files(tmp_path) == files_before
    )
    assert_same_table(
        spark.sql("SELECT * FROM suspicious_pairs"),
        run_reference_query("suspicious_pairs"),
    )

    report = reporting.monthly_fraud_report(spark, awkward_dir, features_dir=tmp_path)
    assert "percentile" not in get_physical_plan(report)
    assert_same_table(report, run_reference_query("monthly_fraud_report"))
    reporting.publish_fraud_views(spark, awkward_dir, features_dir=tmp_path)
    assert_same_table(
        spark.table("transaction_frequency_metrics"),
        run_reference_query("transaction_frequency_metrics"),
    )


def test_failed_run_resumes_and_recomputes_only_changed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("simulated crash")

    pipeline = full_run.FullRun(
        spark, awkward_dir, Folder(spark, str(tmp_path)), "2023-03"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            "paysift.operators.promotions.promo_misuse_report", simulate_crash
        )
        with pytest.raises(OSError, match="simulated crash"):
            pipeline.run()
    assert (tmp_path / "reports" / "suspicious_pairs.parquet").exists()
    with pytest.raises(full_run.UnfinishedStageError):
        pipeline.read("reports", "suspicious_pairs")
    completed_stage_files = list_data_files(tmp_path) - list_data_files(
        tmp_path / "reports"
    )

    counts = full_run.raw_to_reports_run(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        counts, run_sql(get_reference_sql(full_run.raw_to_reports_run), awkward_dir)
    )
    for path in [*(tmp_path / "features").iterdir(), *(tmp_path / "reports").iterdir()]:
        assert_table_matches_query(spark, path, awkward_dir)

    full_run.raw_to_reports_run(spark, awkward_dir, str(tmp_path), month="2023-04")
    report = spark.read.parquet(
        str(tmp_path / "reports" / "monthly_fraud_report.parquet")
    )
    assert collect_sorted_rows(report, "report_month") == [("2023-04",)]
    assert completed_stage_files <= list_data_files(tmp_path)


def test_run_with_invalid_schema_writes_no_output(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data")
    pq.write_table(
        pa.table({"company_id": [1]}), tmp_path / "data" / "companies.parquet"
    )
    with pytest.raises(SchemaError):
        full_run.raw_to_reports_run(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
