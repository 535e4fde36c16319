"""Test that the reports behind the ranked findings share computation without changing their results."""

from paysift.catalog import get_reference_sql
from paysift.operators import findings
from paysift.plans import analysis
from paysift.skew import groups
from tests.helpers import (
    assert_same_table,
    company,
    sum_operator_metric,
    payment,
    run_sql,
    write_data_folder,
)


def test_reports_share_hot_key_detection_and_promotion_scan(
    spark, tmp_path, monkeypatch
):
    rows = [
        payment(at="2023-03-01 23:00", promotion=promotion)
        for promotion in ["P"] * 6 + [None] * 54
    ]
    data_dir = write_data_folder(
        tmp_path, payment_transactions=rows, companies=[company("B", fraud=1)]
    )
    hot_key_calls = []
    scanned_row_counts = []
    find_hot_keys = groups.find_hot_keys
    checkpoint = findings.checkpoint

    def spy_find_hot_keys(df, keys):
        hot_key_calls.append(keys)
        return find_hot_keys(df, keys)

    def spy_checkpoint(df):
        scanned_row_counts.append(
            sum_operator_metric(df, "Scan parquet", "numOutputRows")
        )
        return checkpoint(df)

    monkeypatch.setattr(groups, "find_hot_keys", spy_find_hot_keys)
    monkeypatch.setattr(findings, "checkpoint", spy_checkpoint)
    analysis.ranked_findings(spark, data_dir)
    assert (hot_key_calls, scanned_row_counts) == ([["report_name"]], [4 * 60 + 2 * 6])


def test_ranking_matches_reference_sql_for_hot_pairs_with_null_keys_and_duplicates(
    spark, tmp_path, large_scale_plans
):
    pairs = [(None, None), (None, "B"), ("A", None), ("", "")]
    rows = [
        payment(
            buyer,
            seller,
            amount=i or None,
            at=i,
            promotion=["P", "", None][i % 3],
            id="p",
        )
        for buyer, seller in pairs
        for i in range(5 if buyer == "" else 30)
    ]
    data_dir = write_data_folder(
        tmp_path, payment_transactions=rows * 2, companies=[company("A", fraud=1)]
    )
    expected = run_sql(get_reference_sql(analysis.ranked_findings), data_dir)
    assert_same_table(analysis.ranked_findings(spark, data_dir), expected)
