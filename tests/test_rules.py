"""Test fraud rules and reports against hand-calculated results."""

import pytest

from paysift.graph.edges import fraud_edge_list
from paysift.operators import parties, promotions, reports, rules
from paysift.operators.behaviour import transaction_frequency_metrics
from tests.helpers import (
    NOON,
    companies,
    company,
    payment,
    payments,
    collect_sorted_rows,
)
from tests.test_features import HISTORY, make_payments_with_amounts

HOUR, DAY = 3600, 86_400


@pytest.mark.parametrize(
    ("values", "outliers"),
    [
        ([10, 20, 30, 40, 1000], [(1000, 0, 70)]),
        ([100.4], [(100.4, 100, 100)]),
        ([100.5], [(100.5, 100, 100)]),
        ([-5], [(-5, 0, -5)]),
        ([100], []),
    ],
)
def test_amount_outliers_use_rounded_iqr_bounds(spark, values, outliers):
    assert [
        row[2:]
        for row in collect_sorted_rows(
            rules.pair_amount_outliers(make_payments_with_amounts(spark, values))
        )
    ] == outliers


def test_pair_relationship_stats_use_unrounded_iqr_bound(spark):
    assert collect_sorted_rows(
        rules.pair_relationship_stats(make_payments_with_amounts(spark, [100.4]))
    ) == [("A", "B", 0, 1, 100, 100, 0)]


def test_suspicious_pairs_require_unusual_amount_and_timing(spark):
    metrics = transaction_frequency_metrics(payments(spark, HISTORY))
    assert collect_sorted_rows(rules.suspicious_pairs(metrics)) == [("A", "B", 2, 1001)]


def test_business_hours_include_9am_and_exclude_5pm(spark):
    counts = {
        "08:59": 12,
        "09:00": 12,
        "16:59": 12,
        "17:00": 12,
        "23:30": 12,
        "02:00": 11,
    }
    rows = [
        payment(at=f"2023-03-01 {time}")
        for time, count in counts.items()
        for _ in range(count)
    ]
    rows += [payment(at="2023-03-02 23:00") for _ in range(13)]
    profile = rules.off_hours_profile(payments(spark, rows))
    assert collect_sorted_rows(profile) == [
        ("08:00 - 09:00", 12),
        ("17:00 - 18:00", 12),
        ("23:00 - 00:00", 13),
    ]


def test_rapid_repeat_window_includes_start_and_excludes_end(spark, either_plan):
    inside = [payment("A", at=second) for second in [-HOUR, *[0] * 11, HOUR - 1e-6]]
    outside = [payment("C", at=second) for second in [*[0] * 11, HOUR]]
    assert collect_sorted_rows(
        rules.rapid_repeat_pairs(payments(spark, inside + outside))
    ) == [("A", "B", 12, NOON, 13)]


def test_promotion_rules_use_different_thresholds_and_ignore_interleaved_payments(
    spark,
):
    promo_df = payments(
        spark,
        [payment(at=day * DAY, promotion=code) for day, code in enumerate("PQPQP")],
    )
    assert collect_sorted_rows(promotions.promotion_exploitation(promo_df)) == [
        ("A", 0)
    ]
    assert collect_sorted_rows(promotions.short_window_promo_misuse(promo_df)) == [
        ("A", "B", "P", 3, 4)
    ]
    assert [
        row[:3]
        for row in collect_sorted_rows(promotions.repeated_promo_transactions(promo_df))
    ] == [("A", "P", ordinal) for ordinal in (1, 2, 3)]


def test_promotion_reports_use_different_day_count_conventions(spark):
    promo_df = payments(
        spark, [payment(at=hours * HOUR, promotion="P") for hours in (11, 12, 17)]
    )
    assert collect_sorted_rows(
        promotions.promo_misuse_report(promo_df), "transaction_duration_days"
    ) == [(1,)]
    assert collect_sorted_rows(
        promotions.short_window_promo_misuse(promo_df), "duration"
    ) == [(0,)]
    assert set(
        collect_sorted_rows(promotions.repeated_promo_spans(promo_df), "legend_label")
    ) == {("A (Period: 0.2 days)",)}


def test_short_window_promo_misuse_includes_up_to_thirty_whole_days(spark):
    durations = {"inside": 30 * DAY + 23 * HOUR, "outside": 31 * DAY}
    rows = [
        payment(buyer, at=second, promotion="P")
        for buyer, duration in durations.items()
        for second in (0, 1, duration)
    ]
    assert collect_sorted_rows(
        promotions.short_window_promo_misuse(payments(spark, rows)), "buyer_id"
    ) == [("inside",)]


def test_unregistered_seller_appears_in_fraud_edges_but_not_flagged_transactions(spark):
    payments_df = payments(
        spark, [payment("known", "stranger"), payment("stranger", "known")]
    )
    companies_df = companies(spark, [company("known")])
    assert collect_sorted_rows(fraud_edge_list(payments_df, companies_df)) == [
        ("known", "stranger")
    ]
    assert rules.flagged_user_transactions(payments_df, companies_df).isEmpty()


def test_conflicting_company_rows_do_not_cause_join_fanout(spark, either_plan):
    companies_df = companies(
        spark, [company("A", 0, None, kyc="Z"), company("A", 1, None, kyc="Y")]
    )
    enriched_df = parties.enrich_transactions(
        payments(spark, [payment("A", None)]), companies_df
    )
    assert [row[-6:] for row in collect_sorted_rows(enriched_df)] == [
        (1, None, None, None, "Y", None)
    ]


def test_monthly_report_counts_roles_and_pairs_and_includes_empty_months(spark):
    rows = [
        payment("F", "F", 10.3),
        payment("F", "F", 10.4),
        payment("listed", "B", 99),
    ]
    companies_df = companies(
        spark, [company("F", fraud=1), company("listed", blacklist=1)]
    )
    metrics = transaction_frequency_metrics(payments(spark, rows))
    report = reports.monthly_fraud_reports(
        metrics, companies_df, ["2023-03", "2023-04"]
    )
    assert collect_sorted_rows(report) == [
        ("2023-03", 21, 2, 1, 0),
        ("2023-04", None, 0, 0, 0),
    ]


@pytest.mark.parametrize("month", ["2023-3", "2023-13", "2023-03-01", "March"])
def test_monthly_report_rejects_malformed_month(spark, month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        reports.monthly_fraud_reports(
            payments(spark, []), companies(spark, []), [month]
        )


def test_dormancy_starts_at_exactly_thirty_days(spark):
    rows = [payment(seller="F", at=second) for second in (0, 30 * DAY, 60 * DAY - 1e-6)]
    metrics = transaction_frequency_metrics(payments(spark, rows))
    result = rules.fraud_after_dormancy(
        metrics, companies(spark, [company("F", fraud=1)])
    )
    assert collect_sorted_rows(result, "dpt_id", "idle_days") == [(rows[1][0], 30)]


def test_cohort_offsets_count_calendar_months(spark):
    rows = [
        payment("A", at="2022-12-31"),
        payment("A", at="2023-01-01"),
        payment("C", at="2022-12-01"),
    ]
    assert collect_sorted_rows(reports.cohort_activity(payments(spark, rows))) == [
        ("2022-12", 0, 2, 2, 1.0),
        ("2022-12", 1, 1, 2, 0.5),
    ]
