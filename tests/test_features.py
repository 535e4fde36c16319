"""Tests for cleaning, profiling and feature engineering against hand-computed results."""

import pytest

from paysift.operators import (
    amounts,
    audits,
    behaviour,
    exploration,
    profiling,
    scaling,
)
from paysift.operators.cleaning import clean
from paysift.sources.schemas import PROMOTIONS, TRANSACTIONS
from tests.helpers import (
    companies,
    company,
    payment,
    payments,
    collect_sorted_rows,
    table,
)

HISTORY = [
    payment(at=second, amount=amount)
    for second, amount in [
        (0, 100),
        (100, 110),
        (200, 90),
        (205, 1000),
        (305, 105),
        (5305, 1),
    ]
]


def make_payments_with_amounts(spark, values):
    return payments(spark, [payment(amount=value) for value in values])


def test_deduplicates_before_filling_nulls(spark):
    rows = [payment(id="p"), payment(id="p"), payment(id="p", promotion="no promotion")]
    assert collect_sorted_rows(clean(payments(spark, rows), TRANSACTIONS)) == [
        rows[2],
        rows[2],
    ]


def test_promotion_labels_are_filled(spark):
    rows = [
        ("P", None, "", 1.0),
        ("no promotion", "X", None, None),
        (None, "DRAFT", "Draft", 2.0),
    ]
    assert collect_sorted_rows(clean(table(spark, PROMOTIONS, rows), PROMOTIONS)) == [
        ("P", "unknown", "", 1.0),
        ("no promotion", "no promotion", "no promotion", None),
    ]


def test_quartiles_are_interpolated(spark):
    summary = amounts.amount_summary(
        make_payments_with_amounts(spark, [1, 2, 4, 10, None])
    )
    assert collect_sorted_rows(summary) == [
        pytest.approx((4, 4.25, 4.031129, 1, 1.75, 3, 5.5, 10, 1, 1))
    ]


def test_equal_amounts_share_a_rank(spark, either_plan):
    largest_df = amounts.largest_transactions(
        make_payments_with_amounts(spark, [1] * 30 + [5] * 9 + [7, 9, 9]), quantile=0.5
    )
    assert sorted(
        set(collect_sorted_rows(largest_df, "amount_rank", "transaction_amount"))
    ) == [(1, 9), (3, 7), (4, 5)]


def test_skewness_and_kurtosis_are_bias_corrected(spark):
    assert collect_sorted_rows(
        profiling.distribution_shape(make_payments_with_amounts(spark, [1, 2, 4, 10]))
    ) == [
        ("amount", 4, pytest.approx(1.469335), pytest.approx(2.030769)),
        ("epoch_seconds", 4, 0.0, 0.0),
        ("pair_count", 1, None, None),
    ]


def test_histogram_bins_are_right_closed_and_percentages_use_all_payments(spark):
    histogram = exploration.amount_histogram(
        make_payments_with_amounts(spark, [0, 1000, 1000.01, 3e10, 4e10])
    )
    non_empty_bins = histogram.where("transaction_count > 0")
    assert collect_sorted_rows(non_empty_bins, "bin_index", "percent_of_all") == [
        (0, 20),
        (1, 20),
        (2, 20),
        (9, 20),
    ]


def test_null_status_counts_as_not_frozen_but_null_flag_is_not_reported(spark):
    rows = [
        company("A", fraud=1, blacklist=None, kyc=None),
        company("B", fraud=1, blacklist=None, kyc="AKUN_DIBEKUKAN"),
    ]
    assert collect_sorted_rows(
        audits.fraud_flag_inconsistencies(companies(spark, rows))
    ) == [("A", None, None, 0, 1)]


def test_baseline_counts_first_gap_as_zero(spark):
    baseline = behaviour.buyer_baselines(payments(spark, HISTORY)).drop("last_payment")
    assert collect_sorted_rows(baseline) == [("A", 6, 100, 71.25, 102.5, 16.25)]


def test_payments_are_flagged_against_buyer_baseline(spark):
    metrics = behaviour.transaction_frequency_metrics(payments(spark, HISTORY))
    flags = [row[-3:] for row in collect_sorted_rows(metrics)]
    assert flags == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1), (0, 0, 0), (0, 1, 1)]


def test_short_histories_and_null_buyers_are_not_flagged(spark):
    null_buyer_rows = [(row[0], None, *row[2:]) for row in HISTORY]
    metrics = behaviour.transaction_frequency_metrics(
        payments(spark, HISTORY[:4] + null_buyer_rows)
    )
    assert set(collect_sorted_rows(metrics, *behaviour.BURST_FLAGS)) == {(0, 0, 0)}
    assert set(collect_sorted_rows(metrics.where("buyer_id IS NULL"), "time_diff")) == {
        (0,)
    }


def test_inter_arrival_times_break_timestamp_ties_by_id(spark):
    rows = [
        payment(id="z"),
        payment(at=1.5, id="b"),
        payment(at=1.5, id="a", seller=None),
        payment(at=1.5, id="a"),
    ]
    gaps = collect_sorted_rows(
        behaviour.inter_arrival_times(payments(spark, rows)),
        "dpt_id",
        "seller_id",
        "time_diff",
    )
    assert gaps == [("a", None, 0), ("a", "B", 1.5), ("b", "B", 0), ("z", "B", 0)]


def test_inter_arrival_times_ignore_daylight_saving(spark):
    rows = [payment(at=f"2023-03-12 0{hour}:30:00") for hour in (1, 2, 3)]
    assert collect_sorted_rows(
        behaviour.inter_arrival_times(payments(spark, rows)), "time_diff"
    ) == [(0,), (3600,), (3600,)]


@pytest.mark.parametrize(
    ("counts", "scores"), [([1, 3, 7, 15, 31], [1, 2, 3, 4, 5]), ([2, 2], [1, 1])]
)
def test_relationship_scores_use_log_scale(spark, counts, scores):
    rows = [
        payment(seller=f"S{index}")
        for index, count in enumerate(counts)
        for _ in range(count)
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            scaling.relationship_score(payments(spark, rows))
        )
    ] == scores


def test_scaling_skips_amounts_with_undefined_log_and_floors_timestamps(spark):
    rows = [
        payment(amount=0, at="1969-12-31 23:59:58.9"),
        payment(amount=9, at="1969-12-31 23:59:59.5"),
        payment(amount=99, at="1970-01-01 00:00:00.5"),
        payment(amount=-1, at="1970-01-01 00:00:02"),
    ]
    scaled = [
        row[-2:]
        for row in collect_sorted_rows(
            scaling.transaction_scaled(payments(spark, rows))
        )
    ]
    assert scaled == [(0, 0), (pytest.approx(0.5), 0.25), (1, 0.5), (None, 1)]
