"""Test queries against hand-calculated results for ten synthetic payments.

A pays the fraud account F three times with one promotion, and the unverified U twice under one payment ID. F pays
itself. In a separate component, B and the unregistered Y pay the unregistered X, and B and a null buyer pay the
blacklisted K.
"""

import datetime as dt

import pytest

from paysift.catalog import entry_points
from paysift.columns import NO_PROMOTION, NOT_VALIDATED
from paysift.plans import analysis, reporting
from paysift.queries import activity, graphs, quality
from tests.helpers import NOON, company, payment, collect_sorted_rows, write_data_folder

EVENING = dt.datetime(2023, 3, 1, 17)
ALMOST_TWO_DAYS_ON = dt.datetime(2023, 3, 3, 11, 59, 59)
FIRST = dt.date(2023, 3, 1)
THIRD = dt.date(2023, 3, 3)

TABLES = {
    "payment_transactions": [
        payment("A", "F", 100, promotion="P", id="p1"),
        payment("A", "F", 100, promotion="P", id="p1"),
        payment("A", "F", 200, ALMOST_TWO_DAYS_ON, promotion="P", id="p2"),
        payment("A", "F", None, 3600, promotion="P", id="p3"),
        payment("F", "F", 10, id="p4"),
        payment("B", "X", 1000, EVENING, promotion="Q", id="p5"),
        payment(None, "K", 20, id="p6"),
        payment("Y", "X", 30, id="p7"),
        payment("A", "U", 40, id="p8"),
        payment("A", "U", 50, id="p8"),
        payment("B", "K", 60, id="p9"),
    ],
    "companies": [
        company("A"),
        company("B", kyb=NOT_VALIDATED),
        company("F", fraud=1),
        company("F", fraud=0),
        company("K", blacklist=1),
        company("U", kyc=NOT_VALIDATED, kyb=NOT_VALIDATED, verified=0, kind=None),
    ],
    "payment_requests": [
        *[("p1", 5.0, "bill")] * 2,
        ("p8", 2.0, "bill"),
        ("p9", None, "bill"),
        (None, 7.0, None),
    ],
    "promotions": [
        ("P", "code", "name", 3.0),
        ("P", "code", "name", 4.0),
        (None, "lost", None, 1.0),
    ],
}

# Query name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "promotions_without_id": ("", [("lost", None, 1)]),
    "company_type_values": ("company_type_group", [(None,), ("limited",)]),
    "key_conflict_audit": (
        "",
        [
            ("companies", "F", 2, 2),
            ("payment_transactions", "p8", 2, 2),
            ("promotions", "P", 2, 2),
        ],
    ),
    "unregistered_parties": ("", [("buyer", "Y", 1), ("seller", "X", 2)]),
    "unverified_companies": ("company_id", [("U",)]),
    "unverified_company_exposure": ("", [("U", 0, 2, 0.2)]),
    "amount_box_stats": ("", [(30, 50, 100, 10, 200, 1)]),
    "pair_frequency": (
        "",
        [
            ("A", "F", 3),
            ("A", "U", 2),
            ("B", "K", 1),
            ("B", "X", 1),
            ("F", "F", 1),
            ("Y", "X", 1),
        ],
    ),
    "top_pairs": (
        "top_rank seller_id frequency",
        list(zip(range(1, 7), "FUKXFX", (3, 2, 1, 1, 1, 1))),
    ),
    "self_transactions_by_buyer": ("", [("F", 1, 1)]),
    "self_transaction_summary": ("", [(10, 1, 0.1, 0, 0, 1, 0.1, 0)]),
    "daily_volume": ("", [(FIRST, 1310, 9), (THIRD, 200, 1)]),
    "daily_promo_activity": ("", [(FIRST, 3), (THIRD, 1)]),
    "promo_share": ("", [(10, 4, 40, 2)]),
    "top_promotions": ("", [(1, "P", 3), (2, "Q", 1)]),
    "promo_usage": (
        "",
        sorted(
            [
                ("A", "P", 3),
                ("B", "Q", 1),
                *((buyer, NO_PROMOTION, 0) for buyer in "ABFY"),
            ]
        ),
    ),
    "buyers_by_promo_usage": ("", [(1, 1, 50), (3, 1, 50)]),
    "same_promo_usage_distribution": ("", [(1, 1, 50), (3, 1, 50)]),
    "promo_cashback_exposure": (
        "",
        [("P", 3, 1, 1, 3, 4, 12, 12), ("Q", 1, 1, 0, 0, None, None, None)],
    ),
    "flagged_companies": ("", [("F", 1, 0), ("K", 0, 1)]),
    "flagged_connections": (
        "",
        [
            (None, "K", 0, 1, 20, NOON, NOON, 0, None, None, 0, 1),
            ("A", "F", 0, 3, 300, NOON, ALMOST_TWO_DAYS_ON, 1, 0, 0, 1, 0),
            ("B", "K", 0, 1, 60, NOON, NOON, 0, 0, 0, 0, 1),
            ("F", "F", 1, 1, 10, NOON, NOON, 0, 1, 0, 1, 0),
        ],
    ),
    "high_value_off_hours": ("", [("p5", "B", "X", EVENING, 1000, 0, 0)]),
    "verification_review_queue": ("", [("A", 1, 1, 1, 3, 0), ("B", 0, 0, 1, 1, 1)]),
    "fraud_fee_impact": (
        "",
        [(None, "unmatched", 1, 7), ("bill", "fraud", 1, 5), ("bill", "other", 2, 2)],
    ),
    "component_sizes": (
        "",
        [
            ("fraud", "A", 2, 1, 2),
            ("fraud", "B", 4, 3, 1),
            ("trade", "A", 3, 2, 2),
            ("trade", "B", 4, 3, 1),
        ],
    ),
    "side_component_transactions": (
        "dpt_id",
        [("p1",), ("p2",), ("p3",), ("p8",), ("p8",)],
    ),
    "side_component_members": ("company_id", [("A",), ("F",), ("F",), ("U",)]),
    "degree_centrality_leaders": (
        "top_rank company_id degree_centrality",
        sorted(
            [(1, "B", 2 / 3), (2, "X", 2 / 3), (3, "K", 1 / 3), (4, "Y", 1 / 3)] * 2
        ),
    ),
    "registration_coverage": ("", [(6, 4, 2, 4, 2, 2, 0, 0, 0)]),
    "fraud_ring_summary": (
        "",
        [
            ("A", 2, 1, "A", 1, 0, 3, 300, NOON, ALMOST_TWO_DAYS_ON),
            ("B", 4, 3, "B", 1, 2, 3, 1090, NOON, EVENING),
        ],
    ),
    "ring_case_files": (
        "company_id size_rank is_registered payments_made payments_received amount_paid amount_received",
        [
            ("A", 2, 1, 3, 0, 300, 0),
            ("B", 1, 1, 2, 0, 1060, 0),
            ("F", 2, 1, 0, 3, 0, 300),
            ("K", 1, 1, 0, 1, 0, 60),
            ("X", 1, 0, 0, 2, 0, 1030),
            ("Y", 1, 0, 1, 0, 30, 0),
        ],
    ),
    "integrity_audit_report": (
        "",
        [
            ("amounts_above_p99", 1),
            ("fraud_not_blacklisted", 1),
            ("fraud_not_frozen", 1),
            ("frequent_buyers", 0),
            ("frequent_pairs", 0),
            ("self_payments", 1),
            ("unregistered_buyers", 1),
            ("unregistered_sellers", 1),
            ("unverified_buyer_payments", 0),
            ("unverified_companies", 1),
            ("unverified_seller_payments", 2),
        ],
    ),
    "exploration_report": ("", [(10, 4, 40, 2, 6, 0, 0, None, FIRST, FIRST)]),
    "trade_network_analysis": (
        "",
        [
            ("A", 2, "A", 3, 0, 1),
            ("B", 2, "B", 4, 1, 1),
            ("F", 1, "A", 3, 0, 0),
            ("K", 1, "B", 4, 1, 0),
            ("U", 1, "A", 3, 0, 0),
            ("X", 2, "B", 4, 1, 0),
            ("Y", 1, "B", 4, 1, 0),
        ],
    ),
    "rule_effectiveness_report": (
        "",
        [
            ("any_rule", 3, 1, 0, None, 1 / 3, 1, pytest.approx(5 / 3)),
            ("frequent_pairs", 0, 0, 1, 0, None, 0, None),
            ("high_value_off_hours", 1, 0, 1, 0, 0, 0, 0),
            ("pair_amount_outliers", 0, 0, 1, 0, None, 0, None),
            ("promo_misuse_report", 1, 0, 1, 0, 0, 0, 0),
            ("rapid_repeat_pairs", 0, 0, 1, 0, None, 0, None),
            ("self_transactions_by_buyer", 1, 1, 0, 1, 1, 1, 5),
            ("short_window_promo_misuse", 1, 0, 1, 0, 0, 0, 0),
            ("suspicious_pairs", 1, 0, 1, 0, 0, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        collect_sorted_rows(entry_points()[name](spark, example_dir), *columns.split())
        == expected_rows
    )


def test_fraud_trend_cube_aggregates_by_day_and_week(spark, example_dir):
    daily_df = reporting.fraud_trend_cube(spark, example_dir).where(
        "subtotal_level IN (0, 6, 7)"
    )
    assert collect_sorted_rows(daily_df) == [
        (0, FIRST, "transfer", 0, 6, 1200, 1),
        (0, FIRST, "transfer", 1, 3, 110, 2),
        (0, THIRD, "transfer", 1, 1, 200, 1),
        (6, None, None, 0, 6, 1200, 1),
        (6, None, None, 1, 4, 310, 3),
        (7, None, None, None, 10, 1510, 4),
    ]
    weekly_df = reporting.fraud_trend_cube(spark, example_dir, period="week").where(
        "subtotal_level = 3"
    )
    assert collect_sorted_rows(weekly_df) == [
        (3, dt.date(2023, 2, 27), None, None, 10, 1510, 4)
    ]


def test_profile_covers_each_cleaning_stage(spark, example_dir):
    profile_df = quality.profile_tables(spark, example_dir).where(
        "column_name = 'dpt_promotion_id'"
    )
    assert collect_sorted_rows(
        profile_df,
        "table_name",
        "stage_name",
        "data_type",
        "row_count",
        "non_null_count",
    ) == [
        ("payment_transactions", "cleaned", "string", 10, 10),
        ("payment_transactions", "deduplicated", "string", 10, 4),
        ("payment_transactions", "raw", "string", 11, 5),
        ("promotions", "cleaned", "string", 2, 2),
        ("promotions", "deduplicated", "string", 3, 2),
        ("promotions", "raw", "string", 3, 2),
    ]


def test_daily_cohorts(spark, example_dir):
    cohorts_df = activity.cohort_activity(spark, example_dir, period="day")
    assert collect_sorted_rows(cohorts_df) == [
        ("2023-03-01", 0, 4, 4, 1),
        ("2023-03-01", 2, 1, 4, 0.25),
    ]


def test_ring_can_be_selected_by_rank(spark, example_dir):
    ring_df = graphs.secondary_ring(spark, example_dir, rank=1)
    assert collect_sorted_rows(ring_df, "company_id", "degree") == [
        ("B", 2),
        ("K", 1),
        ("X", 2),
        ("Y", 1),
    ]


def test_frequent_buyers_and_pairs_require_more_than_100_payments(spark, tmp_path):
    rows = [
        payment(*pair)
        for pair, count in {"AX": 101, "BX": 100, "CX": 100, "CY": 1}.items()
        for _ in range(count)
    ]
    data_dir = write_data_folder(tmp_path, payment_transactions=rows)
    assert collect_sorted_rows(activity.frequent_buyers(spark, data_dir)) == [
        ("A", 101),
        ("C", 101),
    ]
    assert collect_sorted_rows(activity.frequent_pairs(spark, data_dir)) == [
        ("A", "X", 101)
    ]


def test_histogram_bins_are_right_inclusive_and_denominator_includes_overflow_pairs(
    spark, tmp_path
):
    counts = {
        ("A", "X"): 5,
        ("X", "A"): 6,
        ("B", "B"): 1300,
        ("C", "X"): 1301,
        (None, "X"): 2,
    }
    rows = [payment(*pair) for pair, count in counts.items() for _ in range(count)]
    bins = collect_sorted_rows(
        activity.pair_frequency_histogram(
            spark, write_data_folder(tmp_path, payment_transactions=rows)
        )
    )
    assert len(bins) == 14
    assert [row for row in bins if row[3]] == [
        (1, 0, 5, 1, 25),
        (2, 5, 10, 1, 25),
        (14, 1250, 1300, 1, 25),
    ]


def test_spike_day_spans_calendar_day_and_tied_amounts_share_rank(spark, tmp_path):
    day_start = dt.datetime(2023, 4, 14)
    microsecond = dt.timedelta(microseconds=1)
    day_end = dt.datetime(2023, 4, 15) - microsecond
    cases = {
        "a": (40, day_start),
        "b": (40, day_start),
        "c": (10, day_start),
        "d": (None, day_end),
    }
    cases |= {
        "early": (99, day_start - microsecond),
        "late": (99, day_end + microsecond),
    }
    rows = [
        payment(amount=amount, at=timestamp, id=payment_id)
        for payment_id, (amount, timestamp) in cases.items()
    ]
    data_dir = write_data_folder(tmp_path, payment_transactions=rows)
    ranked_df = activity.spike_day_transactions(spark, data_dir)
    assert collect_sorted_rows(ranked_df, "dpt_id", "amount_rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", None),
    ]
    assert collect_sorted_rows(activity.spike_day_summary(spark, data_dir)) == [
        (
            day_start.date(),
            3,
            30,
            pytest.approx(300**0.5),
            10,
            25,
            40,
            40,
            40,
            day_start,
            day_end,
            None,
            None,
        ),
        (dt.date(2023, 6, 18), 0, *[None] * 11),
    ]


def make_daily_payments(
    buyer: str, seller: str | None, amount: float, month: int, days
) -> list[tuple]:
    return [
        payment(buyer, seller, amount, dt.datetime(2023, month, day, 12))
        for day in days
    ]


def make_payments_with_late_spike(
    buyer: str, seller: str | None, usual_payments: int = 5
) -> list[tuple]:
    """Build daily payments of 100 starting on 1 November, plus one of 900 on the 20th."""
    return make_daily_payments(
        buyer, seller, 100, 11, range(1, usual_payments + 1)
    ) + make_daily_payments(buyer, seller, 900, 11, [20])


def test_new_delivery_flags_and_unflags_earlier_payments(spark, tmp_path):
    # The December data shifts W's baseline to 900 and brings N up to the five-payment minimum for a baseline.
    rows = (
        make_payments_with_late_spike("K", None)
        + make_payments_with_late_spike("W", "S")
        + make_payments_with_late_spike("N", "S", usual_payments=3)
    )
    rows += make_daily_payments("W", "S", 900, 12, range(1, 7)) + make_daily_payments(
        "N", "S", 100, 12, range(1, 7)
    )
    data_dir = write_data_folder(tmp_path / "data", payment_transactions=rows * 2)
    assert collect_sorted_rows(
        reporting.refresh_stored_features(spark, data_dir, tmp_path / "store")
    ) == [
        ("K", None, 1, 1, 900, 900, "kept"),
        ("N", "S", 0, 1, None, 900, "new"),
        ("W", "S", 1, 0, 900, None, "withdrawn"),
    ]
    incremental_dir = write_data_folder(
        tmp_path / "more",
        payment_transactions=make_daily_payments("K", None, 900, 12, range(1, 7)),
    )
    assert collect_sorted_rows(
        reporting.deliver_to_features(spark, incremental_dir, tmp_path / "store")
    ) == [("K", None, 1, 0, 900, None, "withdrawn")]


def test_tied_findings_share_rank_and_null_amount_ranks_first(spark, tmp_path):
    rows = [payment("A", "F", None, day * 86_400, "P") for day in range(3)]
    rows += [
        payment(buyer, "F", 10, second, "P") for buyer in "BC" for second in range(3)
    ]
    rows += [
        payment(None, None, at=f"2023-03-01 {hour}:30")
        for hour in ["23"] * 12 + ["02"] * 13
    ]
    rows += [payment("D", "X", 50), *make_payments_with_late_spike("K", None)]
    data_dir = write_data_folder(
        tmp_path, payment_transactions=rows, companies=[company("F", fraud=1)]
    )
    assert collect_sorted_rows(analysis.ranked_findings(spark, data_dir)) == [
        ("flagged_connections", "A", "F", None, None, 3, None, 1),
        ("flagged_connections", "B", "F", None, None, 3, 30, 2),
        ("flagged_connections", "C", "F", None, None, 3, 30, 2),
        ("off_hours_profile", None, None, None, "02:00 - 03:00", 13, None, 1),
        ("off_hours_profile", None, None, None, "23:00 - 00:00", 12, None, 2),
        ("pair_relationship_stats", "A", "F", None, None, 3, None, 1),
        ("pair_relationship_stats", "B", "F", None, None, 3, 10, 2),
        ("pair_relationship_stats", "C", "F", None, None, 3, 10, 2),
        ("pair_relationship_stats", "D", "X", None, None, 1, 50, 4),
        ("promo_misuse_report", "A", None, "P", None, 3, 2, 3),
        ("promo_misuse_report", "B", None, "P", None, 3, 0, 1),
        ("promo_misuse_report", "C", None, "P", None, 3, 0, 1),
        ("short_window_promo_misuse", "A", "F", "P", None, 3, 2, 1),
        ("short_window_promo_misuse", "B", "F", "P", None, 3, 0, 2),
        ("short_window_promo_misuse", "C", "F", "P", None, 3, 0, 2),
        ("suspicious_pairs", "K", None, None, None, 1, None, 1),
    ]


def test_dashboard_weeks_start_on_monday_and_rerun_overwrites_output(spark, tmp_path):
    sunday = dt.date(2023, 4, 30)
    monday = dt.date(2023, 5, 1)
    tuesday = dt.date(2023, 5, 2)
    rows = [
        payment("A", "F", 1, f"{sunday} 23:59", "P"),
        payment("A", "F", 2, f"{monday} 00:00", "P"),
    ]
    rows += [
        payment("F", "A", 4, f"{tuesday} 10:00"),
        payment("A", "A", None, f"{tuesday} 10:00", "P"),
    ]
    rows[-1] = (*rows[-1][:4], None, *rows[-1][5:])
    for name, snapshot in {
        "earlier": TABLES["payment_transactions"],
        "later": rows * 2,
    }.items():
        data_dir = write_data_folder(
            tmp_path / name,
            payment_transactions=snapshot,
            companies=[company("F", fraud=1)],
        )
        dashboard_df = reporting.publish_dashboard_tables(
            spark, data_dir, tmp_path / "dashboard"
        )
    assert collect_sorted_rows(dashboard_df) == [
        ("day", sunday, "transfer", 1, 1, 1, 1, 2, 1, 1),
        ("day", monday, "transfer", 1, 1, 2, 1, 2, 1, 1),
        ("day", tuesday, None, 0, 1, None, 0, 0, 1, 1),
        ("day", tuesday, "transfer", 1, 1, 4, 1, 2, 0, 0),
        ("month", dt.date(2023, 4, 1), "transfer", 1, 1, 1, 1, 2, 1, 1),
        ("month", monday, None, 0, 1, None, 0, 0, 1, 1),
        ("month", monday, "transfer", 1, 2, 6, 2, 2, 1, 1),
        ("week", dt.date(2023, 4, 24), "transfer", 1, 1, 1, 1, 2, 1, 1),
        ("week", monday, None, 0, 1, None, 0, 0, 1, 1),
        ("week", monday, "transfer", 1, 2, 6, 2, 2, 1, 1),
    ]
