"""Check that approximate aggregations stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from paysift.dataset import load_payments, load_payments_for_estimates, store_cleaned
from paysift.operators import estimates
from paysift.queries import quick_looks
from paysift.queries.shared_sql import HAS_FRAUD_PARTY, PAYMENTS, with_party_attributes
from paysift.session import session_settings
from paysift.sources.folders import Folder
from tests.helpers import (
    NOON,
    companies,
    payment,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir) -> list[dict]:
    sql = f"""
    SELECT buyer_id AS buyer, seller_id AS seller, transaction_amount AS amount, {HAS_FRAUD_PARTY} AS is_fraud,
           strftime(transaction_created_datetime, '%Y-%m') AS period
    FROM {with_party_attributes(PAYMENTS)}
    """
    return run_sql(sql, data_dir).to_pylist()


def group_rows(rows, key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def sorted_amounts(rows) -> list[float]:
    return sorted(row["amount"] for row in rows if row["amount"] is not None)


def assert_within_rank_error(
    estimate: float, values: list[float], probability: float, relative_error: float
) -> None:
    min_rank = max(math.floor((probability - relative_error) * len(values)), 1)
    max_rank = min(
        math.ceil((probability + relative_error) * len(values) + 1), len(values)
    )
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_amount_quantiles(spark, data_dir, exact):
    amounts_by_period = {
        period: sorted_amounts(rows)
        for period, rows in {**group_rows(exact, "period"), "all": exact}.items()
    }
    actual = collect_sorted_rows(quick_looks.approx_amount_quantiles(spark, data_dir))
    expected = [
        (period, percentile, len(values))
        for period, values in amounts_by_period.items()
        for percentile in (25, 50, 75, 99)
        if values
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    for period, percentile, _, estimate in actual:
        assert_within_rank_error(
            estimate, amounts_by_period[period], percentile / 100, 0.001
        )


def test_buyer_baselines(spark, data_dir, exact):
    amounts_by_buyer = {
        buyer: sorted_amounts(rows)
        for buyer, rows in group_rows(exact, "buyer").items()
        if buyer is not None and len(rows) >= 5
    }
    actual = collect_sorted_rows(quick_looks.approx_buyer_baselines(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (buyer, len(values)) for buyer, values in amounts_by_buyer.items() if values
    )
    for buyer, _, *quartiles in actual:
        assert quartiles == sorted(quartiles)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_within_rank_error(
                estimate, amounts_by_buyer[buyer], probability, 0.01
            )


def test_small_distinct_counts_are_exact(spark, data_dir, exact, either_plan):
    def count_distinct(rows) -> tuple:
        pairs = {(row["buyer"], row["seller"], row["is_fraud"]) for row in rows}
        pair_fraud_flags = [is_fraud for *pair, is_fraud in pairs if None not in pair]
        buyers, sellers = (
            {row[role] for row in rows} - {None} for role in ("buyer", "seller")
        )
        return len(buyers), len(sellers), len(pair_fraud_flags), sum(pair_fraud_flags)

    expected = [
        (period, *count_distinct(rows))
        for period, rows in {**group_rows(exact, "period"), "all": exact}.items()
    ]
    assert collect_sorted_rows(
        quick_looks.approx_monthly_fraud_counts(spark, data_dir)
    ) == sorted(expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    payments_df = spark.range(150_000).select(
        col("id").cast("string").alias("buyer_id"),
        (col("id") % 40_000).cast("string").alias("seller_id"),
        lit(NOON.isoformat())
        .cast("timestamp_ntz")
        .alias("transaction_created_datetime"),
    )
    counts, counts_with_duplicates = (
        collect_sorted_rows(
            estimates.approx_monthly_fraud_counts(df, companies(spark, []))
        )
        for df in (payments_df, payments_df.union(payments_df).repartition(3))
    )
    assert counts == counts_with_duplicates
    assert counts[-1][1:] == pytest.approx((150_000, 40_000, 150_000, 0), rel=0.05)


def test_heavy_hitters(spark, data_dir, exact):
    exact_counts = Counter()
    for row in exact:
        buyer, seller = row["buyer"], row["seller"]
        exact_counts["buyer", buyer, None] += buyer is not None
        exact_counts["seller", None, seller] += seller is not None
        exact_counts["pair", buyer, seller] += None not in (buyer, seller)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5000"}
    ):
        approx_counts = {
            row[:3]: row[3]
            for row in collect_sorted_rows(
                quick_looks.approx_heavy_hitters(spark, data_dir)
            )
        }
    total = len(exact)
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.00075 * total
        assert 0 <= exact_counts[key] - estimate <= 0.00025 * total


def test_estimate_input_matches_cleaned_payments_without_shuffling_full_rows(
    spark, tmp_path
):
    signed_zeros = [{"amount": 0.0}, {"amount": -0.0}]
    swapped_nulls = [
        {"provider": "x", "promotion": None},
        {"provider": None, "promotion": "x"},
    ]
    equal_after_fill = [{"promotion": None}, {"promotion": "no promotion"}]
    cases = {"A": signed_zeros, "B": swapped_nulls, "C": equal_after_fill}
    rows = [
        payment(buyer, id="p", **fields)
        for buyer, variants in cases.items()
        for fields in variants
    ]
    raw_dir = write_data_folder(tmp_path / "raw", payment_transactions=rows)
    cleaned_folder = Folder(spark, str(tmp_path))
    store_cleaned(
        load_payments(spark, raw_dir), cleaned_folder / "payment_transactions.parquet"
    )
    for data_dir in (raw_dir, cleaned_folder.path):
        buyers_df = load_payments_for_estimates(spark, data_dir, "buyer_id")
        assert not any(
            "hashpartitioning" in line and "dpt_id" in line
            for line in get_physical_plan(buyers_df).splitlines()
        )
        assert collect_sorted_rows(buyers_df) == list(zip("ABBCC"))
