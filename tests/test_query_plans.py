"""Test physical plan properties that cannot be verified from query results."""

import re

import pytest

from paysift.queries import activity, campaigns, features, fraud, graphs, quality
from paysift.session import session_settings
from tests.helpers import get_physical_plan


def operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting at the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), flags=re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.transaction_frequency_metrics, 2),
        (fraud.suspicious_pairs, 2),
        (fraud.pair_relationship_stats, 2),
        (fraud.rapid_repeat_pairs, 2),
        (campaigns.repeated_promo_transactions, 2),
        (features.enriched_transactions, 1),
        (graphs.trade_graph_edges, 1),
        (quality.read_transaction_export, 0),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, small_dir, query, shuffles
):
    operator_names = operators(query(spark, small_dir))
    assert operator_names.count("Exchange") == shuffles
    assert not [
        name for name in operator_names if re.search("Python|Arrow|Pandas", name)
    ]


@pytest.mark.parametrize(
    "query",
    [
        activity.amount_box_stats,
        campaigns.buyers_by_promo_usage,
        features.transaction_scaled,
        quality.unverified_company_exposure,
    ],
)
def test_global_aggregates_avoid_cross_joins(spark, small_dir, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        operators(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            activity.spike_day_transactions,
            r"GreaterThanOrEqual\(transaction_created_datetime",
        ),
        (fraud.high_value_off_hours, r"GreaterThan\(transaction_amount"),
    ],
)
def test_predicates_are_pushed_down_through_cleaning(spark, small_dir, query, pushed):
    assert re.search(
        f"PushedFilters: .*{pushed}", get_physical_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize("query", [graphs.trade_graph_edges, graphs.fraud_graph_edges])
def test_graph_queries_prune_columns_to_buyer_and_seller_ids(spark, small_dir, query):
    assert re.findall(
        "ReadSchema: (.*)", get_physical_plan(query(spark, small_dir))
    ) == ["struct<buyer_id:string,seller_id:string>"]


@pytest.mark.parametrize(
    "query", [fraud.flagged_connections, fraud.flagged_user_transactions]
)
def test_small_watchlist_is_broadcast_joined_before_first_shuffle(
    spark, small_dir, query
):
    operator_names = operators(query(spark, small_dir))
    assert (
        operator_names[: operator_names.index("Exchange")].count("BroadcastHashJoin")
        == 2
    )


def test_parties_are_aggregated_before_join(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operator_names = operators(quality.unregistered_parties(spark, small_dir))
    assert (
        "HashAggregate" not in operator_names[operator_names.index("SortMergeJoin") :]
    )
