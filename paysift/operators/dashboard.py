"""Aggregate tables for the dashboard's trend, network and promotion-misuse panels.

All three share the same cell keys (period, payment method and fraud flag), so one filter applies to every panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, zeroifnull

from paysift.columns import (
    AMOUNT,
    BUYER,
    CREATED_AT,
    DATE,
    METHOD,
    PAIR_KEYS,
    PROMOTION,
)
from paysift.functions.clock import PERIODS, truncate_to_day, period_start
from paysift.functions.numeric import as_flag
from paysift.functions.payments import has_buyer, uses_promotion
from paysift.graph.edges import filter_distinct_parties
from paysift.operators.frames import union_all
from paysift.operators.parties import (
    unpivot_parties,
    has_fraud_party,
    with_positive_party_flags,
)
from paysift.operators.promotions import MIN_USES
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint

CELL_KEYS = ("period_kind", "period_start", METHOD, "is_fraud")

_MEASURES = ("transaction_count", "total_amount")


def daily_flows(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate payments to the panels' finest grain (day, method, pair, promotion) and add the pair's fraud flag."""
    daily_totals = payments.groupBy(
        truncate_to_day(col(CREATED_AT)).alias(DATE), METHOD, *PAIR_KEYS, PROMOTION
    ).agg(count("*").alias("transaction_count"), F.sum(AMOUNT).alias("total_amount"))
    flagged = with_positive_party_flags(
        daily_totals, companies, before_shuffle=checkpoint
    )
    return flagged.select(
        *daily_totals.columns, as_flag(has_fraud_party()).alias("is_fraud")
    )


def trend_panel(flows: DataFrame) -> DataFrame:
    """Return the payment count and total amount per cell."""
    return _aggregate_by_cell(flows)


def network_panel(flows: DataFrame) -> DataFrame:
    """Return the payment count and total amount per cell and directed pair, excluding self-payments."""
    return _aggregate_by_cell(filter_distinct_parties(flows), *PAIR_KEYS)


def misuse_panel(flows: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """Return per-cell totals for each buyer-promotion combination with at least ``min_uses`` all-time uses."""
    promo_flows = flows.where(uses_promotion() & has_buyer())
    usage_counts = promo_flows.groupBy(BUYER, PROMOTION).agg(
        F.sum("transaction_count").alias("uses")
    )
    repeated_use_lookup = Lookup.of(
        usage_counts.where(col("uses") >= min_uses), BUYER, PROMOTION
    )
    return _aggregate_by_cell(
        join_lookups(promo_flows, repeated_use_lookup, how="left_semi"),
        BUYER,
        PROMOTION,
    )


def cell_summary(trend: DataFrame, network: DataFrame, misuse: DataFrame) -> DataFrame:
    """Add network pair and account counts, and misuse payment and buyer counts, to each trend cell."""
    count_inputs = {
        "network_pairs": network.select(*CELL_KEYS, lit(1)),
        "network_accounts": unpivot_parties(network, *CELL_KEYS)
        .drop("party_role")
        .distinct()
        .select(*CELL_KEYS, lit(1)),
        "misuse_payments": misuse.select(*CELL_KEYS, "transaction_count"),
        "misuse_buyers": misuse.select(*CELL_KEYS, BUYER)
        .distinct()
        .select(*CELL_KEYS, lit(1)),
    }
    combined = union_all(
        [trend, *(df.toDF(*CELL_KEYS, name) for name, df in count_inputs.items())]
    )
    count_exprs = (zeroifnull(F.sum(name)).alias(name) for name in count_inputs)
    return combined.groupBy(*CELL_KEYS).agg(
        *(F.sum(name).alias(name) for name in _MEASURES), *count_exprs
    )


def _aggregate_by_cell(flows: DataFrame, *keys: str) -> DataFrame:
    starts = create_map(
        *(
            expr
            for period in PERIODS
            for expr in (lit(period), period_start(col(DATE), period))
        )
    )
    period_flows = flows.select(
        "*", explode(starts).alias("period_kind", "period_start")
    )
    return period_flows.groupBy(*CELL_KEYS, *keys).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
