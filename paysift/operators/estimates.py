"""Approximate aggregations with known error bounds, for exploration when exact results are too expensive.

These still scan every row, but reduce shuffle volume: tasks exchange small summaries instead of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from paysift.columns import AMOUNT, BUYER, CREATED_AT, PAIR_KEYS, SELLER
from paysift.functions.clock import format_month, truncate_to_month
from paysift.functions.payments import has_both_parties, has_buyer
from paysift.operators.behaviour import DEFAULT_BURST_RULE
from paysift.operators.cleaning import drop_duplicate_rows
from paysift.operators.frames import union_all
from paysift.operators.parties import has_fraud_party, with_positive_party_flags
from paysift.skew.distribution import QUARTILES
from paysift.sources.workspace import checkpoint_measuring

WHOLE_PERIOD = "all"


def approx_amount_quantiles(
    payments: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate amount quantiles by month and overall, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        AMOUNT, [percentile / 100 for percentile in percentiles], accuracy
    )
    by_period = (
        payments.where(col(AMOUNT).isNotNull())
        .withColumn("month", truncate_to_month(col(CREATED_AT)))
        .rollup("month")
        .agg(count("*").alias("amount_count"), quantiles.alias("quantiles"))
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    estimates = by_period.select(
        _period_name(), "amount_count", exploded.alias("percent_point", "approx_amount")
    )
    return estimates.select(
        "period_name", "percent_point", "amount_count", "approx_amount"
    )


def approx_buyer_baselines(
    payments: DataFrame,
    min_payments: int = DEFAULT_BURST_RULE.min_payments,
    accuracy: int = 400,
) -> DataFrame:
    """Estimate amount quartiles per buyer in bounded memory, with a relative rank error of at most ``1 / accuracy``."""
    buyer_stats = (
        payments.where(has_buyer())
        .groupBy(BUYER)
        .agg(
            count("*").alias("payments"),
            count(AMOUNT).alias("amount_count"),
            percentile_approx(AMOUNT, list(QUARTILES), accuracy).alias("quartiles"),
        )
    )
    quartile_names = ("approx_q1", "approx_median", "approx_q3")
    return buyer_stats.where(
        (col("payments") >= min_payments) & (col("amount_count") > 0)
    ).select(
        BUYER,
        "amount_count",
        *(
            col("quartiles")[index].alias(name)
            for index, name in enumerate(quartile_names)
        ),
    )


def approx_monthly_fraud_counts(
    payments: DataFrame, companies: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct buyers, sellers, pairs and fraud pairs by month and overall, using theta sketches.

    Counts up to ``2 ** sketch_bits`` are exact, and the relative standard error of larger ones is
    ``2 ** (-sketch_bits / 2)``. Duplicates and row order do not affect the result, so raw payments are valid input.
    """
    pair_hash = when(has_both_parties(), xxhash64(*PAIR_KEYS))
    sketch_inputs = {
        "approx_buyers": when(has_buyer(), xxhash64(BUYER)),
        "approx_sellers": when(col(SELLER).isNotNull(), xxhash64(SELLER)),
        "approx_pairs": pair_hash,
        "approx_fraud_pairs": when(has_fraud_party(), pair_hash),
    }
    monthly_pairs = payments.select(
        truncate_to_month(col(CREATED_AT)).alias("month"), *PAIR_KEYS
    )
    monthly_sketches = (
        with_positive_party_flags(
            monthly_pairs, companies, before_shuffle=drop_duplicate_rows
        )
        .groupBy("month")
        .agg(
            *(
                theta_sketch_agg(expr, sketch_bits).alias(name)
                for name, expr in sketch_inputs.items()
            )
        )
    )
    count_exprs = [
        theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
        for name in sketch_inputs
    ]
    by_period = union_all(
        [
            monthly_sketches.groupBy("month").agg(*count_exprs),
            monthly_sketches.agg(*count_exprs),
        ]
    )
    return by_period.select(_period_name(), *sketch_inputs)


def approx_heavy_hitters(
    payments: DataFrame, support: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Find buyers, sellers and pairs whose share of all payments is at least ``support``, using lossy counting.

    Each Arrow batch emits only the keys whose share of its rows exceeds ``error``. Counts are therefore
    underestimated by at most ``error`` times the total payment count and never overestimated. Every key above
    ``support`` is returned, and no key below ``support - error`` is.
    """
    if not 0 <= error < support:
        raise ValueError("The error must be smaller than the share.")
    keys_by_kind = {"buyer": [BUYER], "seller": [SELLER], "pair": list(PAIR_KEYS)}

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "key_kind": pa.string(),
                BUYER: pa.string(),
                SELLER: pa.string(),
                "rows": pa.int64(),
            }
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"rows": batch.num_rows}], schema)
            for kind, keys in keys_by_kind.items():
                counts = (
                    pa.table(batch)
                    .group_by(keys, use_threads=False)
                    .aggregate([([], "count_all")])
                )
                frequent = counts.filter(
                    pc.greater(counts["count_all"], error * batch.num_rows)
                ).drop_null()
                ids = [
                    frequent[party] if party in keys else pa.nulls(len(frequent))
                    for party in PAIR_KEYS
                ]
                yield from pa.table(
                    [[kind] * len(frequent), *ids, frequent["count_all"]], schema=schema
                ).to_batches()

    partial_counts = payments.select(*PAIR_KEYS).mapInArrow(
        count_frequent_keys,
        f"key_kind string, {BUYER} string, {SELLER} string, rows long",
    )
    totals = partial_counts.groupBy("key_kind", *PAIR_KEYS).agg(
        F.sum("rows").alias("approx_count")
    )
    # The row with a null key_kind holds the total payment count, so it is always the maximum.
    checkpointed, metrics = checkpoint_measuring(
        totals, payments=zeroifnull(F.max("approx_count"))
    )
    is_heavy_hitter = col("approx_count") >= (support - error) * metrics["payments"]
    return checkpointed.where(col("key_kind").isNotNull() & is_heavy_hitter)


def _period_name() -> Column:
    return coalesce(format_month(col("month")), lit(WHOLE_PERIOD)).alias("period_name")
