"""Min-max feature scaling. Heavy-tailed values are log-transformed first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bround, col, log1p, struct

from paysift.columns import AMOUNT, CREATED_AT, PAIR_KEYS
from paysift.functions.clock import epoch_seconds
from paysift.functions.numeric import min_max_scale
from paysift.operators.exploration import pair_frequency
from paysift.operators.frames import scalar_aggregate
from paysift.sources.workspace import checkpoint

SCALED_AMOUNT = "normalized_transaction_amount"
SCALED_TIME = "normalized_transaction_time"


def with_min_max_scaled(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature, min-max scaled to [0, 1] over the whole DataFrame. All ranges are computed in one pass."""
    range_exprs = [
        array(F.min(expr), F.max(expr)).alias(name) for name, expr in features.items()
    ]
    ranges = col("_ranges")
    scaled = {
        name: min_max_scale(expr, ranges[name][0], ranges[name][1])
        for name, expr in features.items()
    }
    return (
        df.withColumn("_ranges", scalar_aggregate(df, struct(*range_exprs)))
        .withColumns(scaled)
        .drop("_ranges")
    )


def transaction_scaled(payments: DataFrame) -> DataFrame:
    """Add the min-max scaled log amount and creation time (epoch seconds). ``log1p`` is null for amounts <= -1."""
    return with_min_max_scaled(
        payments,
        {SCALED_AMOUNT: log1p(AMOUNT), SCALED_TIME: epoch_seconds(col(CREATED_AT))},
    )


def relationship_score(
    payments: DataFrame, max_score: int = 5, bucketed: bool = False
) -> DataFrame:
    """Score each pair by payment frequency, from 1 (least frequent) to ``max_score`` (most frequent).

    The pair counts are used twice. If payments are ``bucketed`` by buyer, there is no shuffle to reuse, so the
    counts are checkpointed.
    """
    counts = pair_frequency(payments)
    scaled = with_min_max_scaled(
        checkpoint(counts) if bucketed else counts, {"strength": log1p("frequency")}
    )
    score = bround(1 + (max_score - 1) * col("strength"))
    return scaled.select(*PAIR_KEYS, score.cast("int").alias("relationship_score"))
