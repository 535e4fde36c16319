"""Score streaming payments against each buyer's stored baseline.

A late-arriving payment shortens the next payment's gap, so scores must remain updatable. Streaming state keyed
by buyer would put a buyer's entire history in one task, so the stored scores provide that history instead. Each
micro-batch rescores its buyers from their earliest new payment onward and commits only the changed rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when
from pyspark.sql.types import StructType

from paysift.columns import BUYER, CREATED_AT, PAYMENT_DETAIL_COLUMNS
from paysift.functions.clock import start_of_day
from paysift.functions.numeric import as_flag
from paysift.functions.payments import has_buyer
from paysift.operators import behaviour
from paysift.operators.behaviour import BURST_FLAGS, DEFAULT_BURST_RULE, GAP, BurstRule
from paysift.operators.frames import union_all
from paysift.skew.groups import Groups, apply_per_group
from paysift.skew.hot_keys import note_no_copies
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.folders import Folder
from paysift.sources.workspace import checkpoint, staged
from paysift.streaming.keyed_table import VERSION, KeyedTable
from paysift.streaming.live import LiveTable

_FLAGS = ("has_baseline", *BURST_FLAGS)


def get_or_create_baselines(
    payments: DataFrame,
    start_date: dt.date,
    folder: Folder,
    rule: BurstRule = DEFAULT_BURST_RULE,
) -> KeyedTable:
    """Return buyer baselines from payments before ``start_date``, stored once and reused across restarts."""
    table = KeyedTable(
        folder / "baselines",
        behaviour.buyer_baselines(payments.limit(0), rule).schema,
        [BUYER],
    )
    if not table.labels():
        table.commit(
            str(start_date),
            behaviour.buyer_baselines(
                payments.where(col(CREATED_AT) < start_of_day(start_date)), rule
            ),
        )
    return table


def score_against_baselines(
    stream_df: DataFrame,
    baselines: KeyedTable,
    start_date: dt.date,
    folder: Folder,
    rule: BurstRule = DEFAULT_BURST_RULE,
) -> LiveTable:
    """Return a live table of distinct payments created on or after ``start_date``, with gaps and burst flags."""
    schema = StructType(list(stream_df.schema)).add(GAP, "double")
    for flag in _FLAGS:
        schema.add(flag, "integer")
    scores = KeyedTable(folder, schema, keys=stream_df.columns, bucket_by=[BUYER])

    in_scoring_period = col(CREATED_AT) >= start_of_day(start_date)
    gap = behaviour.gap_since(coalesce("previous_payment", "last_payment"))
    flags = [as_flag(rule.has_baseline()).alias("has_baseline"), *rule.flags()]

    def rescore(
        baseline_lookup: Lookup, timelines_df: DataFrame, buyer_groups: Groups
    ) -> DataFrame:
        gaps_df = behaviour.with_previous_payment(
            join_lookups(timelines_df, baseline_lookup), buyer_groups
        ).withColumn(GAP, gap)
        return gaps_df.where(
            col("is_open") & ~col(GAP).eqNullSafe(col("stored_gap"))
        ).select("*", *flags)

    def commit_batch(label: str, batch_df: DataFrame) -> None:
        # Each use of a batch rereads its files, so compute everything needed per buyer in a single pass.
        baseline_lookup = Lookup.of(
            _find_buyers_to_rescore(batch_df, baselines, in_scoring_period), BUYER
        )
        buyer_lookup = Lookup.of(baseline_lookup.table.select(BUYER, "since"), BUYER)
        late_history_df = buyer_lookup.table.withColumnRenamed(
            "since", CREATED_AT
        ).where(~in_scoring_period)
        with staged(
            _build_buyer_timelines(
                union_all([batch_df.where(in_scoring_period), late_history_df]),
                buyer_lookup,
                scores,
            )
        ) as timelines_df:
            scores.commit(
                label,
                apply_per_group(
                    timelines_df, [BUYER], partial(rescore, baseline_lookup)
                ),
            )

    def read_scores() -> DataFrame:
        return (
            scores.read()
            .where(in_scoring_period)
            .select(*PAYMENT_DETAIL_COLUMNS, GAP, *_FLAGS)
        )

    return replace(
        LiveTable.updating(stream_df, scores, commit_batch), read=read_scores
    )


def _find_buyers_to_rescore(
    batch_df: DataFrame, baselines: KeyedTable, in_scoring_period: Column
) -> DataFrame:
    """Return the buyers a batch may affect, each with its baseline and the time to rescore from (``since``).

    A payment from before the scoring period that is missing from the baseline can directly precede a scored
    payment, so the latest such payment is also considered.
    """
    first_in_period = F.min(when(in_scoring_period, col(CREATED_AT))).alias("first_due")
    last_before_period = F.max(
        when(~in_scoring_period & has_buyer(), col(CREATED_AT))
    ).alias("last_older")
    batch_buyers_df = checkpoint(
        batch_df.groupBy(BUYER).agg(first_in_period, last_before_period)
    )
    is_newer_than_baseline = col("last_payment").isNull() | (
        col("last_older") > col("last_payment")
    )
    rescore_from = coalesce(
        when(is_newer_than_baseline, col("last_older")), "first_due"
    ).alias("since")
    # Both sides have one row per buyer, so the join key cannot be skewed.
    joined_df = batch_buyers_df.join(
        baselines.read(near=batch_buyers_df).hint("merge"), BUYER, "left"
    )
    return joined_df.select(*baselines.schema.names, rescore_from).where(
        col("since").isNotNull()
    )


def _build_buyer_timelines(
    incoming_df: DataFrame, buyer_lookup: Lookup, scores: KeyedTable
) -> DataFrame:
    """Return each buyer's distinct payments from its earliest new payment onward, flagged for rescoring.

    The buyer's earlier payments are aggregated into one row that holds only their latest timestamp.
    """
    stored_df = join_lookups(
        note_no_copies(scores.versions(near=buyer_lookup.table)),
        buyer_lookup,
        how="inner",
    )
    needs_rescoring = col("since").isNull() | (col(CREATED_AT) >= col("since"))
    payment_columns = [
        when(needs_rescoring, col(name)).alias(name)
        for name in scores.keys
        if name != BUYER
    ]
    return note_no_copies(
        union_all([incoming_df, stored_df])
        .select(
            BUYER,
            *payment_columns,
            needs_rescoring.alias("is_open"),
            col(CREATED_AT).alias("latest"),
            GAP,
            VERSION,
        )
        .groupBy(*scores.keys, "is_open")
        .agg(F.max("latest").alias("latest"), max_by(GAP, VERSION).alias("stored_gap"))
        .withColumn(CREATED_AT, col("latest"))
        .drop("latest")
    )
