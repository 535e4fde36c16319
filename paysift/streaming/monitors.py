"""Streaming versions of the cleaning job and the fraud rules, applied to raw payments.

Each produces the same result as its batch counterpart, regardless of batch boundaries or arrival order.
This rules out watermarks, which would drop late rows. To keep state small, each rule filters to the
relevant rows before deduplicating.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from paysift.columns import COMPANY, PAIR_KEYS, PAYMENT_DETAIL_COLUMNS, PROMOTION
from paysift.functions.payments import (
    DIGEST,
    OFFICE_HOURS,
    is_off_hours,
    payment_digest,
    uses_promotion,
)
from paysift.operators.cleaning import drop_duplicate_rows, fill_promotion_id
from paysift.operators.parties import (
    flagged_companies,
    has_flagged_party,
    is_flagged_party,
    join_buyer_and_seller,
)
from paysift.operators.promotions import (
    MAX_DAYS,
    MIN_USES,
    is_short_window_misuse,
    seller_usage,
)
from paysift.operators.rules import BURST_PAYMENT_THRESHOLD, off_hours_traffic
from paysift.session import broadcast_threshold
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.folders import Folder
from paysift.sources.workspace import checkpoint, estimated_bytes
from paysift.streaming.keyed_table import KeyedTable
from paysift.streaming.live import LiveTable


def deduplicate_payments(df: DataFrame) -> DataFrame:
    """Deduplicate on all payment columns across batches and restarts, keeping the first occurrence.

    Streaming deduplication shuffles every row. Deduplicating each Arrow batch first prevents a row with
    millions of duplicates from overloading the single task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema)
        .select("*", payment_digest())
        .dropDuplicates([DIGEST])
        .drop(DIGEST)
    )


def clean_transactions(stream_df: DataFrame, folder: Folder) -> LiveTable:
    """Build a live table of cleaned payments, deduplicated across batches and restarts."""
    return LiveTable.appending(
        fill_promotion_id(deduplicate_payments(stream_df)), folder
    )


def flagged_alerts(
    stream_df: DataFrame, companies: DataFrame, folder: Folder
) -> LiveTable:
    """Build a live table with one alert per payment involving a flagged company, including the ``flagged_side``.

    The watch list is loaded at job setup and refreshed on restart. Alerts are deduplicated by payment digest against
    those already stored, so duplicate payments raise no extra alerts and the stream is stateless.
    """
    buyer_flagged = is_flagged_party("buyer")
    seller_flagged = is_flagged_party("seller")
    flagged_side = (
        when(buyer_flagged & seller_flagged, "both")
        .when(buyer_flagged, "buyer")
        .otherwise("seller")
    )
    columns = [
        *PAYMENT_DETAIL_COLUMNS,
        flagged_side.alias("flagged_side"),
        payment_digest(),
    ]
    schema = (
        stream_df.select(*PAYMENT_DETAIL_COLUMNS)
        .schema.add("flagged_side", "string")
        .add(DIGEST, "binary")
    )
    alerts = KeyedTable(folder, schema, [DIGEST])
    watch_list = Lookup.of(flagged_companies(companies), COMPANY)

    def commit_alerts(label: str, batch_df: DataFrame) -> None:
        batch_watch_list = watch_list
        if not batch_watch_list.fits_broadcast:
            parties = Lookup.of(
                batch_df.select(explode(array(*PAIR_KEYS)).alias(COMPANY)).distinct(),
                COMPANY,
            )
            batch_watch_list = Lookup.of(
                join_lookups(watch_list.table, parties, how="left_semi"), COMPANY
            )
        enriched_df = join_buyer_and_seller(
            batch_df, batch_watch_list, before_shuffle=drop_duplicate_rows
        )
        flagged_df = enriched_df.where(has_flagged_party()).select(columns).distinct()
        existing_df = alerts.versions()
        if estimated_bytes(existing_df) > broadcast_threshold(folder.spark):
            flagged_df = checkpoint(flagged_df)
            existing_df = alerts.versions(near=flagged_df)
        alerts.commit(label, flagged_df.join(existing_df, DIGEST, "left_anti"))

    def read_alerts() -> DataFrame:
        return alerts.versions().select(*PAYMENT_DETAIL_COLUMNS, "flagged_side")

    return replace(
        LiveTable.updating(stream_df, alerts, commit_alerts), read=read_alerts
    )


def off_hours_bursts(
    stream_df: DataFrame,
    folder: Folder,
    office_hours: tuple[int, int] = OFFICE_HOURS,
    min_count: int = BURST_PAYMENT_THRESHOLD,
) -> LiveTable:
    """Build a live table of non-office hours with at least ``min_count`` payments, updated as late data arrives."""
    payments_df = deduplicate_payments(stream_df.where(is_off_hours(office_hours)))
    bursts_df = off_hours_traffic(payments_df, office_hours).where(
        col("transaction_frequency") >= min_count
    )
    bursts_table = KeyedTable(folder, bursts_df.schema, ["hour_start"])
    return LiveTable.updating(bursts_df, bursts_table, bursts_table.commit)


def promo_misuse(
    stream_df: DataFrame,
    folder: Folder,
    min_uses: int = MIN_USES,
    max_days: int = MAX_DAYS,
) -> LiveTable:
    """Build a live table of open short-window promotion misuse cases. Cases that exceed the window are deleted."""
    usage_df = seller_usage(deduplicate_payments(stream_df.where(uses_promotion())))
    repeat_usage_df = usage_df.where(col("count_promotion_usage") >= min_uses)
    cases_table = KeyedTable(folder, repeat_usage_df.schema, [*PAIR_KEYS, PROMOTION])
    commit_cases = partial(
        cases_table.commit, delete_where=~is_short_window_misuse(min_uses, max_days)
    )
    return LiveTable.updating(repeat_usage_df, cases_table, commit_cases)
