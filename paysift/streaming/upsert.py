"""Maintain the latest state of each payment by upserting deliveries of new, duplicate and updated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from paysift.columns import PAYMENT_ID, UPDATED_AT
from paysift.operators.cleaning import fill_promotion_id
from paysift.operators.frames import union_all
from paysift.sources.folders import Folder
from paysift.sources.schemas import SCHEMAS, TRANSACTIONS
from paysift.streaming.inbox import Inbox
from paysift.streaming.keyed_table import VERSION, KeyedTable

# Rows with the same payment id are ranked by these columns, descending with nulls last. This is a total order,
# so the result does not depend on how rows are split across deliveries or on their arrival order.
_PRECEDENCE_COLUMNS = (
    UPDATED_AT,
    *(
        name
        for name in SCHEMAS[TRANSACTIONS].names
        if name not in (PAYMENT_ID, UPDATED_AT)
    ),
)


def latest_payments(folder: Folder) -> KeyedTable:
    """Return the stored table with one row per payment id."""
    return KeyedTable(
        folder, SCHEMAS[TRANSACTIONS], [PAYMENT_ID], keeps_all_labels=True
    )


def merge_pending(table: KeyedTable, inbox: Inbox) -> list[str]:
    """Merge unprocessed deliveries into the table in sequential batches and return their names."""
    applied = {name for label in table.labels() for name in label.split("/")}
    pending = [delivery for delivery in inbox.deliveries() if delivery not in applied]
    for offset in range(0, len(pending), inbox.deliveries_per_batch):
        batch = pending[offset : offset + inbox.deliveries_per_batch]
        table.commit("/".join(batch), select_rows_to_upsert(inbox.read(*batch), table))
    return pending


def select_rows_to_upsert(incoming_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the top-ranked incoming row per payment if it is new or supersedes the stored row."""
    # Incoming rows have a null version, so ties resolve to the stored row. Each task keeps only its top-ranked
    # row per id before the shuffle.
    precedence_window = Window.partitionBy(PAYMENT_ID).orderBy(
        *map(desc_nulls_last, (*_PRECEDENCE_COLUMNS, VERSION))
    )
    candidates_df = union_all(
        [fill_promotion_id(incoming_df), table.versions(near=incoming_df)]
    )
    candidates_df = candidates_df.withColumn(
        "place", row_number().over(precedence_window)
    )
    return candidates_df.where((col("place") == 1) & col(VERSION).isNull()).select(
        incoming_df.columns
    )
