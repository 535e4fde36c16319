"""Incrementally updates the timing features of all payments as deliveries arrive.

A new payment changes its buyer's medians and dispersion, which can affect the flags on that buyer's earlier payments
but not on other buyers'. Each delivery therefore reads only its own buyers' history and upserts only changed rows.
Deduplication, feature computation and the write share a single shuffle on the table's buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, struct
from pyspark.sql.types import StructType

from paysift.columns import BUYER, CREATED_AT, PAYMENT_DETAIL_COLUMNS, PAYMENT_ID
from paysift.functions.payments import DIGEST, payment_digest
from paysift.operators.behaviour import BURST_FLAGS, GAP, transaction_frequency_metrics
from paysift.operators.frames import union_all
from paysift.skew.groups import Groups, SinglePartitionGroups
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.folders import Folder
from paysift.sources.schemas import SCHEMAS, TRANSACTIONS
from paysift.streaming.keyed_table import BUCKET, KeyedTable


class FeatureStore:
    """Stores ``transaction_frequency_metrics`` for every payment ingested so far."""

    def __init__(self, folder: Folder):
        detail_fields = [SCHEMAS[TRANSACTIONS][name] for name in PAYMENT_DETAIL_COLUMNS]
        schema = StructType(detail_fields).add(DIGEST, "binary").add(GAP, "double")
        for flag in BURST_FLAGS:
            schema.add(flag, "integer")
        # Payments with a null buyer are independent, so bucket them by ID to avoid reading them all for each new one.
        bucket_key = coalesce(BUYER, PAYMENT_ID)
        # Including the timestamp in the key lets month filters push down past the shuffle that selects the latest rows.
        self._table = KeyedTable(
            folder, schema, keys=[BUYER, CREATED_AT, DIGEST], bucket_by=[bucket_key]
        )

    def metrics(self, payments_df: DataFrame | None = None) -> DataFrame:
        """Return an immutable snapshot of the current features, optionally only for the buyers in ``payments_df``."""
        features_df = self._table.read(near=payments_df).drop(DIGEST)
        return (
            features_df
            if payments_df is None
            else _get_buyer_histories(features_df, payments_df)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Ingest raw payments idempotently: payments that are already stored have no effect."""
        stored_cols = {name: f"stored_{name}" for name in (GAP, *BURST_FLAGS)}
        history_df = self._table.read(near=batch_df).withColumnsRenamed(stored_cols)
        payments_df = self._table.with_bucket(
            union_all(
                [batch_df.select(*PAYMENT_DETAIL_COLUMNS, payment_digest()), history_df]
            )
        )

        def deduplicate(df: DataFrame, buyer_groups: Groups) -> DataFrame:
            df = (
                self._table.arrange(df)
                if isinstance(buyer_groups, SinglePartitionGroups)
                else df
            )
            agg_exprs = (F.max(name).alias(name) for name in stored_cols.values())
            return df.groupBy(BUCKET, *PAYMENT_DETAIL_COLUMNS, DIGEST).agg(*agg_exprs)

        extra_cols = [DIGEST, *stored_cols.values()]
        # Among payments with identical details only the first has a gap, so break ties to keep that row first.
        metrics_df = transaction_frequency_metrics(
            payments_df,
            carried=extra_cols,
            within=[BUCKET],
            prepare=deduplicate,
            last_ties=[desc(stored_cols[GAP])],
        )
        is_unchanged = struct(*stored_cols).eqNullSafe(struct(*stored_cols.values()))
        self._table.commit("delivery", metrics_df.where(~is_unchanged), arranged=True)


def _get_buyer_histories(features_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    return join_lookups(
        features_df,
        Lookup.of(payments_df.select(BUYER).distinct(), BUYER),
        how="left_semi",
    )
