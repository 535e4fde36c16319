"""Builds the trade graph and the fraud graph from payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    stack,
    xxhash64,
)

from paysift.columns import (
    BLACKLIST_FLAG,
    BUYER,
    COMPANY,
    FRAUD_FLAG,
    PAIR_KEYS,
    SELLER,
)
from paysift.operators.parties import (
    company_flags,
    has_flagged_party,
    is_flagged,
    join_buyer_and_seller,
)
from paysift.session import max_hot_table_bytes
from paysift.skew.hot_keys import note_no_copies
from paysift.skew.joins import Lookup

NEIGHBOUR = "neighbour_id"


def filter_distinct_parties(pairs: DataFrame) -> DataFrame:
    """Keep rows whose buyer and seller are both non-null and different."""
    return pairs.where(col(BUYER) != col(SELLER))


def edge_endpoints() -> list[Column]:
    """Return the endpoints of a payment's undirected edge, with the smaller id as ``src``."""
    return [least(*PAIR_KEYS).alias("src"), greatest(*PAIR_KEYS).alias("dst")]


def trade_edges(pairs: DataFrame) -> DataFrame:
    """Return deduplicated, undirected edges between companies that traded, excluding self-loops."""
    return filter_distinct_parties(pairs).select(*edge_endpoints()).distinct()


def fraud_edge_list(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the buyer and seller of each payment between two different companies where at least one is a suspect.

    A seller that is unregistered or has a null flag also counts as a suspect, since the money went to an
    unverified account. This rule does not apply to buyers.
    """
    seller_unknown = (
        col("seller_fraud_flag").isNull() | col("seller_blacklist_flag").isNull()
    )
    flags = Lookup.of(company_flags(companies), COMPANY)
    with_flags = join_buyer_and_seller(
        filter_distinct_parties(payments),
        flags,
        lambda df: _prefilter_suspects(df, flags.table),
    )
    return with_flags.where(has_flagged_party() | seller_unknown).select(*PAIR_KEYS)


def build_fraud_edges(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the undirected fraud graph. The filter depends only on the pair, so pairs are deduplicated first."""
    return trade_edges(
        fraud_edge_list(
            note_no_copies(payments.select(*PAIR_KEYS).distinct()), companies
        )
    )


def _prefilter_suspects(payments: DataFrame, flags: DataFrame) -> DataFrame:
    """Drop payments with no suspect party before any shuffle. Hash collisions only add a few false positives.

    The suspects' hashes are broadcast. If they exceed ``spark.paysift.maxHotTableBytes``, all payments are kept.
    """
    sellers = payments.select(SELLER).distinct().toDF(COMPANY)
    is_suspect = is_flagged() | isnull(FRAUD_FLAG) | isnull(BLACKLIST_FLAG)
    suspects = flags.join(sellers, COMPANY, "full").where(is_suspect)
    hashes = Lookup.of(suspects.select(xxhash64(COMPANY).alias("id_hash")), "id_hash")
    if hashes.size > max_hot_table_bytes(payments.sparkSession):
        return payments
    broadcast_hashes = broadcast(hashes.table)
    return payments.where(
        xxhash64(BUYER).isin(broadcast_hashes) | xxhash64(SELLER).isin(broadcast_hashes)
    )


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions as ``company_id`` and ``neighbour_id``, keeping ``extra_cols``."""
    return edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias(COMPANY, NEIGHBOUR), *extra_cols
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Count the neighbours of each node."""
    return symmetrize_edges(edges).groupBy(COMPANY).agg(count("*").alias("degree"))
