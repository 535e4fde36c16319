"""Company flag and KYC status lookups for the buyer and seller of a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, stack

from paysift.columns import (
    BLACKLIST_FLAG,
    BUYER,
    COMPANY,
    FRAUD_FLAG,
    KYC_STATUS,
    SELLER,
)
from paysift.skew.joins import Lookup, Transform, join_lookups

PARTY_FLAGS = (
    "buyer_fraud_flag",
    "buyer_blacklist_flag",
    "seller_fraud_flag",
    "seller_blacklist_flag",
)

_ROLES = {"buyer": BUYER, "seller": SELLER}
_PARTY_COLUMN_SUFFIXES = {
    FRAUD_FLAG: "fraud_flag",
    BLACKLIST_FLAG: "blacklist_flag",
    KYC_STATUS: "kyc_status",
}


def company_flags(companies: DataFrame, *more: Column) -> DataFrame:
    """Return one row per company with its fraud and blacklist flags, plus any aggregates in ``more``.

    Conflicting rows for a company cannot be ordered by recency, so a flag is set if any row sets it.
    """
    flags = [F.max(flag).alias(flag) for flag in (FRAUD_FLAG, BLACKLIST_FLAG)]
    return companies.groupBy(COMPANY).agg(*flags, *more)


def is_flagged() -> Column:
    """Return whether the company is fraud-flagged or blacklisted."""
    return (col(FRAUD_FLAG) == 1) | (col(BLACKLIST_FLAG) == 1)


def flagged_companies(companies: DataFrame) -> DataFrame:
    """Return the watch list: all fraud-flagged or blacklisted companies, with both flags."""
    return company_flags(companies).where(is_flagged())


def prefilter_flagged(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Filter to payments with a flagged party if the watch list can be broadcast; otherwise return all payments.

    Unlike a join, this predicate is pushed down below the deduplication shuffle.
    """
    watch_list = Lookup.of(flagged_companies(companies).select(COMPANY), COMPANY)
    if not watch_list.fits_broadcast:
        return payments
    flagged_ids = broadcast(watch_list.table)
    return payments.where(col(BUYER).isin(flagged_ids) | col(SELLER).isin(flagged_ids))


def join_buyer_and_seller(
    df: DataFrame, lookup: Lookup, before_shuffle: Transform | None = None
) -> DataFrame:
    """Join a lookup with one row per company on both buyer and seller, adding ``buyer_*`` and ``seller_*`` columns.

    The joins never fan out. A party missing from the lookup gets nulls.
    For ``before_shuffle`` see ``paysift.skew.joins.join_lookups``.
    """
    party_lookups = [
        lookup.renamed(
            {
                COMPANY: join_key,
                **{old: f"{role}_{new}" for old, new in _PARTY_COLUMN_SUFFIXES.items()},
            }
        )
        for role, join_key in _ROLES.items()
    ]
    return join_lookups(df, *party_lookups, before_shuffle=before_shuffle)


def with_party_flags(
    df: DataFrame, companies: DataFrame, before_shuffle: Transform | None = None
) -> DataFrame:
    """Add the four ``PARTY_FLAGS`` columns, which are null for a missing or unregistered id."""
    return join_buyer_and_seller(
        df, Lookup.of(company_flags(companies), COMPANY), before_shuffle
    )


def with_positive_party_flags(
    df: DataFrame, companies: DataFrame, before_shuffle: Transform | None = None
) -> DataFrame:
    """Add ``PARTY_FLAGS`` for flagged companies only. This much smaller lookup is enough to test for a flag of 1."""
    return join_buyer_and_seller(
        df, Lookup.of(flagged_companies(companies), COMPANY), before_shuffle
    )


def is_fraud_party(role: str) -> Column:
    """Return whether the given party (``buyer`` or ``seller``) is fraud-flagged. Never null."""
    return col(f"{role}_fraud_flag").eqNullSafe(1)


def is_flagged_party(role: str) -> Column:
    """Return whether the given party (``buyer`` or ``seller``) is fraud-flagged or blacklisted. Never null."""
    return is_fraud_party(role) | col(f"{role}_blacklist_flag").eqNullSafe(1)


def has_fraud_party() -> Column:
    return is_fraud_party("buyer") | is_fraud_party("seller")


def has_flagged_party() -> Column:
    return is_flagged_party("buyer") | is_flagged_party("seller")


def enrich_transactions(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Add both parties' flags and KYC status to each payment. Conflicting statuses resolve to the minimum."""
    company_attributes = company_flags(companies, F.min(KYC_STATUS).alias(KYC_STATUS))
    enriched = join_buyer_and_seller(payments, Lookup.of(company_attributes, COMPANY))
    return enriched.select(
        *payments.columns, *PARTY_FLAGS, "buyer_kyc_status", "seller_kyc_status"
    )


def unpivot_parties(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Unpivot buyer and seller into two rows of ``party_role`` and ``party_id``, retaining ``extra_cols``."""
    stack_args = [
        expr for role, id_col in _ROLES.items() for expr in (lit(role), col(id_col))
    ]
    return df.select(
        stack(lit(len(_ROLES)), *stack_args).alias("party_role", "party_id"),
        *extra_cols,
    )
