"""Predicates and other column expressions for payment rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, hour, sha2, to_json, unhex

from paysift.columns import AMOUNT, BUYER, CREATED_AT, NO_PROMOTION, PROMOTION, SELLER
from paysift.functions.numeric import as_flag
from paysift.sources.schemas import SCHEMAS, TRANSACTIONS

# Start hour (inclusive) and end hour (exclusive).
OFFICE_HOURS = (9, 17)

DIGEST = "payment_digest"


def payment_digest() -> Column:
    """Return a SHA-256 hash of a raw payment for use as a deduplication key. It is 32 bytes regardless of row size."""
    # Adding zero normalizes -0.0 to 0.0 so that equal amounts hash the same.
    values = (
        col(name) + 0.0 if name == AMOUNT else col(name)
        for name in SCHEMAS[TRANSACTIONS].names
    )
    return unhex(
        sha2(to_json(array(*(value.cast("string") for value in values))), 256)
    ).alias(DIGEST)


def has_buyer() -> Column:
    return col(BUYER).isNotNull()


def has_both_parties() -> Column:
    return has_buyer() & col(SELLER).isNotNull()


def is_self_payment() -> Column:
    """Check whether the buyer is also the seller. The result is null if either id is null."""
    return col(BUYER) == col(SELLER)


def self_payment_flag() -> Column:
    """Return the ``is_self_transaction`` flag column used in reports."""
    return as_flag(is_self_payment()).alias("is_self_transaction")


def uses_promotion() -> Column:
    """Check whether the payment has a promotion id. Works on both raw and cleaned rows."""
    return col(PROMOTION).isNotNull() & (col(PROMOTION) != NO_PROMOTION)


def is_off_hours(office_hours: tuple[int, int] = OFFICE_HOURS) -> Column:
    """Check whether the payment was created outside office hours, regardless of the day of the week."""
    start_hour, end_hour = office_hours
    return ~hour(CREATED_AT).between(start_hour, end_hour - 1)
