"""Per-buyer baselines for payment timing and amount, and flags for payments that deviate from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    when,
    xxhash64,
    zeroifnull,
)

from paysift.columns import (
    AMOUNT,
    BUYER,
    CREATED_AT,
    PAYMENT_DETAIL_COLUMNS,
    PAYMENT_ID,
    SELLER,
)
from paysift.functions.clock import seconds_between
from paysift.functions.numeric import IQR_MULTIPLIER, as_flag, interquartile_range
from paysift.functions.payments import has_buyer
from paysift.skew.groups import Groups, KnownHotKeys, Order, apply_per_group
from paysift.skew.joins import Lookup

GAP = "time_diff"
BURST_FLAGS = ("burst_activity", "unusual_gap", "burst_amount")


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for flagging payments that deviate from their buyer's baseline.

    Attributes:
        min_payments: Minimum payment count for a baseline. Buyers with fewer payments are never flagged.
        burst_ratio: A positive gap below this fraction of the median gap is a burst.
        width: Gaps and amounts more than this many interquartile ranges from their median are outliers.
    """

    min_payments: int = 5
    burst_ratio: float = 0.1
    width: float = IQR_MULTIPLIER

    def has_baseline(self) -> Column:
        """Return whether the row's buyer has enough payments for a baseline."""
        return has_buyer() & (col("transaction_count") >= self.min_payments)

    def flags(self) -> list[Column]:
        """Return the ``BURST_FLAGS`` columns. Rows must contain a payment, its gap and its buyer's baseline."""
        gap = col(GAP)
        median_gap = col("median_time_diff")
        median_amount = col("median_amount")
        max_deviation = self.width * col("iqr_amount")
        conditions = (
            (gap > 0) & (gap < self.burst_ratio * median_gap),
            gap > median_gap + self.width * col("iqr_time_diff"),
            ~col(AMOUNT).between(
                median_amount - max_deviation, median_amount + max_deviation
            ),
        )
        has_baseline = self.has_baseline()
        return [
            as_flag(has_baseline & condition).alias(name)
            for name, condition in zip(BURST_FLAGS, conditions, strict=True)
        ]


DEFAULT_BURST_RULE = BurstRule()


def inter_arrival_times(payments: DataFrame) -> DataFrame:
    """Add ``time_diff``, the seconds since the buyer's previous payment, or 0 for a first payment or null buyer."""
    return apply_per_group(payments, [BUYER], _with_gaps)


def buyer_baselines(
    payments: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Return the median and interquartile range of each buyer's gaps and amounts, with its ``last_payment`` time.

    The first payment's gap of 0 is included. Both gap statistics are 0 for buyers below ``rule.min_payments``.
    """

    def summarise(df: DataFrame, buyers: Groups) -> DataFrame:
        gaps = _with_gaps(df.select(*PAYMENT_DETAIL_COLUMNS), buyers)
        return buyers.summary(
            gaps, {"last_payment": F.max(CREATED_AT)}, quartiles=[GAP, AMOUNT]
        )

    summaries = apply_per_group(payments.where(has_buyer()), [BUYER], summarise)
    return summaries.select(BUYER, *_baseline_columns(rule), "last_payment")


def transaction_frequency_metrics(
    payments: DataFrame,
    rule: BurstRule = DEFAULT_BURST_RULE,
    carried: Sequence[str] = (),
    within: Sequence[str] = (),
    prepare: Callable[[DataFrame, Groups], DataFrame] | None = None,
    last_ties: Order = (),
    known_hot: KnownHotKeys | None = None,
) -> DataFrame:
    """Return each payment with its gap and flags for an unusually short gap, long gap or outlying amount.

    The baseline covers the buyer's full history, including later payments, so apply any period filter afterwards.
    The ``carried`` and ``within`` columns are passed through. The ``within`` columns must be functionally dependent
    on the buyer; input already partitioned by them is not reshuffled. ``prepare`` preprocesses the rows of both
    regular and hot buyers. ``last_ties`` is the final tie-breaker for payments with identical details.
    For ``known_hot`` see ``apply_per_group``.
    """
    passthrough_columns = [*carried, *within]

    def add_buyer_stats(df: DataFrame, buyers: Groups) -> DataFrame:
        df = prepare(df, buyers) if prepare else df
        gaps = _with_gaps(
            df.select(*PAYMENT_DETAIL_COLUMNS, *passthrough_columns), buyers, last_ties
        )
        return buyers.with_summary(gaps, {}, quartiles=[GAP, AMOUNT])

    metrics = apply_per_group(payments, [*within, BUYER], add_buyer_stats, known_hot)
    metrics = metrics.select(
        *PAYMENT_DETAIL_COLUMNS, *passthrough_columns, GAP, *_baseline_columns(rule)
    )
    return metrics.select(
        *PAYMENT_DETAIL_COLUMNS, GAP, *rule.flags(), *passthrough_columns
    )


def prefilter_active_buyers(payments: DataFrame, is_recent: Column) -> DataFrame:
    """Keep only the histories of buyers with a recent payment, or all rows if those buyers cannot be broadcast.

    Buyers are matched by hash, which is compact and null-safe. A collision only retains an extra buyer's history.
    """
    buyer_hash = xxhash64(BUYER)
    active_buyers = Lookup.of(
        payments.where(is_recent).select(buyer_hash.alias("active")).distinct(),
        "active",
    )
    return (
        payments.where(buyer_hash.isin(broadcast(active_buyers.table)))
        if active_buyers.fits_broadcast
        else payments
    )


def is_suspicious() -> Column:
    """Return whether a frequency metrics row is flagged for both amount and timing."""
    return (col("burst_amount") == 1) & (
        (col("burst_activity") == 1) | (col("unusual_gap") == 1)
    )


def with_previous_payment(
    payments: DataFrame, buyers: Groups, last_ties: Order = ()
) -> DataFrame:
    """Add ``previous_payment``, the creation time of the buyer's previous payment."""
    tie_breakers = [asc_nulls_last(column) for column in (PAYMENT_ID, SELLER, AMOUNT)]
    return buyers.with_previous(
        payments, CREATED_AT, [*tie_breakers, *last_ties], "previous_payment"
    )


def gap_since(previous_time: Column) -> Column:
    """Return the seconds from ``previous_time`` to the payment, or 0 if either timestamp or the buyer is null."""
    return zeroifnull(
        when(has_buyer(), seconds_between(previous_time, col(CREATED_AT)))
    )


def _with_gaps(payments: DataFrame, buyers: Groups, last_ties: Order = ()) -> DataFrame:
    gap = gap_since(col("previous_payment")).alias(GAP)
    return with_previous_payment(payments, buyers, last_ties).select(
        *payments.columns, gap
    )


def _baseline_columns(rule: BurstRule) -> list[Column]:
    count = col("group_size")
    gap_quartiles = col(f"{GAP}_quartiles")
    amount_quartiles = col(f"{AMOUNT}_quartiles")
    has_short_history = count < rule.min_payments
    return [
        count.alias("transaction_count"),
        when(has_short_history, 0.0)
        .otherwise(gap_quartiles[1])
        .alias("median_time_diff"),
        when(has_short_history, 0.0)
        .otherwise(interquartile_range(gap_quartiles))
        .alias("iqr_time_diff"),
        amount_quartiles[1].alias("median_amount"),
        interquartile_range(amount_quartiles).alias("iqr_amount"),
    ]
