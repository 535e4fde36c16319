"""Fraud detection rules based on amounts, timing and flagged counterparties.

``metrics`` is the output of ``paysift.operators.behaviour.transaction_frequency_metrics``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    rint,
    stack,
    struct,
    when,
)

from paysift.columns import (
    AMOUNT,
    CREATED_AT,
    DATE,
    PAIR_KEYS,
    PAYMENT_DETAIL_COLUMNS,
    PAYMENT_ID,
    UPDATED_AT,
)
from paysift.functions.clock import (
    SECONDS_PER_DAY,
    truncate_to_day,
    truncate_to_hour,
    format_hour_range,
    whole_days_between,
)
from paysift.functions.numeric import IQR_MULTIPLIER, as_flag, iqr_bounds
from paysift.functions.payments import (
    OFFICE_HOURS,
    has_both_parties,
    is_off_hours,
    self_payment_flag,
)
from paysift.operators.amounts import (
    AMOUNT_QUARTILES,
    TOP_QUANTILE,
    filter_above_quantile,
)
from paysift.operators.behaviour import GAP, is_suspicious
from paysift.operators.parties import (
    PARTY_FLAGS,
    has_flagged_party,
    has_fraud_party,
    prefilter_flagged,
    with_party_flags,
    with_positive_party_flags,
)
from paysift.skew.groups import Groups, KnownHotKeys, apply_per_group
from paysift.sources.workspace import checkpoint

# Minimum number of payments within an hour that counts as a burst.
BURST_PAYMENT_THRESHOLD = 12


def pair_amount_outliers(
    payments: DataFrame, width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return payments whose amount is outside the IQR bounds of their buyer-seller pair.

    The bounds are rounded half to even and the lower bound is clamped at 0. Amounts are compared with the
    rounded bounds, so a pair's only payment is an outlier if its amount is not a whole number.
    """

    def with_quartiles(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_summary(
            df.select(*PAIR_KEYS, AMOUNT), {}, quartiles=[AMOUNT]
        )

    lower, upper = iqr_bounds(col(AMOUNT_QUARTILES), width)
    valid_payments = payments.where(has_both_parties() & col(AMOUNT).isNotNull())
    with_bounds = apply_per_group(valid_payments, PAIR_KEYS, with_quartiles).select(
        *PAIR_KEYS,
        AMOUNT,
        greatest(lit(0.0), rint(lower)).alias("lower_bound"),
        rint(upper).alias("upper_bound"),
    )
    return with_bounds.where(
        ~col(AMOUNT).between(col("lower_bound"), col("upper_bound"))
    )


def pair_relationship_stats(
    payments: DataFrame,
    width: float = IQR_MULTIPLIER,
    known_hot: KnownHotKeys | None = None,
) -> DataFrame:
    """Return each pair's payment count, maximum amount, upper IQR bound and count above the unrounded bound.

    See ``apply_per_group`` for ``known_hot``.
    """
    _, upper_bound = iqr_bounds(col(AMOUNT_QUARTILES), width)

    def aggregate_pair_stats(df: DataFrame, groups: Groups) -> DataFrame:
        with_quartiles = groups.with_summary(
            df.select(*PAIR_KEYS, AMOUNT), {}, quartiles=[AMOUNT]
        )
        return with_quartiles.groupBy(*PAIR_KEYS).agg(
            self_payment_flag(),
            count("*").alias("transaction_count"),
            rint(F.max(AMOUNT)).alias("max_amount"),
            rint(F.max(upper_bound)).alias("upper_bound"),
            count_if(col(AMOUNT) > upper_bound).alias("count_above_upperbound"),
        )

    return apply_per_group(
        payments.where(has_both_parties()), PAIR_KEYS, aggregate_pair_stats, known_hot
    )


def off_hours_traffic(
    payments: DataFrame, office_hours: tuple[int, int] = OFFICE_HOURS
) -> DataFrame:
    """Return the platform-wide payment count and total amount for each clock hour outside office hours."""
    by_hour = payments.where(is_off_hours(office_hours)).groupBy(
        truncate_to_hour(col(CREATED_AT)).alias("hour_start")
    )
    return by_hour.agg(
        count("*").alias("transaction_frequency"), F.sum(AMOUNT).alias("total_amount")
    )


def off_hours_bursts(
    payments: DataFrame,
    office_hours: tuple[int, int] = OFFICE_HOURS,
    min_count: int = BURST_PAYMENT_THRESHOLD,
) -> DataFrame:
    """Return the clock hours outside office hours that have at least ``min_count`` payments."""
    hour_start = col("hour_start")
    bursts = off_hours_traffic(payments, office_hours).where(
        col("transaction_frequency") >= min_count
    )
    return bursts.select(
        truncate_to_day(hour_start).alias(DATE),
        format_hour_range(hour_start).alias("time_range"),
        "transaction_frequency",
    )


def off_hours_profile(
    payments: DataFrame,
    office_hours: tuple[int, int] = OFFICE_HOURS,
    min_count: int = BURST_PAYMENT_THRESHOLD,
) -> DataFrame:
    """Return the mean burst size per hour of day, rounded half up. Days with no burst in that hour are excluded."""
    avg_burst_size = F.round(avg("transaction_frequency")).cast("long")
    bursts = off_hours_bursts(payments, office_hours, min_count)
    return bursts.groupBy("time_range").agg(
        avg_burst_size.alias("avg_daily_transaction_frequency")
    )


def high_value_off_hours(
    payments: DataFrame,
    companies: DataFrame,
    quantile: float = TOP_QUANTILE,
    office_hours: tuple[int, int] = OFFICE_HOURS,
) -> DataFrame:
    """Return off-hours payments whose amount exceeds the given quantile, computed over all payments."""
    high_value = filter_above_quantile(payments, quantile).where(
        is_off_hours(office_hours)
    )
    return with_positive_party_flags(
        high_value.select(*PAYMENT_DETAIL_COLUMNS), companies
    ).select(
        *PAYMENT_DETAIL_COLUMNS,
        self_payment_flag(),
        as_flag(has_flagged_party()).alias("is_flagged"),
    )


def rapid_repeat_pairs(
    payments: DataFrame,
    span: dt.timedelta = dt.timedelta(hours=1),
    min_count: int = BURST_PAYMENT_THRESHOLD,
) -> DataFrame:
    """Return pairs with at least ``min_count`` payments in any time window of length ``span``.

    A sliding window aggregate would recount every frame, which is quadratic in a dense burst. This uses a
    sweep line over the window start instead: each payment emits +1 once it is less than ``span`` ahead and -1
    at its own timestamp. The running total just before the -1 is the count of the window starting at that payment.
    """
    created_at = col(CREATED_AT)
    delta = col("step")
    entry_time = created_at - (span - dt.timedelta(microseconds=1))
    events = stack(lit(2), entry_time, lit(1), created_at, lit(-1)).alias(
        "start", "step"
    )

    def find_peak_windows(df: DataFrame, groups: Groups) -> DataFrame:
        order_by = ["start", delta.desc(), PAYMENT_ID]
        running_totals = groups.with_total_before(
            df.select(*PAIR_KEYS, PAYMENT_ID, events), order_by, delta, "size"
        )
        window_counts = running_totals.where(delta == -1)
        return window_counts.groupBy(*PAIR_KEYS).agg(
            F.max("size").alias("peak_count"),
            F.min(struct(-col("size"), "start"))["start"].alias("peak_start"),
            count("*").alias("transaction_count"),
        )

    return apply_per_group(
        payments.where(has_both_parties()), PAIR_KEYS, find_peak_windows
    ).where(col("peak_count") >= min_count)


def flagged_connections(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the volume, date range and flags of each pair with a fraud-flagged or blacklisted party."""
    first_payment_at = F.min(CREATED_AT)
    last_payment_at = F.max(CREATED_AT)
    candidates = prefilter_flagged(payments, companies)
    pair_stats = candidates.groupBy(*PAIR_KEYS).agg(
        self_payment_flag(),
        count("*").alias("total_transactions"),
        F.sum(AMOUNT).alias("total_amount"),
        first_payment_at.alias("first_transaction"),
        last_payment_at.alias("last_transaction"),
        whole_days_between(first_payment_at, last_payment_at).alias(
            "first_to_last_transaction_days"
        ),
    )
    return with_party_flags(pair_stats, companies, before_shuffle=checkpoint).where(
        has_flagged_party()
    )


def flagged_user_transactions(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Return all payments made or received by a fraud-flagged or blacklisted company."""
    candidates = prefilter_flagged(payments, companies).drop(UPDATED_AT)
    flagged = with_party_flags(candidates, companies).where(has_flagged_party())
    return flagged.select(*candidates.columns, *PARTY_FLAGS, self_payment_flag())


def suspicious_pairs(metrics: DataFrame) -> DataFrame:
    """Return the count and rounded total, per pair, of payments that are anomalous in both amount and timing."""
    return (
        metrics.where(is_suspicious())
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("suspicious_transaction_freq"),
            rint(F.sum(AMOUNT)).alias("total_transaction_amount"),
        )
    )


def diff_suspicious_pairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``suspicious_pairs`` snapshots and label each pair ``new``, ``withdrawn`` or ``kept``."""
    before_pairs, after_pairs = (
        snapshot.select(
            struct(*PAIR_KEYS),
            "suspicious_transaction_freq",
            "total_transaction_amount",
        ).toDF("pair", f"freq_{suffix}", f"amount_{suffix}")
        for suffix, snapshot in {"before": before, "after": after}.items()
    )
    change_kind = (
        when(col("freq_before") == 0, "new")
        .when(col("freq_after") == 0, "withdrawn")
        .otherwise("kept")
    )
    count_columns = ["freq_before", "freq_after"]
    joined = before_pairs.join(after_pairs, "pair", "full").fillna(0, count_columns)
    return joined.select(
        "pair.*",
        *count_columns,
        "amount_before",
        "amount_after",
        change_kind.alias("change_kind"),
    )


def fraud_after_dormancy(
    metrics: DataFrame, companies: DataFrame, idle_days: float = 30
) -> DataFrame:
    """Return payments that reactivate a dormant buyer and have an anomalous amount or a fraud-flagged party."""
    gap_days = col(GAP) / SECONDS_PER_DAY
    reactivations = metrics.where(gap_days >= idle_days).select(
        *PAYMENT_DETAIL_COLUMNS, gap_days.alias("idle_days"), "burst_amount"
    )
    with_flags = with_positive_party_flags(
        reactivations, companies, before_shuffle=checkpoint
    )
    suspicious = with_flags.where((col("burst_amount") == 1) | has_fraud_party())
    return suspicious.select(
        *reactivations.columns, as_flag(has_fraud_party()).alias("has_fraud_party")
    )
