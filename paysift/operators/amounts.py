"""Distribution statistics for payment amounts, overall and for selected days. All quantiles are exact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    when,
)

from paysift.columns import AMOUNT, CREATED_AT, DATE, PAYMENT_DETAIL_COLUMNS, UPDATED_AT
from paysift.functions.clock import truncate_to_day, is_on_date
from paysift.functions.numeric import IQR_MULTIPLIER, iqr_bounds
from paysift.operators.frames import create_literal_df, scalar_aggregate
from paysift.skew.distribution import Aggregates, Distribution
from paysift.skew.groups import Groups, apply_per_group
from paysift.skew.joins import join_hot_key_table

TOP_QUANTILE = 0.99

AMOUNT_QUARTILES = f"{AMOUNT}_quartiles"
_QUARTILE_NAMES = ("q1_amount", "median_amount", "q3_amount")


def amount_summary(payments: DataFrame) -> DataFrame:
    """Summarise amounts: count, mean, sample standard deviation, quartiles, and min and max with their counts."""
    amounts = Distribution(payments.select(AMOUNT))
    min_max = scalar_aggregate(amounts.rows, array(F.min(AMOUNT), F.max(AMOUNT)))
    counts = {
        "min_count": count_if(col(AMOUNT) == min_max[0]),
        "max_count": count_if(col(AMOUNT) == min_max[1]),
    }
    return _summarise_amounts(amounts, counts)


def amount_box_stats(
    payments: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return box plot statistics: quartiles, whiskers (min and max within the IQR bounds) and outlier count."""
    amount = col(AMOUNT)
    quartiles = col(AMOUNT_QUARTILES)
    is_inlier = amount.between(*iqr_bounds(quartiles, iqr_multiplier))
    amounts = Distribution(payments.select(AMOUNT)).with_summary({}, quartiles=[AMOUNT])
    return amounts.agg(
        *(
            F.max(quartiles[index]).alias(name)
            for index, name in enumerate(_QUARTILE_NAMES)
        ),
        F.min(when(is_inlier, amount)).alias("lower_whisker"),
        F.max(when(is_inlier, amount)).alias("upper_whisker"),
        count_if(~is_inlier).alias("outlier_count"),
    )


def filter_above_quantile(
    payments: DataFrame, quantile: float = TOP_QUANTILE
) -> DataFrame:
    """Return payments strictly above the given amount quantile, adding its value as ``threshold_amount``.

    The threshold is a literal in the query plan, which enables predicate pushdown.
    """
    threshold = lit(
        Distribution(payments.select(AMOUNT)).quantile(AMOUNT, quantile)
    ).cast("double")
    return payments.where(col(AMOUNT) > threshold).withColumn(
        "threshold_amount", threshold
    )


def largest_transactions(
    payments: DataFrame, quantile: float = TOP_QUANTILE
) -> DataFrame:
    """Return payments strictly above the given amount quantile, with the threshold and their rank."""
    largest = filter_above_quantile(payments, quantile).select(
        *PAYMENT_DETAIL_COLUMNS, "threshold_amount"
    )
    return apply_per_group(largest, [], _with_amount_rank)


def day_transactions(payments: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Return payments on the given days, ranked by amount within each day. Null amounts are not ranked."""
    return apply_per_group(_filter_by_days(payments, days), [DATE], _with_amount_rank)


def day_summary(payments: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Summarise amounts and time ranges for each given day, to distinguish a single outlier from a general surge."""
    daily_distribution = Distribution(
        _filter_by_days(payments, days).select(DATE, AMOUNT, CREATED_AT, UPDATED_AT),
        [DATE],
    )
    time_aggregates = {
        "first_created": F.min(CREATED_AT),
        "last_created": F.max(CREATED_AT),
        "first_updated": F.min(UPDATED_AT),
        "last_updated": F.max(UPDATED_AT),
    }
    date_spine = create_literal_df(
        payments.sparkSession, zip(sorted(set(days))), f"{DATE} date"
    )
    return join_hot_key_table(
        date_spine, _summarise_amounts(daily_distribution, time_aggregates), [DATE]
    ).fillna({"amount_count": 0})


def _summarise_amounts(
    amounts: Distribution, extra_aggregates: Aggregates
) -> DataFrame:
    leading_aggregates = {
        "amount_count": count(AMOUNT),
        "mean_amount": avg(AMOUNT),
        "stddev_amount": stddev_samp(AMOUNT),
        "min_amount": F.min(AMOUNT),
    }
    trailing_aggregates = {"max_amount": F.max(AMOUNT), **extra_aggregates}
    quartiles = (
        col(AMOUNT_QUARTILES)[index].alias(name)
        for index, name in enumerate(_QUARTILE_NAMES)
    )
    summary = amounts.summary(
        leading_aggregates | trailing_aggregates, quartiles=[AMOUNT]
    )
    return summary.select(
        *amounts.keys, *leading_aggregates, *quartiles, *trailing_aggregates
    )


def _with_amount_rank(payments: DataFrame, groups: Groups) -> DataFrame:
    return groups.with_rank(payments, AMOUNT, "amount_rank")


def _filter_by_days(payments: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    if not days:
        raise ValueError("Name at least one day.")
    created_at = col(CREATED_AT)
    filtered = payments.where(
        reduce(or_, (is_on_date(created_at, day) for day in days))
    )
    return filtered.select(truncate_to_day(created_at).alias(DATE), "*")
