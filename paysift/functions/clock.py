"""Date and time arithmetic on timezone-naive timestamps.

Payment timestamps have no time zone. Spark's ``timestamp_diff``, ``date_trunc`` and ``unix_seconds`` would interpret
them in the session time zone and shift any that fall in a daylight saving gap, so this module avoids those functions.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    extract,
    format_string,
    hour,
    lit,
    make_dt_interval,
    trunc,
)

SECONDS_PER_DAY = 86_400
PERIODS = ("day", "week", "month")

_EPOCH = dt.date(1970, 1, 1)


def start_of_day(day: dt.date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods, e.g. 0 from 23:00 to 01:00 the next day."""
    return extract(lit("DAY"), end - start)


def epoch_seconds(ts: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00, rounded down."""
    # The cast truncates towards zero, so measure from the minimum date to make it always round down.
    return (ts - start_of_day(dt.date.min)).cast("long") - (
        _EPOCH - dt.date.min
    ).days * SECONDS_PER_DAY


def truncate_to_day(ts: Column) -> Column:
    """Truncate a timestamp to its date."""
    return ts.cast("date")


def truncate_to_month(ts: Column) -> Column:
    """Truncate a timestamp to the first day of its month, a cheaper grouping key than a formatted string."""
    return trunc(truncate_to_day(ts), "month")


def period_start(ts: Column, period: str) -> Column:
    """Return the start date of the day, week or month containing ``ts``. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"Expected one of {PERIODS}, got {period!r}.")
    return (
        truncate_to_day(ts) if period == "day" else trunc(truncate_to_day(ts), period)
    )


def format_month(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(day, "yyyy-MM")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def format_hour_range(ts: Column) -> Column:
    """Format the hour containing ``ts`` as a range, e.g. ``23:00 - 00:00``."""
    return format_string("%02d:00 - %02d:00", hour(ts), (hour(ts) + 1) % 24)


def is_on_date(ts: Column, day: dt.date) -> Column:
    """Check whether ``ts`` falls on ``day``, using a range predicate so Parquet scans can skip row groups."""
    return (ts >= start_of_day(day)) & (ts < start_of_day(day + dt.timedelta(days=1)))


def is_in_months(ts: Column, month_starts: Sequence[dt.date]) -> Column:
    """Check whether ``ts`` falls in one of the given months, with a bounding range for Parquet predicate pushdown."""
    end = (max(month_starts) + dt.timedelta(days=31)).replace(day=1)
    return (
        (ts >= start_of_day(min(month_starts)))
        & (ts < start_of_day(end))
        & truncate_to_month(ts).isin(list(month_starts))
    )


def parse_month(month: str) -> dt.date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"Expected a month as YYYY-MM, got {month!r}.")
    return dt.date.fromisoformat(f"{month}-01")
