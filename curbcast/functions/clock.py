"""Wall-clock (`timestamp_ntz`) arithmetic that is independent of the session time zone.

`date_trunc`, `timestampdiff` and datetime literals all convert to a time-zone-aware timestamp,
which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, window

from curbcast.settings import EPOCH, HOUR, HOURS_PER_DAY, Period


def _timestamp_ntz_sql(timestamp: date | datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp}'"


def timestamp_ntz_lit(timestamp: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return expr(_timestamp_ntz_sql(timestamp))


def is_before(time_col: str, cutoff: date | datetime) -> Column:
    """Return whether `time_col` is earlier than `cutoff`."""
    return expr(f"`{time_col}` < {_timestamp_ntz_sql(cutoff)}")


def in_period(time_col: str, period: Period) -> Column:
    """Return whether `time_col` is within the period (start inclusive, end exclusive)."""
    return expr(
        f"`{time_col}` >= {_timestamp_ntz_sql(period.start)} AND `{time_col}` < {_timestamp_ntz_sql(period.end)}"
    )


def to_date(time_col: str) -> Column:
    """Return the date part of `time_col`."""
    return expr(f"date(`{time_col}`)")


def to_epoch_hour(time_col: str) -> Column:
    """Return whole wall-clock hours since the epoch. Consecutive hours get consecutive values."""
    return expr(f"unix_date(date(`{time_col}`)) * {HOURS_PER_DAY} + hour(`{time_col}`)")


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a `to_epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_ntz_lit(EPOCH) + lit(HOUR) * epoch_hour


def floor_hour(time_col: str) -> Column:
    """Truncate `time_col` to the hour."""
    return from_epoch_hour(to_epoch_hour(time_col))


def slot_index(time_col: str, period: Period) -> Column:
    """Return the zero-based slot index of `time_col`, which must be within the period."""
    return call_function(
        "div", col(time_col) - timestamp_ntz_lit(period.start), lit(period.step)
    )


def slot_start(index: Column, period: Period) -> Column:
    """Return the start timestamp of the period's slot at `index`."""
    return timestamp_ntz_lit(period.start) + lit(period.step) * index


def time_window(
    time_col: str, length: timedelta, slide: timedelta | None = None
) -> Column:
    """Return a tumbling or sliding window for batch or streaming aggregations."""
    durations = (
        f"{int(interval.total_seconds())} seconds"
        for interval in (length, slide or length)
    )
    return window(time_col, *durations)
