"""Calendar and cyclical features derived from a wall-clock timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, date_sub, dayofmonth, sin

from curbcast.functions.clock import to_date
from curbcast.functions.numeric import snap_to_zero
from curbcast.settings import HOURS_PER_DAY

DAYS_PER_WEEK = 7
SATURDAY = 5


def is_weekend(time_col: str) -> Column:
    """Return whether `time_col` falls on a Saturday or Sunday."""
    return F.weekday(time_col) >= SATURDAY


def hour_of_week(time_col: str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(time_col) * HOURS_PER_DAY + F.hour(time_col)


def weekday_and_hour(time_col: str) -> list[Column]:
    """Return the grouping columns `day_of_week` (Monday is 0) and `hour`."""
    return [F.weekday(time_col).alias("day_of_week"), F.hour(time_col).alias("hour")]


def week_start(time_col: str) -> Column:
    """Return the Monday on or before `time_col`."""
    return date_sub(to_date(time_col), F.weekday(time_col))


def cyclical_encoding(position: Column, cycle_length: int) -> tuple[Column, Column]:
    """Encode a position as sine and cosine, so the start and end of the cycle are adjacent."""
    angle = position * math.tau / cycle_length
    return snap_to_zero(sin(angle), 1e-12), snap_to_zero(cos(angle), 1e-12)


def calendar_features(time_col: str) -> dict[str, Column]:
    """Return the eight features derived from the timestamp alone, in schema order."""
    hour = F.hour(time_col)
    weekday = F.weekday(time_col)
    hour_sin, hour_cos = cyclical_encoding(hour, HOURS_PER_DAY)
    day_sin, day_cos = cyclical_encoding(weekday, DAYS_PER_WEEK)
    return {
        "hour": hour,
        "day_of_week": weekday,
        "day_of_month": dayofmonth(time_col),
        "is_weekend": is_weekend(time_col).cast("tinyint"),
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "day_sin": day_sin,
        "day_cos": day_cos,
    }
