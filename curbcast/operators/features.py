"""Model features computed only from past values of a series.

Offsets are row-based, so they equal hours only on a gap-free panel. Windows are partitioned by key:
a series has at most one row per hour, so the time range bounds its size, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    when,
)

from curbcast.columns import COUNT_COL, FEATURES, MODEL_INPUTS, TIME_COL, ZONE_COL
from curbcast.functions.calendar import calendar_features
from curbcast.functions.clock import is_before, to_epoch_hour
from curbcast.settings import DEMAND, HOUR, TEST_START, SeriesSpec

# Lag offsets and rolling window sizes, in rows.
LAGS = (1, 24, 168)
ROLLING_WINDOWS = (24, 168)
HISTORY_ROWS = max(*LAGS, *ROLLING_WINDOWS)

HOUR_NUMBER = "_hour_number"
_TOTAL, _KNOWN = "_total", "_known"


def lag_name(rows: int) -> str:
    """Return the column name for a lag of `rows` rows."""
    return "lag_1_hour" if rows == 1 else f"lag_{rows}_hours"


def rolling_name(rows: int) -> str:
    """Return the column name for the rolling mean over the preceding `rows` rows."""
    return f"rolling_mean_{rows}_hours"


def series_window(series: SeriesSpec = DEMAND) -> WindowSpec:
    """Return a window partitioned by series key and ordered by ascending time."""
    return Window.partitionBy(series.key).orderBy(series.time)


def lag_value(rows: int, series: SeriesSpec = DEMAND) -> Column:
    """Return the series value lagged by `rows` rows."""
    return lag(series.value, rows).over(series_window(series)).cast("double")


def with_hour_number(demand: DataFrame) -> DataFrame:
    """Add the epoch hour as `HOUR_NUMBER`, which `count_hours_ago` requires."""
    return demand.withColumn(HOUR_NUMBER, to_epoch_hour(TIME_COL))


def count_hours_ago(hours: int) -> Column:
    """Return the zone's count `hours` clock hours (not rows) earlier; null if that row is missing."""
    lag_window = (
        Window.partitionBy(ZONE_COL).orderBy(HOUR_NUMBER).rangeBetween(-hours, -hours)
    )
    return F.max(COUNT_COL).over(lag_window)


def with_trailing_aggregates(
    panel: DataFrame, columns: dict[str, Column], series: SeriesSpec = DEMAND
) -> DataFrame:
    """Add `columns`, which may use `trailing_sum` and `trailing_count`.

    Both are differences of two running totals, which are exact for counts and cost the same for
    any window size. A sliding frame would re-aggregate the entire frame for every row.
    """
    preceding_window = series_window(series).rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        _TOTAL: coalesce(F.sum(series.value).over(preceding_window), lit(0)),
        _KNOWN: count(series.value).over(preceding_window),
    }
    return panel.withColumns(running_totals).withColumns(columns).drop(*running_totals)


def trailing_sum(rows: int | None = None, series: SeriesSpec = DEMAND) -> Column:
    """Sum the non-null values in the preceding `rows` rows, or in all preceding rows if None."""
    return _running_total_diff(_TOTAL, rows, series)


def trailing_count(rows: int | None = None, series: SeriesSpec = DEMAND) -> Column:
    """Count the non-null values in the preceding `rows` rows, or in all preceding rows if None."""
    return _running_total_diff(_KNOWN, rows, series)


def _running_total_diff(total_col: str, rows: int | None, series: SeriesSpec) -> Column:
    if rows is None:
        return col(total_col)
    return col(total_col) - lag(total_col, rows, 0).over(series_window(series))


def with_history_features(
    panel: DataFrame,
    series: SeriesSpec = DEMAND,
    lags: Sequence[int] = LAGS,
    spans: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add lags and rolling means. Means exclude the current row and are null for incomplete windows."""
    columns = {lag_name(rows): lag_value(rows, series) for rows in lags}
    for rows in spans:
        is_complete = trailing_count(rows, series) == rows
        columns[rolling_name(rows)] = when(
            is_complete, trailing_sum(rows, series) / rows
        )
    return with_trailing_aggregates(panel, columns, series)


def has_full_history(series: SeriesSpec = DEMAND) -> Column:
    """Check that a row's value and features are all non-null. Use after `with_history_features`."""
    return isnotnull(series.value) & isnotnull(rolling_name(HISTORY_ROWS))


def history_features(panel: DataFrame, series: SeriesSpec = DEMAND) -> DataFrame:
    """Add lags and rolling means, keeping only complete rows.

    Drops the first 168 rows of each series, and any row with a null in an input column or among
    the preceding 168 values.
    """
    complete = with_history_features(panel, series).filter(has_full_history(series))
    return complete.dropna(subset=panel.columns)


def with_calendar_features(rows: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Add the calendar and cyclical features."""
    return rows.withColumns(calendar_features(time_col))


def model_features(panel: DataFrame, series: SeriesSpec = DEMAND) -> DataFrame:
    """Build the feature table: panel columns, then calendar, cyclical, lag and rolling features."""
    features = with_calendar_features(history_features(panel, series), series.time)
    return features.select(*panel.columns, *FEATURES)


def recent_history(panel: DataFrame, series: SeriesSpec = DEMAND) -> DataFrame:
    """Return the latest 168 rows per key, ranked by recency in `age` (1 is the latest).

    Future features need no older rows. Tasks keep only the latest rows per key before the shuffle,
    so a long history costs a scan but no more network traffic than a short one.
    """
    recency_window = Window.partitionBy(series.key).orderBy(desc(series.time))
    ranked = panel.withColumn("age", row_number().over(recency_window))
    return ranked.filter(col("age") <= HISTORY_ROWS)


def build_next_hour_features(
    panel: DataFrame, series: SeriesSpec = DEMAND
) -> DataFrame:
    """Build features for the hour after each key's last row, if its last 168 values are non-null."""
    age, value = col("age"), col(series.value)
    history_aggs = {lag_name(rows): avg(when(age == rows, value)) for rows in LAGS}
    history_aggs |= {
        rolling_name(rows): avg(when(age <= rows, value)) for rows in ROLLING_WINDOWS
    }
    next_hour = (
        recent_history(panel, series)
        .groupBy(series.key)
        .agg(
            (F.max(series.time) + HOUR).alias(series.time),
            count(value).alias(_KNOWN),
            *(column.alias(name) for name, column in history_aggs.items()),
        )
        .filter(col(_KNOWN) == HISTORY_ROWS)
    )
    return with_calendar_features(next_hour, series.time).select(
        series.key, series.time, *FEATURES
    )


def time_split(
    rows: DataFrame, cutoff: date = TEST_START, time_col: str = TIME_COL
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a train set (before `cutoff`) and a test set (on or after it).

    Split after computing features, so that test rows use the actual counts of the preceding hours:
    the evaluation is a one-hour-ahead forecast.
    """
    is_train = is_before(time_col, cutoff)
    return rows.filter(is_train), rows.filter(~is_train)


def history_until(
    panel: DataFrame, cutoff: date = TEST_START, time_col: str = TIME_COL
) -> DataFrame:
    """Filter to the rows needed to compute features before `cutoff`.

    This includes null timestamps, which sort first. Spark can't push a time predicate below the
    windows, so without this filter later rows would be shuffled and sorted unnecessarily.
    """
    return panel.filter(is_before(time_col, cutoff) | isnull(time_col))


def design_matrix(
    features: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Select the timestamp, the model inputs in order, and the label."""
    return features.select(TIME_COL, *input_cols, COUNT_COL)
