"""Lightweight models fitted independently for each zone.

Spark groups the rows by zone and NumPy fits each group. A group has at most one row per hour,
about 9,000 a year, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from curbcast.columns import (
    KEY_COLS,
    COUNT_COL,
    HISTORY_FEATURES,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.functions.calendar import hour_of_week
from curbcast.functions.clock import is_before
from curbcast.functions.numeric import clip_negative, snap_to_zero
from curbcast.session import repartition_by_keys
from curbcast.settings import HOURS_PER_WEEK, TEST_START

_PASSTHROUGH_COLS = [*KEY_COLS, COUNT_COL]


def _forecast_each_zone(
    df: DataFrame,
    cutoff: date,
    min_rows: int,
    output_col: str,
    forecast_fn: Callable[[pa.Table, np.ndarray], np.ndarray],
) -> DataFrame:
    """Forecast rows from `cutoff` on into `output_col`, skipping zones with too few training rows.

    `forecast_fn` receives a zone's rows in time order and a mask of those before the cutoff. It
    returns a value for every row.
    """

    def forecast_zone(series: pa.Table) -> pa.Table:
        series = series.sort_by(TIME_COL)
        is_train = series["is_early"].to_numpy()
        can_fit = is_train.sum() >= max(min_rows, 1)
        predictions = (
            forecast_fn(series, is_train) if can_fit else np.zeros(len(series))
        )
        return (
            series.select(_PASSTHROUGH_COLS)
            .append_column(output_col, [predictions])
            .filter(~is_train & can_fit)
        )

    schema = df.select(_PASSTHROUGH_COLS).schema.add(output_col, "double")
    flagged_df = df.withColumn("is_early", is_before(TIME_COL, cutoff))
    forecast_df = flagged_df.groupBy(ZONE_COL).applyInArrow(forecast_zone, schema)
    return forecast_df.withColumn(
        output_col, snap_to_zero(clip_negative(col(output_col)), 1e-8)
    )


def smoothing_forecast(
    demand: DataFrame,
    cutoff: date = TEST_START,
    level_rate: float = 0.2,
    season_rate: float = 0.1,
    min_rows: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast one hour ahead by exponential smoothing with additive hour-of-week seasonality.

    The level and seasonal offsets are initialized from the means before `cutoff`. After each
    observed count is forecast, they are updated by a fraction of its error.
    """

    def smooth(series: pa.Table, is_train: np.ndarray) -> np.ndarray:
        counts = series[COUNT_COL].to_numpy().astype(float)
        hours = series["week_hour"].to_numpy()
        level = float(counts[is_train].mean())
        sample_sizes = np.bincount(hours[is_train], minlength=HOURS_PER_WEEK)
        residual_sums = np.bincount(
            hours[is_train], counts[is_train] - level, HOURS_PER_WEEK
        )
        seasonal_offsets = (residual_sums / np.maximum(sample_sizes, 1)).tolist()
        forecasts = []
        for count, hour in zip(counts.tolist(), hours.tolist(), strict=True):
            forecasts.append(level + seasonal_offsets[hour])
            error = count - forecasts[-1]
            level += level_rate * error
            seasonal_offsets[hour] += season_rate * error
        return np.array(forecasts)

    observed_df = demand.filter(isnotnull(COUNT_COL)).select(
        *_PASSTHROUGH_COLS, hour_of_week(TIME_COL).alias("week_hour")
    )
    return _forecast_each_zone(
        repartition_by_keys(observed_df, ZONE_COL),
        cutoff,
        min_rows,
        "smoothed_prediction",
        smooth,
    )


def ridge_forecast(
    features: DataFrame,
    cutoff: date = TEST_START,
    feature_cols: Sequence[str] = HISTORY_FEATURES,
    penalty: float = 1.0,
    min_rows: int = 48,
) -> DataFrame:
    """Forecast by per-zone ridge regression on unscaled `feature_cols`, trained before `cutoff`.

    The L2 penalty excludes the intercept and guarantees a unique solution even when a feature
    is constant.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive")

    def fit_predict(series: pa.Table, is_train: np.ndarray) -> np.ndarray:
        design = np.column_stack(
            [series[name].to_numpy() for name in feature_cols]
        ).astype(float)
        design -= design[is_train].mean(axis=0)
        counts = series[COUNT_COL].to_numpy()[is_train]
        # Apply the penalty as extra rows, which is numerically stable for collinear features.
        augmented_design = np.vstack(
            [design[is_train], np.sqrt(penalty) * np.eye(len(feature_cols))]
        )
        targets = np.concatenate([counts - counts.mean(), np.zeros(len(feature_cols))])
        weights, *_ = np.linalg.lstsq(augmented_design, targets, rcond=None)
        return counts.mean() + design @ weights

    return _forecast_each_zone(
        features.select(*_PASSTHROUGH_COLS, *feature_cols),
        cutoff,
        min_rows,
        MODEL_PREDICTION_COL,
        fit_predict,
    )
