"""Recursive multi-step forecasting with the one-hour-ahead model."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    element_at,
    get,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    KEY_COLS,
    COUNT_COL,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.functions.calendar import calendar_features
from curbcast.functions.clock import in_period, slot_start, timestamp_ntz_lit
from curbcast.functions.numeric import array_sum
from curbcast.models.boosting import DemandModel
from curbcast.operators.features import (
    HISTORY_ROWS,
    LAGS,
    ROLLING_WINDOWS,
    lag_name,
    rolling_name,
)
from curbcast.session import materialize
from curbcast.settings import HOUR, HOURS_PER_DAY, HOURS_PER_WEEK, Period

_STEPS_PER_CHECKPOINT = 6


def recursive_forecast(
    model: DemandModel,
    demand: DataFrame,
    origin: datetime | None = None,
    steps: int = HOURS_PER_DAY,
) -> DataFrame:
    """Forecast `steps` hours from `origin` (default: model cutoff), reusing forecasts as history.

    Zones need a non-null count in each of the preceding 168 hours. Each zone is one row with its
    history in an array, so all steps are narrow transformations of the same partitions. The
    actual counts are joined only at the end, for comparison.
    """
    if not 1 <= steps <= HOURS_PER_WEEK:
        raise ValueError(
            f"Steps must be from 1 to {HOURS_PER_WEEK}, the reach of the baseline"
        )
    origin = origin or datetime.combine(model.cutoff, time())
    forecast_period = Period(origin, origin + steps * HOUR)
    series = _append_forecasts(_build_history_arrays(demand, origin), model, steps)

    offset = col("offset")
    exploded_forecasts = posexplode(F.slice("counts", -steps, steps)).alias(
        "offset", MODEL_PREDICTION_COL
    )
    forecast_df = series.select(ZONE_COL, "counts", exploded_forecasts).select(
        ZONE_COL,
        (offset + 1).alias("step"),
        slot_start(offset, forecast_period).alias(TIME_COL),
        get("counts", offset + HISTORY_ROWS - HOURS_PER_WEEK).alias(
            BASELINE_PREDICTION_COL
        ),
        MODEL_PREDICTION_COL,
    )
    joined_df = forecast_df.join(
        demand.filter(in_period(TIME_COL, forecast_period)), list(KEY_COLS), "left"
    )
    return joined_df.select(
        ZONE_COL,
        "step",
        TIME_COL,
        COUNT_COL,
        BASELINE_PREDICTION_COL,
        MODEL_PREDICTION_COL,
    )


def _build_history_arrays(demand: DataFrame, origin: datetime) -> DataFrame:
    """Collect time-ordered `counts` for zones observed in all 168 hours before `origin`."""
    history_period = Period(origin - HISTORY_ROWS * HOUR, origin)
    sorted_history = sort_array(collect_list(struct(TIME_COL, COUNT_COL)))
    return (
        demand.filter(in_period(TIME_COL, history_period) & isnotnull(COUNT_COL))
        .groupBy(ZONE_COL)
        .agg(
            sorted_history[COUNT_COL].cast("array<double>").alias("counts"),
            timestamp_ntz_lit(origin).alias(TIME_COL),
        )
        .filter(F.size("counts") == HISTORY_ROWS)
    )


def _append_forecasts(series: DataFrame, model: DemandModel, steps: int) -> DataFrame:
    """Append the next hour's forecast to each zone's `counts`, repeating `steps` times."""
    feature_exprs = calendar_features(TIME_COL) | _history_features_from_array("counts")
    next_step_cols = [
        ZONE_COL,
        array_append("counts", col(MODEL_PREDICTION_COL)).alias("counts"),
        (col(TIME_COL) + HOUR).alias(TIME_COL),
    ]
    for step in range(1, steps + 1):
        series = model.predict(series.withColumns(feature_exprs)).select(next_step_cols)
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            series = materialize(series)
    return series


def _history_features_from_array(counts_col: str) -> dict[str, Column]:
    """Build the next hour's lag and rolling mean features from an array of counts."""
    lags = {lag_name(lag): element_at(counts_col, -lag) for lag in LAGS}
    means = {
        rolling_name(size): array_sum(F.slice(counts_col, -size, size)) / size
        for size in ROLLING_WINDOWS
    }
    return lags | means
