"""Poisson regression forecasts: point, quantile, multi-horizon and cold-start."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    last,
    least,
    lit,
    log2,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    KEY_COLS,
    COUNT_COL,
    HISTORY_FEATURES,
    MODEL_PREDICTION_COL,
    WEEKLY_LAG_COL,
)
from curbcast.functions.numeric import clip_negative
from curbcast.models.poisson import CountRegression
from curbcast.operators.features import (
    HISTORY_ROWS,
    series_window,
    lag_value,
    trailing_count,
    trailing_sum,
    time_split,
    with_calendar_features,
    with_trailing_aggregates,
)
from curbcast.session import materialize, run_concurrently
from curbcast.settings import HOURS_PER_DAY, HOURS_PER_WEEK, TEST_START

FORECAST_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Log2 buckets of the expected count. Residual quantiles are estimated per bucket.
_BANDS = range(-8, 32)
_MAX_COUNT = 2**31 - 1


def _fit_and_score_count_model(
    features: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Fit on the rows before `cutoff` and return the training and test predictions."""
    *recent_cols, weekly_mean_col = HISTORY_FEATURES
    features = materialize(features)
    train_df, _ = time_split(features, cutoff)
    expected = CountRegression(weekly_mean_col, recent_cols).fit(train_df)
    scored_df = features.select(
        *KEY_COLS,
        COUNT_COL,
        col(WEEKLY_LAG_COL).alias(BASELINE_PREDICTION_COL),
        expected.alias(MODEL_PREDICTION_COL),
    )
    return time_split(scored_df, cutoff)


def poisson_forecast(features: DataFrame, cutoff: date = TEST_START) -> DataFrame:
    """Return the expected count and weekly baseline for each feature row from `cutoff` on."""
    _, test_df = _fit_and_score_count_model(features, cutoff)
    return test_df


def quantile_forecast(
    features: DataFrame,
    cutoff: date = TEST_START,
    quantiles: Mapping[str, float] = FORECAST_QUANTILES,
) -> DataFrame:
    """Forecast integer count quantiles for each feature row from `cutoff` on.

    Real demand is overdispersed relative to a Poisson distribution, especially in busy hours.
    Quantiles of the Pearson residuals are therefore estimated from the training rows, per log2
    bucket of the expected count. Empty buckets fall back to the nearest populated one.
    """
    train_df, test_df = _fit_and_score_count_model(features, cutoff)
    expected = col(MODEL_PREDICTION_COL)
    bucket = greatest(least(floor(log2(expected)), lit(_BANDS[-1])), lit(_BANDS[0]))
    residual = (col(COUNT_COL) - expected) / sqrt(expected)
    quantiles_df = train_df.groupBy(bucket).agg(
        percentile_approx(residual, list(quantiles.values()))
    )
    bucket_quantiles = dict(quantiles_df.collect()) or {0: [0.0] * len(quantiles)}
    nearest_buckets = [
        min(bucket_quantiles, key=lambda b: (abs(b - target), b)) for target in _BANDS
    ]

    def predict_quantile(index: int) -> Column:
        lookup = lit(np.array([bucket_quantiles[b][index] for b in nearest_buckets]))
        residual_quantile = get(lookup, (bucket - _BANDS[0]).cast("int"))
        count = F.round(clip_negative(expected + residual_quantile * sqrt(expected)))
        return when(count > _MAX_COUNT, _MAX_COUNT).otherwise(count).cast("int")

    forecasts = (
        predict_quantile(index).alias(name) for index, name in enumerate(quantiles)
    )
    return test_df.select(*KEY_COLS, COUNT_COL, BASELINE_PREDICTION_COL, *forecasts)


def horizon_forecasts(
    demand: DataFrame, horizons: Sequence[int] = (1, 6, 24), cutoff: date = TEST_START
) -> DataFrame:
    """Forecast the test rows at each horizon, using counts lagged by at least that many rows."""
    if not all(1 <= horizon <= HOURS_PER_DAY for horizon in horizons):
        raise ValueError(f"Horizons must be from 1 to {HOURS_PER_DAY} hours")
    daily_lags = range(HOURS_PER_DAY, HOURS_PER_WEEK + 1, HOURS_PER_DAY)
    shared_features = {
        BASELINE_PREDICTION_COL: lag_value(HOURS_PER_WEEK),
        "same_hour_mean": sum(map(lag_value, daily_lags)) / len(daily_lags),
    }
    features_by_horizon = {horizon: _horizon_features(horizon) for horizon in horizons}
    is_complete = (trailing_count(HISTORY_ROWS) == HISTORY_ROWS) & isnotnull(COUNT_COL)
    columns = reduce(
        operator.or_,
        features_by_horizon.values(),
        shared_features | {"is_whole": is_complete},
    )
    features_df = with_calendar_features(
        materialize(with_trailing_aggregates(demand, columns).filter("is_whole"))
    )
    train_df, test_df = time_split(features_df, cutoff)

    def forecast_horizon(horizon: int) -> Column:
        level_col, *recent_cols = features_by_horizon[horizon]
        expected = CountRegression(level_col, [*recent_cols, *shared_features]).fit(
            train_df
        )
        return struct(
            lit(horizon).alias("horizon"),
            COUNT_COL,
            BASELINE_PREDICTION_COL,
            expected.alias(MODEL_PREDICTION_COL),
        )

    forecasts = run_concurrently(demand.sparkSession, forecast_horizon, horizons)
    return test_df.select(*KEY_COLS, inline(array(*forecasts)))


def _horizon_features(horizon: int) -> dict[str, Column]:
    """Build the features available `horizon` rows before each row, with the zone's level first."""
    gap_rows = horizon - 1
    gap_sum = trailing_sum(gap_rows)
    return {
        f"level_{horizon}": (trailing_sum(HISTORY_ROWS) - gap_sum)
        / (HISTORY_ROWS - gap_rows),
        f"day_mean_{horizon}": (trailing_sum(gap_rows + HOURS_PER_DAY) - gap_sum)
        / HOURS_PER_DAY,
        f"latest_{horizon}": lag_value(horizon),
        f"day_before_latest_{horizon}": lag_value(horizon + HOURS_PER_DAY),
    }


def short_history_forecast(demand: DataFrame, cutoff: date = TEST_START) -> DataFrame:
    """Forecast the rows from `cutoff` on that lack a full week of non-null history.

    Missing features fall back to the next best available, ending with the zone's last observed
    count, which is also the baseline. A single model is trained on all zones' non-null counts
    before `cutoff`; each zone's first hours provide the cold-start examples. If there is no
    training data, the forecast falls back to the baseline.
    """
    history_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    last_observed = coalesce(
        last(COUNT_COL, ignorenulls=True).over(history_window), lit(0)
    ).cast("double")

    def trailing_mean(window_size: int | None) -> Column:
        return try_divide(trailing_sum(window_size), trailing_count(window_size))

    recent_features = {
        "day_before": coalesce(lag_value(HOURS_PER_DAY), BASELINE_PREDICTION_COL),
        "week_before": coalesce(
            lag_value(HOURS_PER_WEEK), lag_value(HOURS_PER_DAY), BASELINE_PREDICTION_COL
        ),
        "day_mean": coalesce(trailing_mean(HOURS_PER_DAY), BASELINE_PREDICTION_COL),
    }
    history_stats = {
        "level": coalesce(
            trailing_mean(HISTORY_ROWS), trailing_mean(None), BASELINE_PREDICTION_COL
        ),
        "history_rows": trailing_count(),
        "is_new": (trailing_count() == 0).cast("int"),
        "is_short": trailing_count(HISTORY_ROWS) < HISTORY_ROWS,
    }
    features_df = with_trailing_aggregates(
        demand.withColumn(BASELINE_PREDICTION_COL, last_observed),
        recent_features | history_stats,
    ).filter(isnotnull(COUNT_COL))
    train_df, test_df = time_split(
        with_calendar_features(materialize(features_df)), cutoff
    )
    expected = CountRegression(
        "level", [BASELINE_PREDICTION_COL, *recent_features], flags=["is_new"]
    ).fit(train_df)
    forecast = coalesce(expected, BASELINE_PREDICTION_COL).alias(MODEL_PREDICTION_COL)
    return test_df.filter("is_short").select(
        *KEY_COLS, COUNT_COL, "history_rows", BASELINE_PREDICTION_COL, forecast
    )
