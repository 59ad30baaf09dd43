"""Tests for experiments and additional forecasts: held-out accuracy and no data leakage."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    KEY_COLS,
    COUNT_COL,
    HISTORY_FEATURES,
    MODEL_PREDICTION_COL,
    TIME_COL,
)
from curbcast.models import counts
from curbcast.operators.features import model_features, time_split
from curbcast.queries import forecasts, streams
from curbcast.session import materialize
from tests.builders import (
    MISSING_ROW,
    timestamp_at,
    demand,
    make_dirty_counts,
    collect_sorted_rows,
    make_seasonal_counts,
)
from tests.comparison import assert_same_rows

SERIES = make_dirty_counts(30)
VALIDATION_START = date(2025, 1, 22)


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(demand(spark, SERIES))


@pytest.fixture(scope="module")
def features(stored):
    return materialize(model_features(stored))


@pytest.fixture(scope="module")
def held_out(features):
    return time_split(features)[1]


def mean_absolute_error(pdf, prediction_col):
    return (pdf[prediction_col] - pdf[COUNT_COL]).abs().mean()


def inflate_demand_from(spark, start_hour):
    """Return the demand with 500 added to every non-null count from `start_hour` onward."""
    series = {
        zone: values[:start_hour]
        + [c if c in (None, MISSING_ROW) else c + 500 for c in values[start_hour:]]
        for zone, values in SERIES.items()
    }
    return demand(spark, series)


def test_poisson_forecast_is_positive_unbiased_and_beats_baseline(features, held_out):
    forecast_pdf = counts.poisson_forecast(features).toPandas()
    assert len(forecast_pdf) == held_out.count()
    assert (forecast_pdf[MODEL_PREDICTION_COL] > 0).all()
    assert forecast_pdf[MODEL_PREDICTION_COL].sum() == pytest.approx(
        forecast_pdf[COUNT_COL].sum(), rel=0.05
    )
    assert mean_absolute_error(
        forecast_pdf, MODEL_PREDICTION_COL
    ) < mean_absolute_error(forecast_pdf, BASELINE_PREDICTION_COL)


@pytest.mark.parametrize("count", [0, 7])
def test_poisson_forecast_handles_constant_demand(spark, count):
    forecast_pdf = counts.poisson_forecast(
        model_features(demand(spark, {1: [count] * 600}))
    ).toPandas()
    assert (forecast_pdf[MODEL_PREDICTION_COL] > 0).all()
    np.testing.assert_allclose(forecast_pdf[MODEL_PREDICTION_COL], count, atol=0.01)


def test_poisson_forecast_stays_unbiased_with_rare_large_spikes(spark):
    series = make_seasonal_counts(30)
    for zone, values in series.items():
        for hour in range(5 * zone, len(values), 150):
            values[hour] += 3000
    forecast_pdf = counts.poisson_forecast(
        model_features(demand(spark, series))
    ).toPandas()
    assert forecast_pdf[MODEL_PREDICTION_COL].sum() == pytest.approx(
        forecast_pdf[COUNT_COL].sum(), rel=0.1
    )


def test_cold_start_forecast_reflects_demand_in_other_zones(spark):
    rng = np.random.default_rng(0)
    series = {
        zone: [MISSING_ROW] * 17 * zone + rng.poisson(200, 200).tolist()
        for zone in range(36)
    }
    no_history_df = counts.short_history_forecast(demand(spark, series)).where(
        "history_rows = 0"
    )
    assert [
        row[0] for row in collect_sorted_rows(no_history_df, MODEL_PREDICTION_COL)
    ] == pytest.approx([200, 200], rel=0.1)


@pytest.mark.parametrize(
    "disturbance",
    [[9] * 300 + [2**31 - 1] + [9] * 443, [count * 10**5 for count in SERIES[9]]],
    ids=["corrupt count", "giant zone"],
)
def test_poisson_forecast_does_not_overflow_on_extreme_counts(spark, disturbance):
    features_df = model_features(
        demand(spark, make_dirty_counts(12) | {999: disturbance})
    )
    assert (
        counts.poisson_forecast(features_df)
        .toPandas()[MODEL_PREDICTION_COL]
        .between(0, np.inf, "neither")
        .all()
    )


def test_poisson_forecast_stays_bounded_with_few_training_rows(spark):
    short_history_df = demand(
        spark,
        {
            1: [MISSING_ROW] * 400 + SERIES[9][400:],
            2: [MISSING_ROW] * 420 + SERIES[12][420:],
        },
    )
    forecast_pdf = counts.poisson_forecast(model_features(short_history_df)).toPandas()
    assert forecast_pdf[MODEL_PREDICTION_COL].max() < 3 * forecast_pdf[COUNT_COL].max()


def test_quantile_forecasts_are_ordered_and_calibrated(features):
    forecast_pdf = counts.quantile_forecast(features).toPandas()
    assert (
        (forecast_pdf.p10 >= 0)
        & (forecast_pdf.p10 <= forecast_pdf.p50)
        & (forecast_pdf.p50 <= forecast_pdf.p90)
    ).all()
    for column, quantile in counts.FORECAST_QUANTILES.items():
        assert (
            forecast_pdf[COUNT_COL] < forecast_pdf[column]
        ).mean() <= quantile + 0.03
        assert (
            forecast_pdf[COUNT_COL] <= forecast_pdf[column]
        ).mean() >= quantile - 0.03
    assert mean_absolute_error(forecast_pdf, "p50") < mean_absolute_error(
        forecast_pdf, BASELINE_PREDICTION_COL
    )


def test_horizon_forecasts_do_not_leak_future_counts(spark, stored, held_out):
    forecast_pdf, perturbed_pdf = (
        counts.horizon_forecasts(demand_df).orderBy("horizon", *KEY_COLS).toPandas()
        for demand_df in (stored, inflate_demand_from(spark, 600))
    )
    changed_pdf = forecast_pdf[
        ~np.isclose(
            forecast_pdf[MODEL_PREDICTION_COL], perturbed_pdf[MODEL_PREDICTION_COL]
        )
    ]
    assert changed_pdf.groupby("horizon")[TIME_COL].min().to_dict() == {
        h: timestamp_at(600 + h) for h in (1, 6, 24)
    }
    for _, horizon_pdf in forecast_pdf.groupby("horizon"):
        assert len(horizon_pdf) == held_out.count()
        assert mean_absolute_error(
            horizon_pdf, MODEL_PREDICTION_COL
        ) < mean_absolute_error(horizon_pdf, BASELINE_PREDICTION_COL)


def test_short_history_forecast_uses_only_past_counts(spark, stored, held_out):
    forecast_df = counts.short_history_forecast(stored)
    short_history_df = time_split(stored.dropna())[1].join(
        held_out, list(KEY_COLS), "left_anti"
    )
    assert_same_rows(forecast_df.select(stored.columns), short_history_df)
    forecast_pdf = forecast_df.orderBy(*KEY_COLS).toPandas()
    for row in forecast_pdf.itertuples():
        hour = (row.pickup_hour - timestamp_at(0)) // np.timedelta64(1, "h")
        past_counts = [
            count
            for count in SERIES[row.pulocationid][:hour]
            if count not in (None, MISSING_ROW)
        ]
        assert (row.history_rows, row.baseline_prediction) == (
            len(past_counts),
            [0, *past_counts][-1],
        )
    assert (forecast_pdf[MODEL_PREDICTION_COL] >= 0).all()
    assert mean_absolute_error(
        forecast_pdf, MODEL_PREDICTION_COL
    ) < 1.25 * mean_absolute_error(forecast_pdf, BASELINE_PREDICTION_COL)
    perturbed_pdf = (
        counts.short_history_forecast(inflate_demand_from(spark, 600))
        .orderBy(*KEY_COLS)
        .toPandas()
    )
    assert forecast_pdf[TIME_COL][
        ~np.isclose(
            forecast_pdf[MODEL_PREDICTION_COL], perturbed_pdf[MODEL_PREDICTION_COL]
        )
    ].min() == timestamp_at(601)


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (forecasts.train_and_evaluate_model, 0),
        (forecasts.model_feature_importance, 14),
        (forecasts.score_with_saved_model, 0),
        (forecasts.boosting_learning_curve, 350),
        (forecasts.tune_forecast_model, 4),
        (forecasts.rolling_origin_model_backtest, 3),
        (forecasts.feature_group_ablation, 6),
        (forecasts.permutation_importance, 14),
        (forecasts.explain_predictions, 0),
        (forecasts.retrain_and_promote_model, 2),
        (forecasts.recursive_day_ahead_forecast, 0),
        (forecasts.multi_horizon_forecast, 0),
        (forecasts.poisson_demand_forecast, 0),
        (forecasts.quantile_demand_forecast, 0),
        (forecasts.cold_start_forecast, 0),
        (streams.stream_model_scoring, 0),
    ],
)
def test_model_queries_handle_empty_input(spark, empty_dir, query, row_count):
    assert len(query(spark, empty_dir).collect()) == row_count
