"""Tests for the built-in ML queries on the sample tables, using default dates and settings."""

import numpy as np
import pytest

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    COUNT_COL,
    HISTORY_FEATURES,
    MODEL_PREDICTION_COL,
    MODEL_INPUTS,
    TIME_COL,
    ZONE_COL,
)
from curbcast.models.counts import FORECAST_QUANTILES
from curbcast.queries import baselines_sql, features_sql, forecasts, streams
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def features(larger_dir):
    return run_sql(features_sql.MODEL_FEATURES, larger_dir).to_pandas()


@pytest.fixture(scope="module")
def held_out(features):
    return features[features[TIME_COL] >= "2025-01-25"]


@pytest.fixture
def result_of(spark, larger_dir):
    return lambda query: query(spark, larger_dir).toPandas()


def error(pdf, prediction_col=MODEL_PREDICTION_COL):
    return (pdf[prediction_col] - pdf[COUNT_COL]).abs().mean()


def count_rows_before(features, day):
    return (features[TIME_COL] < f"2025-01-{day}").sum()


def test_model_evaluation_feature_importance_and_next_hour_scoring(spark, sample_dir):
    forecast_df = forecasts.train_and_evaluate_model(spark, sample_dir)
    expected = run_sql(baselines_sql.WEEKLY_BASELINE, sample_dir).drop_columns(
        "absolute_error"
    )
    assert_same_rows(forecast_df.drop(MODEL_PREDICTION_COL), expected)
    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf[MODEL_PREDICTION_COL] >= 0).all()
    assert error(forecast_pdf) < error(forecast_pdf, BASELINE_PREDICTION_COL)

    ranking_pdf = forecasts.model_feature_importance(spark, sample_dir).toPandas()
    assert ranking_pdf.importance.sum() == pytest.approx(1)
    assert ranking_pdf.set_index("importance_rank").feature[1] in HISTORY_FEATURES
    next_hour_pdf = forecasts.score_with_saved_model(spark, sample_dir).toPandas()
    assert (
        len(next_hour_pdf)
        == run_sql(features_sql.NEXT_HOUR_FEATURES, sample_dir).num_rows
    )
    assert (next_hour_pdf[MODEL_PREDICTION_COL] >= 0).all()


def test_tuned_model_beats_baseline(result_of, features, held_out):
    tuning_pdf = result_of(forecasts.tune_forecast_model)
    (best_trial,) = tuning_pdf[tuning_pdf.chosen].itertuples()
    assert list(zip(tuning_pdf.max_depth, tuning_pdf.learning_rate)) == [
        (4, 0.05),
        (4, 0.2),
        (8, 0.05),
        (8, 0.2),
    ]
    assert (best_trial.fitting_rows, best_trial.testing_rows) == (
        count_rows_before(features, 22),
        len(held_out),
    )
    assert best_trial.validation_mae == tuning_pdf.validation_mae.min()
    assert best_trial.test_mae < error(held_out, "lag_168_hours")


def test_backtest_beats_baseline_in_last_two_weeks(result_of, features):
    backtest_pdf = result_of(forecasts.rolling_origin_model_backtest)
    assert list(backtest_pdf.training_rows) == [
        count_rows_before(features, day) for day in (11, 18, 25)
    ]
    assert (backtest_pdf.model_mae < backtest_pdf.baseline_mae)[1:].all()


def test_dropping_lag_features_increases_mae(result_of):
    ablation_pdf = result_of(forecasts.feature_group_ablation).set_index(
        "dropped_group"
    )
    assert list(ablation_pdf.input_count) == [14, 13, 10, 10, 11, 12]
    assert ablation_pdf.mae_increase["lags"] > ablation_pdf.mae_increase["none"] == 0


def test_history_feature_has_highest_permutation_importance(result_of, held_out):
    top_feature = (
        result_of(forecasts.permutation_importance).nlargest(1, "mae_increase").iloc[0]
    )
    assert top_feature.feature in HISTORY_FEATURES
    assert top_feature.mae_increase > 0
    assert top_feature.testing_rows == len(held_out)


def test_feature_contributions_sum_to_prediction(result_of, held_out):
    explanations_pdf = result_of(forecasts.explain_predictions)
    contributions_pdf = explanations_pdf[
        ["base_value", *(f"{name}_contribution" for name in MODEL_INPUTS)]
    ]
    assert len(explanations_pdf) == len(held_out)
    np.testing.assert_allclose(
        contributions_pdf.sum(axis=1).clip(0),
        explanations_pdf[MODEL_PREDICTION_COL],
        atol=1e-8,
    )


def test_serving_model_beats_baseline(result_of, features):
    models_pdf = result_of(forecasts.retrain_and_promote_model)
    (serving_model,) = models_pdf[models_pdf.is_serving].itertuples()
    assert list(models_pdf.training_rows) == [
        count_rows_before(features, day) for day in (18, 25)
    ]
    assert (
        serving_model.test_mae == models_pdf.test_mae.min() < serving_model.baseline_mae
    )


def test_day_ahead_forecast_beats_weekly_rolling_mean(result_of, held_out):
    forecast_pdf = result_of(forecasts.recursive_day_ahead_forecast).dropna()
    forecast_pdf = forecast_pdf.merge(
        held_out[held_out[TIME_COL] == "2025-01-25"][
            [ZONE_COL, "rolling_mean_168_hours"]
        ]
    )
    assert set(forecast_pdf.step) == set(range(1, 25))
    assert error(forecast_pdf) < error(forecast_pdf, "rolling_mean_168_hours")


def test_streaming_forecasts_beat_baseline(result_of, held_out):
    forecast_pdf = result_of(streams.stream_model_scoring)
    assert len(forecast_pdf) == len(held_out)
    assert error(forecast_pdf) < error(forecast_pdf, BASELINE_PREDICTION_COL)


def test_poisson_forecast_is_unbiased_and_beats_baseline(result_of, held_out):
    forecast_pdf = result_of(forecasts.poisson_demand_forecast)
    assert (forecast_pdf[MODEL_PREDICTION_COL] > 0).sum() == len(held_out)
    assert forecast_pdf[MODEL_PREDICTION_COL].sum() == pytest.approx(
        forecast_pdf[COUNT_COL].sum(), rel=0.1
    )
    assert error(forecast_pdf) < error(forecast_pdf, BASELINE_PREDICTION_COL)


def test_quantiles_are_calibrated(result_of):
    forecast_pdf = result_of(forecasts.quantile_demand_forecast)
    for column, quantile in FORECAST_QUANTILES.items():
        assert (
            forecast_pdf[COUNT_COL] < forecast_pdf[column]
        ).mean() <= quantile + 0.07
        assert (
            forecast_pdf[COUNT_COL] <= forecast_pdf[column]
        ).mean() >= quantile - 0.07
    assert error(forecast_pdf, "p50") < error(forecast_pdf, BASELINE_PREDICTION_COL)


def test_mae_at_each_horizon_is_within_tolerance_of_baseline(result_of):
    by_horizon = result_of(forecasts.multi_horizon_forecast).groupby("horizon")
    for horizon, max_mae_ratio in {1: 1, 6: 1.3, 24: 1.3}.items():
        horizon_pdf = by_horizon.get_group(horizon)
        assert error(horizon_pdf) < max_mae_ratio * error(
            horizon_pdf, BASELINE_PREDICTION_COL
        )


def test_cold_start_error_is_within_tolerance_of_last_value_baseline(result_of):
    forecast_pdf = result_of(forecasts.cold_start_forecast)
    model_error, baseline_error = (
        np.linalg.norm(forecast_pdf[column] - forecast_pdf[COUNT_COL])
        for column in (MODEL_PREDICTION_COL, BASELINE_PREDICTION_COL)
    )
    assert (forecast_pdf[MODEL_PREDICTION_COL] >= 0).all()
    assert model_error <= 1.25 * baseline_error
