"""Queries for demand model training, evaluation and inference."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from curbcast.columns import MODEL_INPUTS, PREDICTION_COLS, ZONE_COL
from curbcast.functions.metrics import METRICS
from curbcast.models import counts, experiments, explanation
from curbcast.models.boosting import FULL, QUICK, Boosting, DemandModel, TrainingSet
from curbcast.models.per_zone import ridge_forecast
from curbcast.models.recursive import recursive_forecast
from curbcast.operators.features import history_features, model_features, time_split
from curbcast.operators.ranking import top_ranked
from curbcast.plans.end_to_end import run_all_stages
from curbcast.plans.feature_tables import build_features
from curbcast.plans.promotion import ModelRegistry
from curbcast.plans.training import TrainingRun, forecast_next_hour, train_and_evaluate
from curbcast.session import (
    application_folder,
    repartition_if_large,
    materialize,
    scratch_folder,
)
from curbcast.settings import DAY, TEST_START, WEEK
from curbcast.sources import files
from curbcast.sources.tables import read_table, table_path

# Hyperparameters are tuned on the three days before the test week.
VALIDATION_START = TEST_START - 3 * DAY

_TRAINING_FOLDERS_LOCK = threading.Lock()


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features, keeping partitions small regardless of the number of zones.

    Each checkpoint partition is read by a single task. Adaptive query execution would size the
    partitions from the three compressed window input columns, not the sixteen output columns.
    """
    return model_features(
        repartition_if_large(read_table(spark, data_dir, "zone_demand"), ZONE_COL)
    )


def _fit_quick_model(features: DataFrame) -> DemandModel:
    return TrainingSet.before(features, TEST_START).fit(QUICK)


def _run_training_job(
    spark: SparkSession, data_dir: str, settings: Boosting, resume: bool
) -> TrainingRun:
    """Run the training job. With `resume`, reuse the application's last run if nothing changed."""
    features_dir, runs_dir = (
        files.join(application_folder(spark), subdir) for subdir in ("features", "runs")
    )
    with _TRAINING_FOLDERS_LOCK:
        build_features(spark, table_path(data_dir, "zone_demand"), features_dir, resume)
        return train_and_evaluate(
            spark, features_dir, runs_dir, settings=settings, resume=resume
        )


def train_and_evaluate_model(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL
) -> DataFrame:
    """Train and save the demand model, and return its saved predictions for the test week."""
    return _run_training_job(spark, data_dir, settings, resume=False).predictions()


def model_feature_importance(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL
) -> DataFrame:
    """Rank features by the importances saved by the training job."""
    importances = _run_training_job(
        spark, data_dir, settings, resume=True
    ).importances()
    order_by = [desc("importance"), asc("feature")]
    return top_ranked(importances, order_by, len(MODEL_INPUTS), "importance_rank")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL
) -> DataFrame:
    """Load the model saved by the training job and forecast the next hour for each zone."""
    model = _run_training_job(spark, data_dir, settings, resume=True).model()
    return forecast_next_hour(model, read_table(spark, data_dir, "zone_demand"))


def forecast_end_to_end(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL
) -> DataFrame:
    """Run the full pipeline from raw trips and return the metrics flattened into one row."""
    source_path = table_path(data_dir, "trips")
    work_dir = scratch_folder(spark, "stages")
    metrics = run_all_stages(spark, source_path, work_dir, settings=settings).metrics()
    metric_cols = {
        f"{predictor}_{metric}": col(f"{predictor}.{metric}")
        for predictor in PREDICTION_COLS
        for metric in METRICS
    }
    return metrics.withColumns(metric_cols).drop(*PREDICTION_COLS)


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL
) -> DataFrame:
    """Compute training and validation error after each boosting iteration."""
    features = _build_features(spark, data_dir)
    return experiments.learning_curve(features, VALIDATION_START, settings=settings)


def tune_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate on validation data; refit, test and save the best model."""
    best_model, tuning_results = experiments.tune(
        _build_features(spark, data_dir), VALIDATION_START
    )
    ModelRegistry(spark, scratch_folder(spark, "tuned")).register(best_model)
    return tuning_results


def rolling_origin_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model against the baseline on the last three weeks, refitting before each."""
    cutoffs = [TEST_START - weeks * WEEK for weeks in (2, 1, 0)]
    return experiments.rolling_origin_backtest(
        _build_features(spark, data_dir), cutoffs
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in test error when the model is refitted without each feature group."""
    return experiments.ablation(_build_features(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in test error when each feature is permuted."""
    features = materialize(_build_features(spark, data_dir))
    return explanation.shuffled_input_errors(
        _fit_quick_model(features), time_split(features)[1]
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test prediction into a base value and per-feature contributions."""
    features = materialize(_build_features(spark, data_dir))
    return explanation.contributions(
        _fit_quick_model(features), time_split(features)[1]
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with an additional week of data and report whether the new version was promoted."""
    features = materialize(_build_features(spark, data_dir))
    registry = ModelRegistry(spark, scratch_folder(spark, "registry"))
    registry.retrain(features, TEST_START - WEEK, QUICK)
    return registry.retrain(features, TEST_START, QUICK)


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the first test day from midnight, using predictions as history."""
    demand = read_table(spark, data_dir, "zone_demand")
    return recursive_forecast(_fit_quick_model(model_features(demand)), demand)


def multi_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate direct forecasts for the test week at 1-, 6- and 24-hour horizons."""
    return counts.horizon_forecasts(read_table(spark, data_dir, "zone_demand"))


def poisson_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test week with a Poisson model; predictions are positive without clipping."""
    return counts.poisson_forecast(_build_features(spark, data_dir))


def quantile_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast lower, middle and upper demand quantiles for each test hour."""
    return counts.quantile_forecast(_build_features(spark, data_dir))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test hours that the main model skips due to insufficient history."""
    return counts.short_history_forecast(read_table(spark, data_dir, "zone_demand"))


def per_zone_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test week with a separate ridge regression model for each zone."""
    return ridge_forecast(history_features(read_table(spark, data_dir, "zone_demand")))
