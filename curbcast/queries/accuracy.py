"""Accuracy metrics and error analysis for the stored forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import accuracy, calibration, sketches
from curbcast.sources.tables import read_table

# Prediction intervals and blend weights are fitted on the forecast week's days before this date.
CALIBRATION_END = date(2025, 1, 29)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled MAE, RMSE and WAPE for the baseline and model, plus the MAE improvement."""
    return accuracy.overall_accuracy(read_table(spark, data_dir, "zone_forecasts"))


def zone_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics, bias and improvement over the baseline for each zone."""
    return accuracy.zone_skill(read_table(spark, data_dir, "zone_forecasts"))


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by day of week and hour of day, with subtotals."""
    return accuracy.errors_by_calendar(read_table(spark, data_dir, "zone_forecasts"))


def error_by_demand_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by zone demand decile, from highest to lowest demand."""
    return accuracy.errors_by_tier(read_table(spark, data_dir, "zone_forecasts"))


def accuracy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for forecasts aggregated by day or across all zones."""
    return accuracy.errors_by_level(read_table(spark, data_dir, "zone_forecasts"))


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and actual top 15 zones by demand for each hour."""
    return accuracy.hotspot_hits(read_table(spark, data_dir, "zone_forecasts"))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily median and tail quantiles of absolute error, which the mean hides."""
    return sketches.error_quantiles(read_table(spark, data_dir, "zone_forecasts"))


def mae_gain_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the model's MAE improvement over the baseline."""
    return calibration.bootstrap_gain_interval(
        read_table(spark, data_dir, "zone_forecasts")
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% conformal intervals for holdout forecasts from each zone's calibration errors."""
    predictions = read_table(spark, data_dir, "zone_forecasts")
    return calibration.conformal_intervals(predictions, CALIBRATION_END)


def blend_model_and_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each zone's model/baseline blend on the calibration days and score it on the holdout."""
    return calibration.blend_scores(
        read_table(spark, data_dir, "zone_forecasts"), CALIBRATION_END
    )
