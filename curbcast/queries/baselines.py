"""Baseline forecasts used to benchmark trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import BASELINE_PREDICTION_COL
from curbcast.models.per_zone import smoothing_forecast
from curbcast.operators import baselines, charts, reconciliation
from curbcast.operators.features import history_features
from curbcast.operators.panel import count_events, demand_panel
from curbcast.sources.tables import read_table


def weekly_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal naive forecast (same hour last week) and its error for each test row."""
    return baselines.weekly_baseline(read_table(spark, data_dir, "zone_demand"))


def baseline_worst_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 zones with the highest weekly baseline test MAE, computed from raw trips."""
    forecast = baselines.weekly_baseline(
        demand_panel(read_table(spark, data_dir, "trips"))
    )
    return charts.worst_zones(charts.zone_errors(forecast, BASELINE_PREDICTION_COL))


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for each lag and rolling mean used as a naive forecast."""
    features = history_features(read_table(spark, data_dir, "zone_demand"))
    return baselines.daily_naive_scores(features)


def best_baseline_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's best naive forecast by train MAE; test it against the weekly baseline."""
    features = history_features(read_table(spark, data_dir, "zone_demand"))
    return baselines.best_naive_forecast(features)


def top_down_zone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each district's prior-week demand to its zones by their recent demand share."""
    panel = demand_panel(read_table(spark, data_dir, "trips"))
    return baselines.top_down_forecast(panel, read_table(spark, data_dir, "taxi_zones"))


def reconcile_level_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile zone, district and city forecasts, minimally adjusting them so totals match."""
    counts = count_events(read_table(spark, data_dir, "trips"))
    zones = read_table(spark, data_dir, "taxi_zones")
    return reconciliation.reconcile(reconciliation.area_forecasts(counts, zones))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone one hour ahead by exponential smoothing (level and weekly seasonality)."""
    return smoothing_forecast(read_table(spark, data_dir, "zone_demand"))
