"""Queries for the forecast dashboard panels, built from stored predictions and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import ZONE_COL
from curbcast.operators import charts, panel, run_reports
from curbcast.plans.dashboard import build_dashboard, read_panel
from curbcast.session import scratch_folder
from curbcast.sources.tables import read_table


def build_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables and return the chart table, which covers every zone selection."""
    predictions = read_table(spark, data_dir, "zone_forecasts")
    runs = read_table(spark, data_dir, "run_reports")
    return read_panel(
        build_dashboard(predictions, runs, scratch_folder(spark, "panels")), "chart"
    )


def total_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual, predicted and baseline demand per hour across all zones."""
    return charts.total_series(read_table(spark, data_dir, "zone_forecasts"))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly actual, predicted and baseline totals in long format for a line chart."""
    return charts.forecast_series(read_table(spark, data_dir, "zone_forecasts"))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct zone IDs for the zone selector, in ascending order."""
    return panel.distinct_keys(read_table(spark, data_dir, "zone_forecasts"))


def selected_zone_series(
    spark: SparkSession, data_dir: str, zone: int | None = None
) -> DataFrame:
    """Return long-format actual, predicted and baseline demand for `zone` (default: busiest)."""
    predictions = read_table(spark, data_dir, "zone_forecasts")
    zone_id = charts.busiest_zone(predictions) if zone is None else zone
    return charts.zone_series(predictions.filter(predictions[ZONE_COL] == zone_id))


def key_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average demand and model MAE per zone."""
    return charts.zone_errors(read_table(spark, data_dir, "zone_forecasts"))


def worst_forecast_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 zones with the highest model MAE, along with their average demand."""
    return charts.worst_zones(key_errors(spark, data_dir))


def run_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's MAE, RMSE, WAPE and MAE improvement, formatted for display."""
    metrics = run_reports.parse_metrics(read_table(spark, data_dir, "run_reports"))
    return run_reports.headline_figures(metrics)


def run_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics per run and predictor, skipping runs with invalid metrics."""
    metrics = run_reports.parse_metrics(read_table(spark, data_dir, "run_reports"))
    return run_reports.model_comparison(metrics)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the model vs. baseline comparison for display, skipping runs with invalid metrics."""
    return charts.format_panel(run_model_comparison(spark, data_dir))


def run_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance within each run."""
    return run_reports.importance_ranking(read_table(spark, data_dir, "run_reports"))


def importance_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each feature's importance across runs by week."""
    return run_reports.weekly_importance(read_table(spark, data_dir, "run_reports"))
