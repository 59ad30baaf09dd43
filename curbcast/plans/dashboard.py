"""Reporting job that materializes one table per forecast dashboard panel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, inline, lit, struct

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    KEY_COLS,
    COUNT_COL,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.functions.metrics import METRICS
from curbcast.operators import charts, run_reports
from curbcast.operators.panel import distinct_keys
from curbcast.session import cached, run_concurrently
from curbcast.sources import files
from curbcast.sources.tables import SCHEMAS, read_parquet, create_small_dataframe
from curbcast.sources.versions import Version, VersionedFolder


def build_dashboard(
    predictions: DataFrame, runs: DataFrame, folder: str, model_key: str = "model"
) -> Version:
    """Build all panels from predictions and run reports, and publish them as one version.

    The outputs are `chart`, `zones`, `worst_zones`, `headline`, `comparison` and `importance`, plus
    the display-formatted `worst_zones_text` and `comparison_text`. The chart is sorted by selection
    to enable data skipping on single-zone lookups. Intermediate results shared by panels are
    cached, and an unreadable report never fails the job.
    """
    spark = predictions.sparkSession
    with (
        cached(charts.zone_errors(predictions)) as errors,
        cached(run_reports.parse_metrics(runs, model_key)) as metrics,
        VersionedFolder(spark, folder).publish() as dashboard,
    ):
        panels = {
            "chart": charts.chart_table(predictions).orderBy("selection", TIME_COL),
            "zones": distinct_keys(errors),
            "worst_zones": charts.worst_zones(errors),
            "headline": run_reports.headline_figures(metrics),
            "comparison": run_reports.model_comparison(metrics),
            "importance": run_reports.importance_ranking(runs),
        }
        for name in ("worst_zones", "comparison"):
            panels[f"{name}_text"] = charts.format_panel(panels[name])
        run_concurrently(
            spark,
            lambda name: panels[name].write.parquet(dashboard.child(name)),
            panels,
        )
    return dashboard


def build_dashboard_from_files(
    spark: SparkSession,
    predictions_path: str,
    metrics_path: str,
    importance_path: str,
    folder: str,
    model_key: str = "model",
) -> Version:
    """Publish all panels from a single run's Parquet, JSON and CSV files, written by any tool.

    `model_key` is the key in the metrics JSON that contains the model's scores.
    """
    predictions = read_parquet(spark, predictions_path).select(
        *KEY_COLS, COUNT_COL, BASELINE_PREDICTION_COL, MODEL_PREDICTION_COL
    )
    file_contents = (
        files.read_text(spark, path) for path in (metrics_path, importance_path)
    )
    run_df = create_small_dataframe(
        spark, [(1, None, *file_contents)], SCHEMAS["run_reports"]
    )
    return build_dashboard(predictions, run_df, folder, model_key)


def read_panel(dashboard: Version, name: str) -> DataFrame:
    """Read the stored table for a dashboard panel."""
    return dashboard.spark.read.parquet(dashboard.child(name))


def table_cells(dashboard: Version) -> DataFrame:
    """Return the value and display text of every cell in a single-run dashboard's three tables."""

    def unpivot_panel(
        panel: str, row_number: Column, label_col: str, measures: Sequence[str]
    ) -> DataFrame:
        def build_cell(measure: str) -> Column:
            text = lit(None) if panel == "importance" else charts.format_metric(measure)
            return struct(
                lit(measure), col(measure).alias("value"), text.cast("string")
            )

        return read_panel(dashboard, panel).select(
            lit(panel).alias("panel"),
            row_number.cast("int").alias("panel_row"),
            col(label_col).cast("string").alias("row_label"),
            inline(array(*map(build_cell, measures))).alias(
                "measure", "cell_value", "cell_text"
            ),
        )

    predictors = lit(list(run_reports.PREDICTOR_LABELS.values()))
    zone_measures = ["average_actual_demand", "mean_absolute_error"]
    tables = (
        unpivot_panel(
            "comparison",
            array_position(predictors, col("predictor")),
            "predictor",
            METRICS,
        ),
        unpivot_panel("importance", col("importance_rank"), "feature", ["importance"]),
        unpivot_panel("worst_zones", col("error_rank"), ZONE_COL, zone_measures),
    )
    return reduce(DataFrame.unionByName, tables)
