"""End-to-end pipeline, from raw trips to the metrics report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from curbcast.models.boosting import FULL, Boosting
from curbcast.plans.feature_tables import build_features
from curbcast.plans.preparation import prepare_demand
from curbcast.plans.training import TrainingRun, train_and_evaluate
from curbcast.settings import PICKUPS, TEST_START, EventSpec
from curbcast.sources import files


def run_all_stages(
    spark: SparkSession,
    source: str,
    work_folder: str,
    spec: EventSpec = PICKUPS,
    cutoff: date = TEST_START,
    settings: Boosting = FULL,
) -> TrainingRun:
    """Build `raw`, `demand`, `features` and `runs` in `work_folder`, each from the previous stage.

    The pipeline is resumable: a stage reruns only if it did not complete or its input or settings
    have changed. Each source path is ingested only once, so use a new path for new trips.
    """
    raw_folder, demand_folder, features_folder, runs_folder = (
        files.join(work_folder, stage)
        for stage in ("raw", "demand", "features", "runs")
    )
    prepare_demand(spark, source, raw_folder, demand_folder, spec, resume=True)
    build_features(spark, demand_folder, features_folder, resume=True)
    return train_and_evaluate(
        spark, features_folder, runs_folder, cutoff, settings, resume=True
    )
