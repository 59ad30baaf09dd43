"""Queries that build features from stored demand and apply revisions to both tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.features import (
    history_features,
    model_features,
    build_next_hour_features,
    with_history_features,
)
from curbcast.operators.panel import demand_panel, fill_gaps
from curbcast.operators.revisions import lags_as_of
from curbcast.plans.corrections import IncrementalFeatureTable, RevisedDemandTable
from curbcast.plans.feature_tables import build_features, export_split
from curbcast.session import scratch_folder
from curbcast.settings import PICKUPS, EventSpec, Period, SeriesSpec
from curbcast.sources.tables import read_table, table_path

USER_EVENTS = EventSpec(
    "ts", "user_id", Period(datetime(2024, 1, 1), datetime(2024, 1, 31)), None
)
USER_SERIES = SeriesSpec("event_hour", "user_id", "event_count")


def fill_demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill stored demand to cover every hour of the month, flagging the added rows."""
    return fill_gaps(
        read_table(spark, data_dir, "zone_demand"), PICKUPS.period, flag="was_filled"
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags and rolling means to every demand row, with nulls where history is insufficient."""
    return with_history_features(read_table(spark, data_dir, "zone_demand"))


def build_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of calendar, cyclical, lag and rolling features."""
    demand_path = table_path(data_dir, "zone_demand")
    return build_features(spark, demand_path, scratch_folder(spark, "features")).read()


def export_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train and test sets, with ordered feature columns and the label."""
    features = model_features(read_table(spark, data_dir, "zone_demand"))
    return export_split(features, scratch_folder(spark, "split")).read()


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each zone's inference features for the next hour, which has no label yet."""
    return build_next_hour_features(read_table(spark, data_dir, "zone_demand"))


def event_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly counts, lags and rolling means for generic events keyed by user."""
    panel = demand_panel(
        read_table(spark, data_dir, "events"), USER_EVENTS, USER_SERIES
    )
    return history_features(panel, USER_SERIES)


def upsert_demand_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision per zone and hour into a stored copy of the demand table."""
    table = RevisedDemandTable(spark, scratch_folder(spark, "revised"))
    table.copy_once(read_table(spark, data_dir, "zone_demand"))
    table.apply(read_table(spark, data_dir, "demand_revisions"))
    return table.read()


def refresh_revised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table from revisions and return the added, changed and removed rows."""
    demand = read_table(spark, data_dir, "zone_demand")
    table = IncrementalFeatureTable(spark, scratch_folder(spark, "refreshed"))
    table.build_once(demand)
    return table.refresh(demand, read_table(spark, data_dir, "demand_revisions"))


def point_in_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags as of each forecast time to prevent data leakage from later revisions."""
    demand = read_table(spark, data_dir, "zone_demand")
    return lags_as_of(demand, read_table(spark, data_dir, "demand_revisions"))
