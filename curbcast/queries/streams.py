"""Queries that run each streaming job until it has processed its entire source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import ZONE_COL
from curbcast.models.boosting import QUICK, TrainingSet
from curbcast.operators.features import model_features, recent_history, time_split
from curbcast.session import repartition_if_large, scratch_folder
from curbcast.settings import TEST_START
from curbcast.sources.tables import read_table, table_path
from curbcast.streaming.accuracy import AccuracyMonitor
from curbcast.streaming.demand import DemandStream, SurgeAlerts
from curbcast.streaming.features import FeatureStream, ScoringStream
from curbcast.streaming.feed import FeedStream
from curbcast.streaming.job import split_by_time_range
from curbcast.streaming.revisions import RevisionStream

REPLAY_BATCHES = 3


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gap-filled demand table from incoming trip files."""
    job = DemandStream(spark, scratch_folder(spark, "live-demand"))
    return job.catch_up(table_path(data_dir, job.reads))


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a zone's demand is at least double that of the same hour a week earlier."""
    job = SurgeAlerts(spark, scratch_folder(spark, "live-alerts"))
    return job.catch_up(table_path(data_dir, job.reads))


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving trips in the live feed per zone and hour."""
    job = FeedStream(spark, scratch_folder(spark, "live-feed"))
    return job.catch_up(table_path(data_dir, job.reads))


def stream_demand_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision per zone and hour, with its difference from the stored count."""
    demand = read_table(spark, data_dir, "zone_demand")
    job = RevisionStream(spark, scratch_folder(spark, "live-revisions"), demand)
    return job.catch_up(table_path(data_dir, job.reads))


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and baseline MAE per zone over 24-hour sliding windows."""
    job = AccuracyMonitor(spark, scratch_folder(spark, "live-accuracy"))
    return job.catch_up(table_path(data_dir, job.reads))


def stream_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means while replaying stored demand in event-time order."""
    job = FeatureStream(spark, scratch_folder(spark, "live-features"))
    return job.replay(
        split_by_time_range(read_table(spark, data_dir, job.reads), REPLAY_BATCHES)
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test period as a stream and score each hour with a saved model."""
    job = ScoringStream(spark, scratch_folder(spark, "live-scoring"))
    train_df, test_df = time_split(read_table(spark, data_dir, job.reads))
    features = model_features(repartition_if_large(train_df, ZONE_COL))
    job.install(TrainingSet.before(features, TEST_START).fit(QUICK))
    return job.replay(
        [recent_history(train_df), *split_by_time_range(test_df, REPLAY_BATCHES)]
    )
