"""Tests that streaming jobs match batch results regardless of input splits and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from curbcast.operators.features import history_features
from curbcast.queries import streams_sql, trips_sql
from curbcast.queries.shared_sql import IS_VALID_TRIP, VALID_FEED
from curbcast.session import temporary_conf
from curbcast.sources.tables import read_table, table_path
from curbcast.streaming.accuracy import AccuracyMonitor
from curbcast.streaming.demand import DemandStream, SurgeAlerts
from curbcast.streaming.features import FeatureStream
from curbcast.streaming.feed import FeedStream
from curbcast.streaming.job import split_by_time_range
from curbcast.streaming.revisions import RevisionStream
from tests.builders import (
    MISSING_ROW,
    timestamp_at,
    demand,
    make_dirty_counts,
    collect_sorted_rows,
    table,
    make_trip,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def run_with_a_stop(awkward_dir, tmp_path, stop_before_commit):
    """Run a job on three shuffled input files, interrupt the second micro-batch, and restart it."""

    def run(job, interrupted_output):
        source_table = pq.read_table(table_path(awkward_dir, job.reads))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        shuffled_indices = np.random.default_rng(3).permutation(source_table.num_rows)
        for file_index, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(
                source_table.take(row_indices), input_dir / f"{file_index}.parquet"
            )
        with stop_before_commit(f"{interrupted_output}/v00000003"):
            job.catch_up(str(input_dir), max_files_per_batch=1)
        job.catch_up(str(input_dir), max_files_per_batch=1)
        delete_last_commit(tmp_path)
        return job.catch_up(str(input_dir), max_files_per_batch=1)

    return run


def delete_last_commit(job_dir):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job_class", "stop_in", "sql"),
    [
        (DemandStream, "counts", trips_sql.HOURLY_DEMAND),
        (SurgeAlerts, "alerts", streams_sql.SURGE_ALERTS),
        (AccuracyMonitor, "scores", streams_sql.SLIDING_ACCURACY),
    ],
    ids=["demand", "alerts", "accuracy"],
)
def test_aggregates_match_batch_after_restarts(
    spark, awkward_dir, tmp_path, run_with_a_stop, job_class, stop_in, sql
):
    result_df = run_with_a_stop(job_class(spark, str(tmp_path)), stop_in)
    assert_same_rows(result_df, run_sql(sql, awkward_dir))


def test_latest_revisions_match_batch_after_restarts(
    spark, awkward_dir, tmp_path, run_with_a_stop
):
    job = RevisionStream(
        spark, str(tmp_path), read_table(spark, awkward_dir, "zone_demand")
    )
    result_df = run_with_a_stop(job, "newest")
    assert_same_rows(result_df, run_sql(streams_sql.LATEST_REVISIONS, awkward_dir))


def test_feed_records_are_written_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, run_with_a_stop
):
    job = FeedStream(spark, str(tmp_path))
    result_df = run_with_a_stop(job, "hourly")
    assert_same_rows(result_df, run_sql(streams_sql.FEED_LATENESS, awkward_dir))
    invalid_sql = (
        f"SELECT DISTINCT record_id FROM trip_feed WHERE ({IS_VALID_TRIP}) IS NOT TRUE"
    )
    late_sql = f"""WITH {VALID_FEED}
        SELECT record_id FROM valid_feed WHERE received_at > pickup_hour + INTERVAL 3 HOUR"""
    assert_same_rows(
        job.quarantine.read_all().select("record_id"), run_sql(invalid_sql, awkward_dir)
    )
    assert_same_rows(
        job.late.read_all().select("record_id"), run_sql(late_sql, awkward_dir)
    )


def test_backlog_is_processed_in_micro_batches_with_rocksdb_state(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    read_table(spark, awkward_dir, "zone_forecasts").repartition(6).write.parquet(
        str(input_dir)
    )
    max_bytes = 2 * max(
        part_file.stat().st_size for part_file in input_dir.glob("*.parquet")
    )
    result_df = AccuracyMonitor(spark, str(tmp_path)).catch_up(
        str(input_dir), max_bytes_per_batch=max_bytes
    )
    assert_same_rows(result_df, run_sql(streams_sql.SLIDING_ACCURACY, awkward_dir))
    offset_files = list((tmp_path / "checkpoint" / "offsets").glob("[0-9]*"))
    assert len(offset_files) == 3
    assert "RocksDBStateStoreProvider" in offset_files[0].read_text()


def test_configured_state_store_is_used_and_ordered_input_is_not_split(spark, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    input_dir = str(tmp_path / "inbox")
    demand(spark, {1: range(170)}).repartition(3).write.parquet(input_dir)
    with temporary_conf(spark, {conf_key: spark.conf.get(conf_key)}):
        assert (
            FeatureStream(spark, str(tmp_path))
            .catch_up(input_dir, max_bytes_per_batch=1)
            .count()
            == 2
        )
    (offset_file,) = (tmp_path / "checkpoint" / "offsets").glob("[0-9]*")
    assert "HDFSBackedStateStoreProvider" in offset_file.read_text()


def test_alert_is_raised_retracted_and_raised_again(spark, tmp_path):
    job = SurgeAlerts(spark, str(tmp_path))
    input_dir = str(tmp_path / "inbox")

    def ingest_and_get_alerts(hour, trip_count):
        table(
            spark, "trips", [make_trip(timestamp_at(hour), 1)] * trip_count
        ).write.parquet(input_dir, mode="append")
        return collect_sorted_rows(job.catch_up(input_dir))

    assert ingest_and_get_alerts(200, 3) == [(timestamp_at(200), 1, 3, 0)]
    assert ingest_and_get_alerts(32, 2) == []
    assert ingest_and_get_alerts(200, 1) == [(timestamp_at(200), 1, 4, 2)]


def test_running_job_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = DemandStream(spark, str(tmp_path))
    query = job.start(str(input_dir), every="100 milliseconds")
    try:
        assert job.read().isEmpty()
        table(spark, "trips", [make_trip(timestamp_at(5), 1)]).write.parquet(
            str(input_dir / "monday")
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.read().filter("trip_count > 0")) == [
            (timestamp_at(5), 1, 1)
        ]
    finally:
        query.stop()


def test_history_state_persists_across_batches_and_retries(spark, tmp_path):
    demand_df = demand(spark, make_dirty_counts())
    job = FeatureStream(spark, str(tmp_path))
    job.replay(split_by_time_range(demand_df, 6))
    delete_last_commit(tmp_path)
    assert_same_rows(job.catch_up(job.path("replayed")), history_features(demand_df))


def test_live_stream_resumes_from_replayed_history(spark, tmp_path):
    job = FeatureStream(spark, str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    assert job.replay([demand(spark, {1: range(168)})]).isEmpty()
    demand(spark, {1: [MISSING_ROW] * 168 + [5]}).write.parquet(input_dir)
    assert collect_sorted_rows(job.catch_up(input_dir)) == [
        (timestamp_at(168), 1, 5, 167, 144, 0, 155.5, 83.5)
    ]


def test_out_of_order_hour_fails_stream(spark, tmp_path):
    batch_dfs = [demand(spark, {1: [MISSING_ROW, 5]}), demand(spark, {1: [4]})]
    with pytest.raises(StreamingQueryException, match="after a later one"):
        FeatureStream(spark, str(tmp_path)).replay(batch_dfs)
