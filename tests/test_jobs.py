"""Tests for batch job outputs, failure recovery and idempotency."""

import json
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from curbcast.columns import KEY_COLS, COUNT_COL, TIME_COL, ZONE_COL
from curbcast.operators.features import model_features
from curbcast.operators.panel import demand_panel
from curbcast.operators.revisions import apply_revisions
from curbcast.plans.backfill import DailyDemand
from curbcast.plans.corrections import IncrementalFeatureTable, RevisedDemandTable
from curbcast.plans.dashboard import build_dashboard, read_panel
from curbcast.plans.feed_merge import FeedMerger
from curbcast.plans.preparation import land_raw_table, prepare_demand, quarantine
from curbcast.queries import dashboard_sql, features_sql, trips_sql
from curbcast.settings import EventSpec, Period
from curbcast.sources.tables import read_parquet, read_table, table_path
from tests.builders import (
    START,
    timestamp_at,
    get_file_mtimes,
    collect_sorted_rows,
    make_trip,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

FOUR_DAYS = EventSpec(period=Period(START, timestamp_at(96)))


def read_rows_in_file_order(directory, *columns):
    part_files = sorted(Path(directory).glob("*.parquet"))
    tables = (pq.read_table(path, columns=list(columns)) for path in part_files)
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def test_landing_recovers_from_partial_write_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    source_path = table_path(awkward_dir, "trips")
    with stop_before_commit("v00000001"):
        land_raw_table(spark, source_path, str(tmp_path))
    landed_version = land_raw_table(spark, source_path, str(tmp_path))
    mtimes = get_file_mtimes(tmp_path)
    assert landed_version.number == 2
    assert land_raw_table(spark, source_path, str(tmp_path)) == landed_version
    assert get_file_mtimes(tmp_path) == mtimes


def test_landing_fails_on_unreadable_source(spark, tmp_path):
    with pytest.raises(AnalysisException):
        land_raw_table(spark, str(tmp_path / "absent.parquet"), str(tmp_path / "raw"))


def test_prepare_demand_writes_new_sorted_version_with_row_counts(
    spark, awkward_dir, tmp_path
):
    paths = (
        table_path(awkward_dir, "trips"),
        str(tmp_path / "raw"),
        str(tmp_path / "demand"),
    )
    first_version = prepare_demand(spark, *paths)
    second_version = prepare_demand(spark, *paths)
    (row_counts,) = run_sql(trips_sql.STAGE_ROW_COUNTS, awkward_dir).to_pylist()
    for name in ("raw_rows", "valid_rows", "hourly_rows"):
        assert second_version.notes[name] == row_counts[name]
    assert second_version != first_version
    assert read_rows_in_file_order(
        second_version.path, TIME_COL, ZONE_COL
    ) == collect_sorted_rows(first_version.read(), TIME_COL, ZONE_COL)
    assert_same_rows(read_parquet(spark, paths[-1]), first_version.read())


def test_prepare_demand_handles_nanosecond_timestamps(spark, tmp_path):
    timestamps = pd.to_datetime(
        ["2025-01-01 00:59:59.999999999", "2024-12-31 23:59:59.999999999", None]
    )
    paths = [str(tmp_path / name) for name in ("trips.parquet", "raw", "demand")]
    pd.DataFrame({"tpep_pickup_datetime": timestamps, "PULocationID": 4}).to_parquet(
        paths[0]
    )
    assert collect_sorted_rows(
        prepare_demand(spark, *paths).read().where("trip_count > 0")
    ) == [(START, 4, 1)]


def test_every_trip_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    trips_df = read_table(spark, awkward_dir, "trips")
    version = quarantine(trips_df, str(tmp_path))
    clean_df = spark.read.parquet(version.child("table=clean"))
    rejected_df = spark.read.parquet(version.child("table=quarantine"))
    assert_same_rows(clean_df.union(rejected_df).select(trips_df.columns), trips_df)
    assert rejected_df.where("outcome = 'valid'").isEmpty()
    for hour, pickup_time in collect_sorted_rows(
        clean_df, TIME_COL, "tpep_pickup_datetime"
    ):
        assert hour == pickup_time.replace(minute=0, second=0, microsecond=0)


def test_dashboard_job_writes_every_panel(spark, awkward_dir, tmp_path):
    predictions_df = read_table(spark, awkward_dir, "zone_forecasts")
    runs_df = read_table(spark, awkward_dir, "run_reports")
    dashboard = build_dashboard(predictions_df, runs_df, str(tmp_path))
    sql_by_panel = {
        "worst_zones": dashboard_sql.WORST_ZONES,
        "headline": dashboard_sql.HEADLINE_FIGURES,
        "comparison": dashboard_sql.MODEL_COMPARISON,
        "importance": dashboard_sql.IMPORTANCE_RANKING,
        "comparison_text": dashboard_sql.FORMATTED_COMPARISON,
    }
    for panel, sql in sql_by_panel.items():
        assert_same_rows(read_panel(dashboard, panel), run_sql(sql, awkward_dir))
    assert read_rows_in_file_order(dashboard.child("zones"), ZONE_COL) == sorted(
        set(collect_sorted_rows(predictions_df, ZONE_COL))
    )
    chart_rows = read_rows_in_file_order(
        dashboard.child("chart"), "selection", TIME_COL
    )
    assert chart_rows == sorted(chart_rows)
    assert collect_sorted_rows(read_panel(dashboard, "worst_zones_text")) == [
        (zone, rank, f"{mean:.2f}", f"{error:.2f}")
        for zone, rank, mean, error in collect_sorted_rows(
            read_panel(dashboard, "worst_zones")
        )
    ]


class TestBackfill:
    TRIPS = (
        make_trip(timestamp_at(1), 1),
        make_trip(timestamp_at(30), 1),
        make_trip(timestamp_at(30), 1),
        make_trip(timestamp_at(95), 2),
    )

    def store(self, spark, base_dir, trips=TRIPS):
        source_path = table_path(
            write_tables(spark, base_dir, {"trips": trips}), "trips"
        )
        return DailyDemand(spark, source_path, str(base_dir / "daily"), FOUR_DAYS)

    def assert_equals_single_run(self, spark, daily_demand):
        expected_df = demand_panel(spark.read.parquet(daily_demand.source), FOUR_DAYS)
        assert_same_rows(daily_demand.read().select(*KEY_COLS, COUNT_COL), expected_df)

    def test_resume_writes_only_uncommitted_days(
        self, spark, tmp_path, stop_before_commit
    ):
        daily_demand = self.store(spark, tmp_path)
        with stop_before_commit("days/v00000002"):
            daily_demand.backfill(days_per_write=2)
        mtimes = get_file_mtimes(tmp_path)
        assert daily_demand.backfill() == [date(2025, 1, 3), date(2025, 1, 4)]
        assert daily_demand.backfill() == []
        assert mtimes.items() <= get_file_mtimes(tmp_path).items()
        self.assert_equals_single_run(spark, daily_demand)

    def test_rebuild_replaces_one_day(self, spark, tmp_path):
        self.store(spark, tmp_path).backfill()
        daily_demand = self.store(
            spark, tmp_path, (*self.TRIPS, make_trip(timestamp_at(31), 2))
        )
        daily_demand.rebuild(date(2025, 1, 2))
        assert [
            version.number for _, version in sorted(daily_demand.stored_days().items())
        ] == [1, 2, 1, 1]
        assert daily_demand.backfill() == []
        self.assert_equals_single_run(spark, daily_demand)

    def test_new_zone_invalidates_all_days(self, spark, tmp_path):
        self.store(spark, tmp_path).backfill()
        daily_demand = self.store(
            spark, tmp_path, (*self.TRIPS, make_trip(timestamp_at(31), 3))
        )
        assert daily_demand.backfill() == FOUR_DAYS.period.days
        self.assert_equals_single_run(spark, daily_demand)

    def test_rebuild_rejects_days_outside_period(self, spark, tmp_path):
        with pytest.raises(ValueError, match="outside"):
            self.store(spark, tmp_path).rebuild(date(2025, 1, 5))


def test_feed_merge_is_exactly_once_across_overlapping_batches_and_failures(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    feed_df = read_table(spark, awkward_dir, "trip_feed")
    merger = FeedMerger(spark, str(tmp_path))
    merger.load_trips(read_table(spark, awkward_dir, "trips"))
    merger.merge(feed_df.where("record_id < 150"))
    with stop_before_commit("ledger/"):
        merger.merge(feed_df)
    with stop_before_commit("demand/"):
        merger.merge(feed_df.where("record_id BETWEEN 100 AND 300"))
    merger.merge(feed_df.where("record_id > 250"))
    merger.merge(feed_df)
    assert_same_rows(merger.read(), run_sql(trips_sql.DEMAND_WITH_FEED, awkward_dir))


def test_revisions_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    demand_df = read_table(spark, awkward_dir, "zone_demand")
    revisions_df = read_table(spark, awkward_dir, "demand_revisions")
    revised_table = RevisedDemandTable(spark, str(tmp_path))
    revised_table.copy_once(demand_df)
    with stop_before_commit("v00000002"):
        revised_table.apply(revisions_df)
    assert_same_rows(revised_table.read().select(demand_df.columns), demand_df)
    for batch_filter in (
        "revision_id IN (9, 150)",
        "revision_id NOT IN (9, 150)",
        "revision_id < 200",
    ):
        revised_table.copy_once(demand_df)
        revised_table.apply(revisions_df.where(batch_filter))
    assert_same_rows(
        revised_table.read(), run_sql(features_sql.REVISED_DEMAND, awkward_dir)
    )


def test_incremental_feature_refresh_matches_full_recompute(
    spark, awkward_dir, tmp_path
):
    demand_df = read_table(spark, awkward_dir, "zone_demand")
    revisions_df = read_table(spark, awkward_dir, "demand_revisions")
    feature_table = IncrementalFeatureTable(spark, str(tmp_path))
    feature_table.build_once(demand_df)
    change_types = set(
        collect_sorted_rows(
            feature_table.refresh(demand_df, revisions_df), "change_type"
        )
    )
    assert change_types == {("added",), ("changed",), ("removed",)}
    assert feature_table.refresh(demand_df, revisions_df).isEmpty()
    assert_same_rows(
        feature_table.read(), model_features(apply_revisions(demand_df, revisions_df))
    )
