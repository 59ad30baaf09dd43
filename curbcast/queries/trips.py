"""Queries that build demand tables from raw trips and audit data quality."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import BASELINE_PREDICTION_COL, TIME_COL
from curbcast.functions.clock import floor_hour
from curbcast.operators import areas, flows, trip_quality
from curbcast.operators.cleaning import valid_events
from curbcast.operators.features import lag_value
from curbcast.operators.panel import count_events, demand_panel
from curbcast.plans.backfill import DailyDemand
from curbcast.plans.feed_merge import FeedMerger
from curbcast.plans.preparation import land_raw_table, prepare_demand, quarantine
from curbcast.session import scratch_folder
from curbcast.settings import PICKUPS, WEEK
from curbcast.sources.tables import read_table, table_path


def land_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trips twice and return the raw table; the second run reuses the existing copy."""
    source_path = table_path(data_dir, "trips")
    raw_dir = scratch_folder(spark, "raw")
    land_raw_table(spark, source_path, raw_dir)
    return land_raw_table(spark, source_path, raw_dir).read()


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time, zone and hour of every valid trip."""
    pickups = read_table(spark, data_dir, "trips").select(PICKUPS.time, PICKUPS.key)
    return valid_events(pickups).withColumn(TIME_COL, floor_hour(PICKUPS.time))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per zone and hour, omitting hours with no trips."""
    return count_events(read_table(spark, data_dir, "trips"))


def prepare_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gap-filled table of pickups per zone and hour."""
    output_dirs = scratch_folder(spark, "raw"), scratch_folder(spark, "demand")
    return prepare_demand(spark, table_path(data_dir, "trips"), *output_dirs).read()


def quarter_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled demand in 15-minute intervals, with a one-week lag as the baseline."""
    step = timedelta(minutes=15)
    spec = replace(PICKUPS, period=replace(PICKUPS.period, step=step))
    panel = demand_panel(read_table(spark, data_dir, "trips"), spec)
    return panel.withColumn(
        BASELINE_PREDICTION_COL, lag_value(WEEK // step)
    ).withColumnRenamed(TIME_COL, "slot_start")


def stage_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from raw trips to the train and test sets."""
    return trip_quality.count_stage_rows(read_table(spark, data_dir, "trips"))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each zone has a demand series, along with its observation density."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    return trip_quality.coverage(trips, zones)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected trips separately, and count validation outcomes per meter vendor."""
    tables = quarantine(
        read_table(spark, data_dir, "trips"), scratch_folder(spark, "quarantine")
    )
    return trip_quality.outcomes_per_vendor(tables.read())


def repeated_trip_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate trip records inflate each zone's demand."""
    return trip_quality.duplicate_impact(read_table(spark, data_dir, "trips"))


def district_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily demand and find the peak hour at the zone, district and city levels."""
    counts = count_events(read_table(spark, data_dir, "trips"))
    return areas.daily_rollup(counts, read_table(spark, data_dir, "taxi_zones"))


def pickup_dropoff_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly pickups and drop-offs to show where there is a taxi surplus or shortage."""
    return areas.flow_balance(read_table(spark, data_dir, "trips"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, share and median duration per origin-destination pair and hour of day."""
    return flows.flows_by_hour(read_table(spark, data_dir, "trips"))


def backfill_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half the month, resume for the rest, rebuild one day, and summarise each day."""
    table = DailyDemand(
        spark, table_path(data_dir, "trips"), scratch_folder(spark, "daily")
    )
    table.backfill(PICKUPS.period.days[:15])
    table.backfill()
    table.rebuild(date(2025, 1, 10))
    return table.summary()


def merge_feed_into_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deduplicated live feed trips into the stored demand table and return the result."""
    merger = FeedMerger(spark, scratch_folder(spark, "merged"))
    merger.load_trips(read_table(spark, data_dir, "trips"))
    merger.merge(read_table(spark, data_dir, "trip_feed"))
    return merger.read()
