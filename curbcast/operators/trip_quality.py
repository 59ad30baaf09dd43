"""Data quality audits for raw trips: rejected rows, duplicates and row counts per stage."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    xxhash64,
)

from curbcast.columns import COUNT_COL, FEATURES, TIME_COL, ZONE_COL
from curbcast.functions.clock import is_before, to_epoch_hour
from curbcast.operators.cleaning import is_allowed_key, narrow_key, valid_events
from curbcast.operators.features import has_full_history, with_history_features
from curbcast.operators.panel import demand_panel
from curbcast.settings import PICKUPS, TEST_START, EventSpec

_WHOLE_ROWS_PER_TASK = 300_000
# The minimum support (fraction of rows) that `freqItems` accepts.
_MIN_SUPPORT = 1e-4


def count_stage_rows(
    trips: DataFrame, spec: EventSpec = PICKUPS, cutoff: date = TEST_START
) -> DataFrame:
    """Return one row with each stage's row count, from raw trips to the train and test sets."""
    panel = demand_panel(trips, spec)
    is_feature_row = has_full_history()
    is_before_cutoff = is_before(TIME_COL, cutoff)
    derived_counts = with_history_features(panel).agg(
        F.sum(COUNT_COL).alias("valid_rows"),
        count("*").alias("hourly_rows"),
        count_if(is_feature_row).alias("feature_rows"),
        lit(len(panel.columns) + len(FEATURES)).alias("feature_columns"),
        count_if(is_feature_row & is_before_cutoff).alias("training_rows"),
        count_if(is_feature_row & ~is_before_cutoff).alias("testing_rows"),
    )
    # Counting raw rows separately reads no columns and preserves filter pushdown in the other scan.
    raw_counts = trips.agg(count("*").alias("raw_rows"))
    counts = raw_counts.unionByName(derived_counts, allowMissingColumns=True)
    return counts.agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in counts.columns)
    )


def coverage(
    trips: DataFrame, zones: DataFrame, spec: EventSpec = PICKUPS
) -> DataFrame:
    """Summarize trip coverage for every allowed zone that is in `zones` or has valid trips."""
    zone_stats = (
        valid_events(trips, spec)
        .groupBy(col(spec.key).alias(ZONE_COL), to_epoch_hour(spec.time))
        .agg(
            count("*").alias(COUNT_COL),
            F.min(spec.time).alias("first_pickup"),
            F.max(spec.time).alias("last_pickup"),
        )
        .groupBy(ZONE_COL)
        .agg(
            F.sum(COUNT_COL).alias(COUNT_COL),
            count("*").cast("int").alias("active_hours"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )
    zone_lookup = zones.filter(is_allowed_key("locationid", spec)).select(
        narrow_key("locationid", spec).alias(ZONE_COL), "zone_name"
    )
    return (
        zone_stats.join(zone_lookup, ZONE_COL, "full")
        .select(
            ZONE_COL,
            "zone_name",
            isnotnull(COUNT_COL).alias("has_series"),
            *zone_stats.columns[1:],
        )
        .fillna(0, [COUNT_COL, "active_hours"])
    )


def count_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate `rows`, adding each row's exact occurrence count as the column `name`.

    Most rows are unique, so map-side aggregation would only buffer a task's entire input in memory.
    Rows are hash-partitioned first, with the partition count scaled to the input size. Only rows
    frequent enough to skew a partition are aggregated before the shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(rows.count() / _WHOLE_ROWS_PER_TASK), parallelism)
    hashed_df = rows.withColumn("_hash", xxhash64(*rows.columns))
    (frequent_hashes,) = hashed_df.freqItems(
        ["_hash"], max(1 / num_partitions, _MIN_SUPPORT)
    ).first()
    is_frequent = col("_hash").isin(frequent_hashes)
    frequent_counts, infrequent_counts = (
        subset_df.groupBy(hashed_df.columns).agg(count("*").alias(name))
        for subset_df in (
            hashed_df.filter(is_frequent),
            hashed_df.filter(~is_frequent).repartition(num_partitions, "_hash"),
        )
    )
    return frequent_counts.union(infrequent_counts).drop("_hash")


def duplicate_impact(trips: DataFrame, spec: EventSpec = PICKUPS) -> DataFrame:
    """Measure how much exact duplicate rows inflate each zone's demand.

    Duplicates are found by grouping on all columns, which avoids skew from high-volume zones.
    """
    row_count = F.sum("trip_rows")
    distinct_count = F.sum("distinct_trips")
    has_duplicates = col("trip_rows") > col("distinct_trips")
    return (
        count_duplicates(valid_events(trips, spec), "_copies")
        .groupBy(col(spec.key).alias(ZONE_COL), to_epoch_hour(spec.time))
        .agg(F.sum("_copies").alias("trip_rows"), count("*").alias("distinct_trips"))
        .groupBy(ZONE_COL)
        .agg(
            row_count.alias("trip_rows"),
            distinct_count.alias("distinct_trips"),
            ((row_count - distinct_count) / row_count).alias("repeated_share"),
            count_if(has_duplicates).cast("int").alias("inflated_hours"),
        )
    )


def outcomes_per_vendor(validated_df: DataFrame) -> DataFrame:
    """Count rows per `vendorid` and `outcome`, with each outcome's share of the vendor's rows."""
    vendor_rows = F.sum("trip_rows").over(Window.partitionBy("vendorid"))
    return (
        validated_df.groupBy("vendorid", "outcome")
        .agg(count("*").alias("trip_rows"))
        .withColumn("vendor_share", col("trip_rows") / vendor_rows)
    )


def trips_per_delivery(trips: DataFrame, spec: EventSpec = PICKUPS) -> DataFrame:
    """Count valid trips and non-null airport fees per `delivery` and zone."""
    return (
        valid_events(trips, spec)
        .groupBy("delivery", col(spec.key).alias(ZONE_COL))
        .agg(
            count("*").alias(COUNT_COL), count("airport_fee").alias("airport_fee_rows")
        )
    )
