"""Weekly demand profiles and normalized daily shapes per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    median,
    stddev_samp,
    transform,
    try_divide,
    when,
)

from curbcast.columns import COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.calendar import weekday_and_hour
from curbcast.functions.numeric import array_sum
from curbcast.session import repartition_by_keys
from curbcast.settings import HOURS_PER_DAY

SHAPE = "shape"


def weekly_profile(demand: DataFrame) -> DataFrame:
    """Compute the mean, median and standard deviation of non-null counts by zone and hour of week.

    `seasonal_index` is the mean divided by the zone's overall mean. Each group has only one row per
    week, too few to benefit from partial aggregation, so one shuffle by zone serves both the
    aggregation and the window.
    """
    zone_window = Window.partitionBy(ZONE_COL)
    zone_mean = F.sum("_trips").over(zone_window) / F.sum("observed_hours").over(
        zone_window
    )
    return (
        repartition_by_keys(demand.filter(isnotnull(COUNT_COL)), ZONE_COL)
        .groupBy(ZONE_COL, *weekday_and_hour(TIME_COL))
        .agg(
            count("*").alias("observed_hours"),
            avg(COUNT_COL).alias("mean_demand"),
            median(COUNT_COL).alias("median_demand"),
            stddev_samp(COUNT_COL).alias("stddev_demand"),
            F.sum(COUNT_COL).alias("_trips"),
        )
        .withColumn("seasonal_index", try_divide("mean_demand", zone_mean))
        .drop("_trips")
    )


def daily_shapes(demand: DataFrame, min_trips: int = 100) -> DataFrame:
    """Compute each zone's mean count per hour of day, normalized to sum to 1, as the array `shape`.

    Zones with fewer than `min_trips` trips are excluded as too sparse for a meaningful shape.
    """
    hourly_means = (
        coalesce(F.max(when(col("hour") == hour, col("mean"))), lit(0.0))
        for hour in range(HOURS_PER_DAY)
    )
    return (
        demand.filter(isnotnull(COUNT_COL))
        .groupBy(ZONE_COL, F.hour(TIME_COL).alias("hour"))
        .agg(F.sum(COUNT_COL).alias("trips"), avg(COUNT_COL).alias("mean"))
        .groupBy(ZONE_COL)
        .agg(F.sum("trips").alias("total_trips"), array(*hourly_means).alias("means"))
        .filter(col("total_trips") >= max(min_trips, 1))
        .withColumn("day", array_sum("means"))
        .select(
            ZONE_COL,
            "total_trips",
            transform("means", lambda mean: mean / col("day")).alias(SHAPE),
        )
    )
