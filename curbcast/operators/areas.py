"""Geographic demand aggregations: district and city rollups, and zone inflow and outflow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, hour, inline, lit, max_by, struct

from curbcast.columns import COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.clock import to_date
from curbcast.operators.panel import count_events, fill_gaps
from curbcast.session import repartition_by_keys
from curbcast.settings import DROPOFFS, HOURS_PER_DAY, PICKUPS, EventSpec, SeriesSpec

UNKNOWN_DISTRICT = "Unknown"
ALL_ZONES = "All zones"


def with_district(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `district` from the zone lookup, using 'Unknown' if it is null or unmatched."""
    district_lookup = zones.select(col("locationid").alias(ZONE_COL), "district")
    return df.join(district_lookup, ZONE_COL, "left").fillna(
        UNKNOWN_DISTRICT, ["district"]
    )


def daily_rollup(hourly_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily trip totals and peak hours at zone, district and city level.

    The input is pre-aggregated, so exploding to three levels triples hourly rows, not raw trips.
    """
    group_cols = ["pickup_date", "area_level", "area_name"]
    busiest_then_earliest = col("trips") * HOURS_PER_DAY - col("hour")
    return (
        with_district(hourly_counts, zones)
        .select(
            to_date(TIME_COL).alias("pickup_date"),
            inline(area_hierarchy()),
            TIME_COL,
            COUNT_COL,
        )
        .groupBy(*group_cols, hour(TIME_COL).alias("hour"))
        .agg(F.sum(COUNT_COL).alias("trips"))
        .groupBy(group_cols)
        .agg(
            F.sum("trips").alias(COUNT_COL),
            max_by("hour", busiest_then_earliest).alias("peak_hour"),
            F.max("trips").alias("peak_trips"),
        )
    )


def area_hierarchy() -> Column:
    """Build an array of (`area_level`, `area_name`, `parent`) for zone, district and city."""
    names = [col(ZONE_COL).cast("string"), col("district"), lit(ALL_ZONES), lit("")]
    areas = (
        struct(
            lit(level).alias("area_level"),
            name.alias("area_name"),
            parent.alias("parent"),
        )
        for level, name, parent in zip(("zone", "district", "city"), names, names[1:])
    )
    return array(*areas)


def flow_balance(
    trips: DataFrame, pickups: EventSpec = PICKUPS, dropoffs: EventSpec = DROPOFFS
) -> DataFrame:
    """Return gap-filled hourly pickups and drop-offs per zone, and net inflow since midnight.

    A trip's pickup and drop-off are validated and counted independently.
    """
    if pickups.period != dropoffs.period:
        raise ValueError("Pickups and drop-offs must be counted over the same period")
    time_col = "hour_start"
    event_counts = count_events(
        trips, pickups, SeriesSpec(time_col, value="pickups")
    ).unionByName(
        count_events(trips, dropoffs, SeriesSpec(time_col, value="dropoffs")),
        allowMissingColumns=True,
    )
    hourly_counts = (
        repartition_by_keys(event_counts.fillna(0, ["pickups", "dropoffs"]), ZONE_COL)
        .groupBy(time_col, ZONE_COL)
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    day_to_date_window = (
        Window.partitionBy(ZONE_COL, to_date(time_col))
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        fill_gaps(hourly_counts, pickups.period, SeriesSpec(time_col))
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("day_net_inflow", F.sum("net_inflow").over(day_to_date_window))
    )
