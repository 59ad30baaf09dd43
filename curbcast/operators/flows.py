"""Origin-destination trip counts and durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, isnotnull, lit, when

from curbcast.columns import COUNT_COL
from curbcast.operators.cleaning import is_allowed_key, narrow_key, valid_events
from curbcast.operators.ranking import with_running_totals
from curbcast.session import detect_skewed_keys, repartition_by_keys
from curbcast.settings import DROPOFFS, PICKUPS, EventSpec

UNKNOWN_ZONE = 0
_MICROS_PER_MINUTE = 60_000_000


def flows_by_hour(
    trips: DataFrame, pickups: EventSpec = PICKUPS, dropoffs: EventSpec = DROPOFFS
) -> DataFrame:
    """Count valid trips by origin, destination and hour of day, with share and median duration.

    Destinations outside the allowed zones map to UNKNOWN_ZONE. The median is exact and uses only
    positive durations. A route that fits in one task is shuffled once and sorted there. Skewed
    routes are pre-aggregated by duration and ranked with range-partitioned running totals, so a
    hot route is never sorted in a single task.
    """
    origin_keys = [pickups.key, "hour"]
    route_keys = [pickups.key, dropoffs.key, "hour"]
    duration_micros = expr(
        f"(`{dropoffs.time}` - `{pickups.time}`) div INTERVAL 1 MICROSECOND"
    )
    destination = when(
        is_allowed_key(dropoffs.key, dropoffs), narrow_key(dropoffs.key, dropoffs)
    )
    valid_trips = valid_events(trips, pickups).select(
        pickups.key,
        destination.otherwise(lit(UNKNOWN_ZONE).cast("smallint")).alias(dropoffs.key),
        hour(pickups.time).alias("hour"),
        when(duration_micros > 0, duration_micros).alias("micros"),
    )
    is_skewed, unskewed_count = detect_skewed_keys(valid_trips, *route_keys)
    skewed = _rank_by_range(valid_trips.filter(is_skewed), route_keys)
    unskewed = _rank_within_partitions(
        valid_trips.filter(~is_skewed), route_keys, unskewed_count
    )
    flows = _summarize_routes(skewed, route_keys).union(
        _summarize_routes(unskewed, route_keys)
    )
    share = (
        col(COUNT_COL) / F.sum(COUNT_COL).over(Window.partitionBy(origin_keys))
    ).alias("origin_share")
    return flows.select(*route_keys, COUNT_COL, share, "timed_trips", "median_minutes")


def _rank_by_range(trips: DataFrame, route_keys: Sequence[str]) -> DataFrame:
    """Count trips by route and duration, adding each route's running and total timed trip counts."""
    timed_count = when(isnotnull("micros"), col("count")).otherwise(0)
    histogram = trips.groupBy(*route_keys, "micros").count()
    return with_running_totals(
        histogram, [col("micros")], {"timed": timed_count}, route_keys
    )


def _rank_within_partitions(
    trips: DataFrame, route_keys: Sequence[str], row_count: int
) -> DataFrame:
    """Add the same columns as `_rank_by_range` to each trip, using one shuffle and one sort."""
    duration_window = Window.partitionBy(*route_keys).orderBy("micros")
    running_window = duration_window.rowsBetween(Window.unboundedPreceding, 0)
    route_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return repartition_by_keys(trips, *route_keys, size=row_count).withColumns(
        {
            "count": lit(1),
            "timed": count("micros").over(running_window),
            "all_timed": count("micros").over(route_window),
        }
    )


def _summarize_routes(ranked: DataFrame, route_keys: Sequence[str]) -> DataFrame:
    lower_median, upper_median = (
        F.min(when(2 * col("timed") >= col("all_timed") + offset, col("micros")))
        for offset in (0, 1)
    )
    return ranked.groupBy(*route_keys).agg(
        F.sum("count").alias(COUNT_COL),
        F.max("all_timed").alias("timed_trips"),
        ((lower_median / 2 + upper_median / 2) / _MICROS_PER_MINUTE).alias(
            "median_minutes"
        ),
    )
