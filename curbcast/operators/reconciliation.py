"""Hierarchical forecast reconciliation, so that zone, district and city forecasts add up.

Adjustments are minimized by weighted least squares, taking each forecast's variance to equal its
value, as for Poisson counts. On a tree this needs one bottom-up and one top-down pass (Hay, Rastogi,
Miklau and Suciu, 2010), using only per-hour aggregations and joins, with no matrix operations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sort_array

from curbcast.columns import COUNT_COL, TIME_COL
from curbcast.functions.numeric import ratio_or_zero, snap_to_zero
from curbcast.operators.areas import area_hierarchy, with_district
from curbcast.operators.features import LAGS, lag_value, time_split
from curbcast.operators.panel import fill_gaps
from curbcast.session import materialize
from curbcast.settings import PICKUPS, TEST_START, Period, SeriesSpec

BASE = "base_prediction"
RECONCILED = "reconciled_prediction"

_AREA_SERIES = SeriesSpec(key="area")


def area_forecasts(
    counts: DataFrame,
    zones: DataFrame,
    period: Period = PICKUPS.period,
    cutoff: date = TEST_START,
) -> DataFrame:
    """Forecast each area's hourly demand from `cutoff` onward as the median of its three lags."""
    area_counts = (
        with_district(counts, zones)
        .withColumn(_AREA_SERIES.key, explode(area_hierarchy()))
        .groupBy(TIME_COL, _AREA_SERIES.key)
        .agg(F.sum(COUNT_COL).alias(COUNT_COL))
    )
    median = sort_array(array(*(lag_value(hours, _AREA_SERIES) for hours in LAGS)))[1]
    forecasts = fill_gaps(area_counts, period, _AREA_SERIES).withColumn(BASE, median)
    return time_split(forecasts, cutoff)[1].select(
        TIME_COL, f"{_AREA_SERIES.key}.*", COUNT_COL, BASE
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add `reconciled_prediction` to the output of `area_forecasts`. A base forecast of 0 stays 0."""
    forecasts = materialize(forecasts)
    zones, districts, city = (
        forecasts.filter(col("area_level") == level)
        for level in ("zone", "district", "city")
    )
    zones = zones.withColumn("estimate", col(BASE))
    districts = materialize(_pool_estimates(districts, zones, trust=1))
    city = _pool_estimates(city, districts, trust=2).withColumn(
        RECONCILED, col("estimate")
    )
    districts = _allocate_to_children(city, districts)
    zones = _allocate_to_children(districts, zones)
    areas = city.unionByName(districts).unionByName(zones, allowMissingColumns=True)
    reconciled = snap_to_zero(col(RECONCILED)).alias(RECONCILED)
    return areas.select(
        TIME_COL, "area_level", "area_name", COUNT_COL, BASE, reconciled
    )


def _pool_estimates(parents: DataFrame, children: DataFrame, trust: int) -> DataFrame:
    """Combine each parent's base forecast and its children's total (`below`) into an `estimate`.

    Uses inverse-variance weighting. `trust` is the number of levels pooled in each child estimate,
    which reduces its variance by that factor relative to a base forecast.
    """
    by_parent = children.groupBy(TIME_COL, col("parent").alias("area_name"))
    child_total = col("below")
    base_forecast = col(BASE)
    pooled = ratio_or_zero(
        (trust + 1) * child_total * base_forecast, child_total + trust * base_forecast
    )
    joined = parents.join(
        by_parent.agg(F.sum("estimate").alias("below")), [TIME_COL, "area_name"]
    )
    return joined.withColumn("estimate", pooled)


def _allocate_to_children(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Scale the children's estimates so that they add up to their parent's reconciled forecast."""
    factor = ratio_or_zero(col(RECONCILED), col("below")).alias("factor")
    factors = parents.select(TIME_COL, col("area_name").alias("parent"), factor)
    scaled = col("estimate") * col("factor")
    return (
        children.join(factors, [TIME_COL, "parent"])
        .withColumn(RECONCILED, scaled)
        .drop("factor")
    )
