"""Impute counts lost to outages as the product of a zone factor and an hour factor."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, row_number, struct

from curbcast.columns import COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.clock import to_epoch_hour
from curbcast.operators.features import series_window
from curbcast.operators.series_quality import find_missing_counts
from curbcast.session import materialize


def impute_missing_counts(demand: DataFrame, iterations: int = 10) -> DataFrame:
    """Return every null count and missing hour with its `imputed_count`.

    The estimate is null if the zone or the hour has no observed counts.
    """
    zone_factors, hour_factors = fit_factors(demand, iterations)
    estimate = col("zone_factor") * col("hour_factor")
    return (
        find_missing_counts(demand)
        .join(zone_factors, ZONE_COL, "left")
        .join(hour_factors, to_epoch_hour(TIME_COL) == col("hour"), "left")
        .select(TIME_COL, ZONE_COL, "hole_type", estimate.alias("imputed_count"))
    )


def fit_factors(demand: DataFrame, iterations: int = 10) -> tuple[DataFrame, DataFrame]:
    """Fit zone and hour factors whose products match the observed totals per zone and per hour.

    Uses iterative proportional fitting: each iteration updates the zone factors, then the hour
    factors. This needs only the marginal totals and which cells are observed, so it runs over each
    zone's few contiguous observed intervals instead of its rows. Zone data stays on the executors;
    only one value per hour is exchanged with the driver.
    """
    if iterations < 1:
        raise ValueError("At least one sweep is needed")
    observed_df = demand.filter(isnotnull(COUNT_COL)).withColumn(
        "hour", to_epoch_hour(TIME_COL)
    )
    intervals_df = materialize(_find_observed_intervals(observed_df))
    hourly_totals = (
        observed_df.groupBy("hour")
        .agg(F.sum(COUNT_COL).alias("trips"))
        .toArrow()
        .sort_by("hour")
    )
    hours = hourly_totals["hour"].to_numpy()
    trips = hourly_totals["trips"].to_numpy()

    factors = np.ones(len(hours))
    for _ in range(iterations):
        fit_kwargs = {"hours": hours, "factors": factors}
        deltas_df = intervals_df.mapInArrow(
            partial(_iter_factor_deltas, **fit_kwargs), "position long, step double"
        )
        delta_sums = deltas_df.groupBy("position").agg(F.sum("step")).toArrow()
        deltas = np.bincount(
            delta_sums[0].to_numpy(), delta_sums[1].to_numpy(), len(hours) + 1
        )
        factors = _safe_divide(trips, np.cumsum(deltas)[:-1])

    schema = f"{ZONE_COL} bigint, zone_factor double"
    zone_factors = intervals_df.mapInArrow(
        partial(_iter_zone_factors, **fit_kwargs), schema
    )
    hour_factors = pa.table({"hour": hours, "hour_factor": factors})
    return zone_factors, demand.sparkSession.createDataFrame(hour_factors)


def _find_observed_intervals(observed_df: DataFrame) -> DataFrame:
    """Return each zone's total trips and the first and last hour of each contiguous interval."""
    interval_id = col("hour") - row_number().over(series_window())
    bounds = struct("first", "last")
    return (
        observed_df.withColumn("stretch", interval_id)
        .groupBy(ZONE_COL, "stretch")
        .agg(
            F.sum(COUNT_COL).alias("trips"),
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
        )
        .groupBy(ZONE_COL)
        .agg(F.sum("trips").alias("trips"), collect_list(bounds).alias("known"))
        .withColumn(ZONE_COL, col(ZONE_COL).cast("bigint"))
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.zeros(len(numerators)), where=denominators > 0
    )


def _fit_zone_factors(
    batch: pa.RecordBatch, hours: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zone factors and the change in their sum at each position in `hours`."""
    intervals = batch["known"].flatten()
    zone_indices = np.repeat(np.arange(batch.num_rows), batch["known"].value_lengths())
    starts = np.searchsorted(hours, intervals.field("first"))
    stops = np.searchsorted(hours, intervals.field("last")) + 1
    prefix_sums = np.concatenate([[0], np.cumsum(factors)])
    denominators = np.bincount(zone_indices, prefix_sums[stops] - prefix_sums[starts])
    zone_factors = _safe_divide(batch["trips"].to_numpy(), denominators)
    increments, decrements = (
        np.bincount(positions, zone_factors[zone_indices], len(hours) + 1)
        for positions in (starts, stops)
    )
    return zone_factors, increments - decrements


def _iter_factor_deltas(
    batches: Iterator[pa.RecordBatch], hours: np.ndarray, factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, deltas = _fit_zone_factors(batch, hours, factors)
        positions = np.flatnonzero(deltas)
        yield pa.record_batch({"position": positions, "step": deltas[positions]})


def _iter_zone_factors(
    batches: Iterator[pa.RecordBatch], hours: np.ndarray, factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        zone_factors, _ = _fit_zone_factors(batch, hours, factors)
        yield pa.record_batch({ZONE_COL: batch[ZONE_COL], "zone_factor": zone_factors})
