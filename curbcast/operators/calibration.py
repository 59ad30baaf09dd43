"""Calibration of stored forecasts: conformal intervals, blending and bootstrap intervals."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    sequence,
    sort_array,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    COUNT_COL,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.functions.clock import is_before
from curbcast.functions.metrics import absolute_error, improvement_pct
from curbcast.functions.numeric import clip_negative
from curbcast.operators.accuracy import comparable, error_sums, without_residue
from curbcast.operators.features import time_split
from curbcast.session import repartition_by_keys

# A Poisson variable of mean 1 exceeds this about once in 10^10 draws.
_MAX_POISSON_WEIGHT = 12


def conformal_intervals(
    predictions: DataFrame, cutoff: date, coverage_pct: int = 90
) -> DataFrame:
    """Add a prediction interval and a coverage flag to each model forecast from `cutoff` on.

    The radius is the split-conformal quantile of the zone's absolute errors before `cutoff`, at
    most one per hour. It is null if there are too few errors for the requested coverage.
    """
    calibration_df, test_df = time_split(
        predictions.filter(isnotnull(MODEL_PREDICTION_COL)), cutoff
    )
    quantile_rank = ceil((F.count("*") + 1) * coverage_pct / 100).cast("int")
    sorted_errors = sort_array(collect_list(absolute_error(MODEL_PREDICTION_COL)))
    radii = calibration_df.groupBy(ZONE_COL).agg(
        try_element_at(sorted_errors, quantile_rank).alias("radius")
    )
    forecast = col(MODEL_PREDICTION_COL)
    radius = col("radius")
    return test_df.join(radii, ZONE_COL, "left").select(
        TIME_COL,
        ZONE_COL,
        COUNT_COL,
        MODEL_PREDICTION_COL,
        radius,
        clip_negative(forecast - radius).alias("lower_bound"),
        (forecast + radius).alias("upper_bound"),
        (absolute_error(MODEL_PREDICTION_COL) <= radius).alias("covered"),
    )


def blend_scores(predictions: DataFrame, cutoff: date) -> DataFrame:
    """Fit a per-zone blend of model and baseline before `cutoff` and score it on the rest.

    The squared error is quadratic in the model weight, so the optimum is the least-squares weight
    clipped to [0, 1]. If the training rows cannot distinguish the two forecasts, the weight is 1.
    """
    is_train = is_before(TIME_COL, cutoff)
    baseline = col(BASELINE_PREDICTION_COL)
    forecast_diff = col(MODEL_PREDICTION_COL) - baseline

    def train_sum(value: Column) -> Column:
        return F.sum(when(is_train, value)).over(Window.partitionBy(ZONE_COL))

    def holdout_mae(prediction_col: str) -> Column:
        return avg(when(~is_train, absolute_error(prediction_col)))

    unclipped_weight = try_divide(
        train_sum((col(COUNT_COL) - baseline) * forecast_diff),
        train_sum(forecast_diff * forecast_diff),
    )
    return (
        comparable(predictions)
        .withColumn(
            "model_weight", greatest(least(unclipped_weight, lit(1.0)), lit(0.0))
        )
        .withColumn("blend", baseline + col("model_weight") * forecast_diff)
        .groupBy(ZONE_COL)
        .agg(
            F.max("model_weight").alias("model_weight"),
            count_if(~is_train).alias("testing_rows"),
            holdout_mae(BASELINE_PREDICTION_COL).alias("baseline_mae"),
            holdout_mae(MODEL_PREDICTION_COL).alias("model_mae"),
            holdout_mae("blend").alias("blend_mae"),
        )
        .transform(without_residue)
    )


def bootstrap_gain_interval(
    predictions: DataFrame, confidence_level: float = 0.95, num_draws: int = 1000
) -> DataFrame:
    """Return one row with the model's MAE improvement and its percentile bootstrap interval.

    Errors are correlated within a zone, so whole zones are resampled. This Poisson bootstrap
    derives each weight from a hash of the zone and draw. Tasks need no data from other zones,
    weights are deterministic across retries, and each task shuffles one row per draw.
    """
    draw = col("draw")
    is_original = draw == 0
    weight = when(is_original, 1).otherwise(_poisson_weight(col("noise")))
    gains = (
        repartition_by_keys(error_sums(predictions, ZONE_COL), ZONE_COL)
        .withColumn("draw", explode(sequence(lit(0), lit(num_draws))))
        .withColumn("noise", xxhash64(ZONE_COL, draw))
        .withColumn("weight", weight)
        .groupBy(draw)
        .agg(
            F.count("*").alias("zone_count"),
            improvement_pct(
                F.sum(col("weight") * col("baseline_error")),
                F.sum(col("weight") * col("model_error")),
            ).alias("gain"),
        )
    )

    def gain_percentile(fraction: float) -> Column:
        # Round to ten decimals because the last bits depend on floating-point summation order.
        return F.round(percentile(when(~is_original, col("gain")), fraction), 10)

    return gains.agg(
        coalesce(F.max("zone_count"), lit(0)).alias("zone_count"),
        F.max(when(is_original, col("gain"))).alias("mae_improvement"),
        gain_percentile((1 - confidence_level) / 2).alias("lower_bound"),
        gain_percentile((1 + confidence_level) / 2).alias("upper_bound"),
    )


def _poisson_weight(hash_value: Column) -> Column:
    """Map a uniform signed 64-bit integer to a Poisson(1) sample using the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_WEIGHT))
    thresholds = [int((cdf - 0.5) * 2**64) for cdf in accumulate(pmf)]
    weight = when(hash_value < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        weight = weight.when(hash_value < threshold, count)
    return weight.otherwise(_MAX_POISSON_WEIGHT)
