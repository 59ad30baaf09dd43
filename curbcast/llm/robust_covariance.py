"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

The estimate is initialized at the coordinate-wise median and refined with concentration steps
(Rousseeuw and Van Driessen, 1999): refit on the rows nearest to the current estimate until the
determinant converges. Each step scans all rows once, aggregating by distance bin before shuffling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    median,
    sequence,
    struct,
    transform,
    when,
)

from curbcast.llm.frames import materialize

_BINS_PER_LOG_UNIT = 32
_LOG_DET_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def squared_mahalanobis(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from `centre`, given `precision`."""
    terms = (
        f"{1 if i == j else 2} * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        f" * precision[{i * num_dims + j}]"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    return expr(" + ".join(terms))


def fit_robust_covariance(
    df: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.6,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate `centre`, row-major `precision` and `log_det` of `vector` for each `scope`.

    The estimates use the most concentrated `support_fraction` of each scope and are rescaled to be
    consistent for normal data. The squares of `min_stddevs` are added to the variances to keep the
    covariance invertible when most rows have the same value for a feature. Rows tied at the
    support boundary split the remaining weight equally.
    """
    num_dims = len(min_stddevs)
    ridge = [
        stddev**2 * (i == j)
        for i, stddev in enumerate(min_stddevs)
        for j in range(num_dims)
    ]
    # Round to limit the number of distinct values the exact median holds in memory.
    medians = array(*(median(F.round(col("vector")[i], 2)) for i in range(num_dims)))
    initial_df = df.groupBy("scope").agg(
        medians.alias("centre"), lit(ridge).alias("covariance")
    )
    inverse = _invert_covariance(num_dims)
    estimates_df = materialize(
        initial_df.select("scope", "centre", inline(array(inverse)))
    )

    for step in range(max_steps):
        refitted_df = _concentration_step(
            df.join(estimates_df, "scope"), num_dims, support_fraction, ridge
        )
        estimates_df = materialize(
            refitted_df.select("scope", "centre", "before", inline(array(inverse)))
        )
        is_improving = col("before") - col("log_det") > _LOG_DET_TOLERANCE
        if step and estimates_df.filter(is_improving).isEmpty():
            break
    return estimates_df.drop("before")


def _concentration_step(
    df: DataFrame, num_dims: int, support_fraction: float, ridge: Sequence[float]
) -> DataFrame:
    """Refit each scope's mean and covariance on its nearest rows; `before` is the old `log_det`."""
    moments = {f"m{i}": f"vector[{i}]" for i in range(num_dims)} | {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    }
    distance_bin = floor(_BINS_PER_LOG_UNIT * log(squared_mahalanobis(num_dims) + 0.01))
    bins_df = df.groupBy(
        "scope", col("log_det").alias("before"), distance_bin.alias("bin")
    ).agg(
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {m}") for m, term in moments.items()),
    )
    scope_window = Window.partitionBy("scope")
    preceding_count = F.sum("n").over(scope_window.orderBy("bin")) - col("n")
    remaining_support = (
        support_fraction * F.sum("n").over(scope_window) - preceding_count
    )
    means_df = (
        bins_df.withColumn("share", least(remaining_support / col("n"), lit(1.0)))
        .filter("share > 0")
        .groupBy("scope", "before")
        .agg(*(expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments))
    )
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, num_dims), num_dims + 2
    )
    covariance_exprs = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {ridge[i * num_dims + j]}D"
        for i in range(num_dims)
        for j in range(num_dims)
    )
    return means_df.select(
        "scope",
        "before",
        array(*(f"m{i}" for i in range(num_dims))).alias("centre"),
        array(*map(expr, covariance_exprs)).alias("covariance"),
    )


def _invert_covariance(num_dims: int) -> Column:
    """Compute the inverse and log determinant of positive definite `covariance` by Gauss-Jordan."""

    def eliminate_column(acc: Column, k: Column) -> Column:
        matrix = acc["precision"]
        pivot = matrix[k * num_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            i = (index / num_dims).cast("int")
            j = index % num_dims
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - matrix[i * num_dims + k] * matrix[k * num_dims + j] / pivot
                )
            )

        log_det = acc["log_det"] + log(pivot)
        return struct(
            transform(matrix, update_entry).alias("precision"), log_det.alias("log_det")
        )

    initial_state = struct(
        col("covariance").alias("precision"), lit(0.0).alias("log_det")
    )
    return aggregate(
        sequence(lit(0), lit(num_dims - 1)), initial_state, eliminate_column
    )
