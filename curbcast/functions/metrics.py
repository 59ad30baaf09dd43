"""Forecast error metrics. Aggregates weight all rows equally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, sqrt, try_divide

from curbcast.columns import COUNT_COL
from curbcast.functions.numeric import ratio_or_zero

# Two errors that differ by no more than this count as equal.
TIE_TOLERANCE = 1e-9


def absolute_error(predicted: str, actual: str = COUNT_COL) -> Column:
    """Return the absolute forecast error for each row."""
    return expr(f"abs(`{actual}` - `{predicted}`)")


def mae(predicted: str, actual: str = COUNT_COL) -> Column:
    """Return the mean absolute error."""
    return avg(absolute_error(predicted, actual))


def rmse(predicted: str, actual: str = COUNT_COL) -> Column:
    """Return the root mean squared error."""
    error = absolute_error(predicted, actual).cast("double")
    return sqrt(avg(error * error))


def wape(predicted: str, actual: str = COUNT_COL) -> Column:
    """Return the weighted absolute percentage error as a fraction, or 0 if total demand is 0."""
    return ratio_or_zero(F.sum(absolute_error(predicted, actual)), F.sum(F.abs(actual)))


METRICS = {"mae": mae, "rmse": rmse, "wape": wape}


def scores(
    predicted: str, prefix: str = "", metric_names: Sequence[str] = tuple(METRICS)
) -> list[Column]:
    """Return aliased metric expressions for a prediction column, for use in a single `agg`."""
    return [METRICS[name](predicted).alias(prefix + name) for name in metric_names]


def improvement_pct(baseline_error: Column, model_error: Column) -> Column:
    """Return the percentage error reduction over the baseline, or null if its error is 0."""
    return try_divide(baseline_error - model_error, baseline_error) * 100
