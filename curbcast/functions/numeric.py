"""Null-preserving numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, when


def clip_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace magnitudes below `tolerance` with exactly 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 where the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
