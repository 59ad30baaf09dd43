"""Validation filters and rejection reasons for raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from curbcast.functions.clock import is_before, in_period
from curbcast.settings import PICKUPS, EventSpec

VALID = "valid"
_SMALLINT = range(-(2**15), 2**15)


def is_allowed_key(key_col: str, spec: EventSpec = PICKUPS) -> Column:
    """Check that `key_col` is within `spec.key_range`, or non-null if no range is set."""
    return (
        col(key_col).between(*spec.key_range) if spec.key_range else isnotnull(key_col)
    )


def narrow_key(key_col: str, spec: EventSpec = PICKUPS) -> Column:
    """Downcast a valid key to smallint if the whole key range fits; otherwise leave it as is."""
    fits_smallint = spec.key_range and all(
        bound in _SMALLINT for bound in spec.key_range
    )
    return col(key_col).cast("smallint") if fits_smallint else col(key_col)


def valid_events(events: DataFrame, spec: EventSpec = PICKUPS) -> DataFrame:
    """Return events with a timestamp in the period and an allowed key, keeping duplicates.

    Both filters are plain comparisons, which drop nulls and are pushed down to the Parquet scan.
    The key is downcast after filtering so that it cannot overflow.
    """
    valid_df = events.filter(
        in_period(spec.time, spec.period) & is_allowed_key(spec.key, spec)
    )
    return valid_df.withColumn(spec.key, narrow_key(spec.key, spec))


def validation_outcome(spec: EventSpec = PICKUPS) -> Column:
    """Return an event's first rejection reason, or 'valid' if `valid_events` would keep it."""
    return (
        when(isnull(spec.time), "missing_time")
        .when(isnull(spec.key), "missing_zone")
        .when(is_before(spec.time, spec.period.start), "before_period")
        .when(~is_before(spec.time, spec.period.end), "after_period")
        .when(~is_allowed_key(spec.key, spec), "bad_zone")
        .otherwise(VALID)
    )
