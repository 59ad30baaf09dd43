"""Aggregate raw events into a panel with exactly one count per time slot and observed key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, lag, lead, lit, sequence, when

from curbcast.functions.clock import in_period, slot_index, slot_start, time_window
from curbcast.operators.cleaning import valid_events
from curbcast.session import repartition_by_keys
from curbcast.settings import DEMAND, PICKUPS, EventSpec, Period, SeriesSpec


def count_events(
    events: DataFrame, spec: EventSpec = PICKUPS, series: SeriesSpec = DEMAND
) -> DataFrame:
    """Count valid events per slot and key, omitting empty slots. Also supports streaming input.

    Partial aggregation runs before the shuffle, so even a hot key with a third of all events
    shuffles at most one row per slot and task.
    """
    slot = time_window(spec.time, spec.period.step).getField("start")
    return (
        valid_events(events, spec)
        .groupBy(slot.alias(series.time), col(spec.key).alias(series.key))
        .agg(count("*").cast("int").alias(series.value))
    )


def fill_gaps(
    observed: DataFrame,
    period: Period,
    series: SeriesSpec = DEMAND,
    flag: str | None = None,
) -> DataFrame:
    """Fill in the missing time slots for every key observed in the period.

    `observed` must have at most one row per slot and key. Existing rows keep their values,
    including nulls; filled rows have 0 in all columns except time and key. `flag` names an
    optional boolean column that marks filled rows.

    Each row is exploded over the gap after it, and a key's first row also over the gap before it.
    This needs one shuffle of the observed rows and no join with a time grid, and leaves the panel
    partitioned by key for downstream window functions.
    """
    value_cols = observed.drop(series.time, series.key).columns
    key_window = Window.partitionBy(series.key).orderBy("_own")
    observed_slot = col("_own")
    slot = col("_slot")
    fill_bounds = {
        "_first": when(lag(observed_slot).over(key_window).isNull(), 0).otherwise(
            observed_slot
        ),
        "_last": lead(observed_slot, 1, period.slot_count).over(key_window) - 1,
    }
    is_filled = slot != observed_slot
    return (
        repartition_by_keys(observed.filter(in_period(series.time, period)), series.key)
        .withColumn("_own", slot_index(series.time, period))
        .withColumns(fill_bounds)
        .withColumn("_slot", explode(sequence("_first", "_last", lit(1))))
        .select(
            slot_start(slot, period).alias(series.time),
            series.key,
            *(
                when(is_filled, 0).otherwise(col(name)).alias(name)
                for name in value_cols
            ),
            *([is_filled.alias(flag)] if flag else []),
        )
    )


def demand_panel(
    events: DataFrame, spec: EventSpec = PICKUPS, series: SeriesSpec = DEMAND
) -> DataFrame:
    """Count valid events per slot of the period, zero-filled, for every key with a valid event."""
    return fill_gaps(count_events(events, spec, series), spec.period, series)


def distinct_keys(df: DataFrame, series: SeriesSpec = DEMAND) -> DataFrame:
    """Return the distinct series keys in ascending order."""
    return df.select(series.key).distinct().orderBy(series.key)
