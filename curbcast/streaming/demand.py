"""Streaming demand aggregation. State is bounded to one count per zone and hour in the period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import KEY_COLS, COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.clock import is_before, time_window
from curbcast.operators.cleaning import valid_events
from curbcast.operators.panel import count_events, fill_gaps
from curbcast.settings import PICKUPS, WEEK, EventSpec
from curbcast.sources.keyed import KeyedTable
from curbcast.streaming.job import StreamJob, upsert_into


class DemandStream(StreamJob):
    """Incrementally updates the hourly demand table from incoming trip files."""

    reads = "trips"

    def __init__(
        self, spark: SparkSession, folder: str, spec: EventSpec = PICKUPS
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.counts = KeyedTable(spark, self.path("counts"), KEY_COLS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return upsert_into(self.counts, count_events(stream_df, self.spec))

    def read(self) -> DataFrame:
        """Return the gap-filled demand table. Zero counts are added on read rather than stored."""
        return fill_gaps(self.counts.read(), self.spec.period)


class SurgeAlerts(StreamJob):
    """Alerts on hours with at least `min_trips` trips and `factor` times the prior week's count.

    A single aggregation counts each trip twice: as demand in its own hour, and as the baseline for
    the same hour a week later. This lets a late trip update or retract the following week's alert.
    """

    reads = "trips"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: EventSpec = PICKUPS,
        min_trips: int = 3,
        factor: float = 2,
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.min_trips = min_trips
        self.factor = factor
        self.alerts = KeyedTable(spark, self.path("alerts"), KEY_COLS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        period = self.spec.period
        week_offset = col("weeks_later")
        slot_start = time_window("counts_at", period.step).getField("start")
        candidates_df = (
            valid_events(stream_df, self.spec)
            .withColumn("weeks_later", explode(lit([0, 1])))
            .withColumn("counts_at", col(self.spec.time) + lit(WEEK) * week_offset)
            .filter(
                ~is_before("counts_at", period.start + WEEK)
                & is_before("counts_at", period.end)
            )
            .groupBy(slot_start.alias(TIME_COL), col(self.spec.key).alias(ZONE_COL))
            .agg(
                count_if(week_offset == 0).cast("int").alias(COUNT_COL),
                count_if(week_offset == 1).cast("int").alias("baseline_count"),
            )
            # Counts only increase, so an hour below the minimum has no earlier alert to retract.
            .filter(col(COUNT_COL) >= self.min_trips)
        )
        is_below_threshold = col(COUNT_COL) < col("baseline_count") * float(self.factor)
        return upsert_into(self.alerts, candidates_df, delete_if=is_below_threshold)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()
