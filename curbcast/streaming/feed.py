"""Streaming ingestion of a trip feed with at-least-once delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import KEY_COLS, TIME_COL, ZONE_COL
from curbcast.functions.clock import floor_hour
from curbcast.operators.cleaning import VALID, valid_events, validation_outcome
from curbcast.session import cached
from curbcast.settings import HOUR, PICKUPS, EventSpec
from curbcast.sources.keyed import KeyedTable
from curbcast.sources.versions import VersionedFolder
from curbcast.streaming.job import StreamJob, deduplicate_by_id


class FeedStream(StreamJob):
    """Deduplicates by `record_id`, stores invalid and late records separately, and counts by hour.

    A record is late if it was received more than `grace_period` after the end of its pickup hour.
    Duplicates can arrive at any time, so seen ids are never evicted from state.
    """

    reads = "trip_feed"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        spec: EventSpec = PICKUPS,
        grace_period: timedelta = 2 * HOUR,
    ) -> None:
        super().__init__(spark, output_dir)
        self.spec = spec
        self.is_late = col("received_at") > floor_hour(spec.time) + (
            HOUR + grace_period
        )
        self.quarantine = VersionedFolder(spark, self.path("quarantine"))
        self.late = VersionedFolder(spark, self.path("late"))
        self.hourly = KeyedTable(spark, self.path("hourly"), KEY_COLS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.quarantine.create_if_missing(self._invalid(stream_df).schema)
        self.late.create_if_missing(self._late(stream_df).schema)
        self.hourly.create_if_missing(
            _aggregate_trip_counts(self._tallies(stream_df)).schema
        )
        return deduplicate_by_id(stream_df, "record_id").writeStream.foreachBatch(
            self._write_batch
        )

    def read(self) -> DataFrame:
        """Return on-time and late valid trip counts and the last receipt time per hour and zone."""
        return self.hourly.read()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently by recording the batch id in each table's commit."""

        def needs_commit(table: VersionedFolder) -> bool:
            return batch_id > table.require().notes.get("batch_id", -1)

        with cached(batch_df) as records_df:
            # Spark only saves the deduplication state if the batch is evaluated, so force
            # evaluation even when no table needs a commit.
            records_df.count()
            if needs_commit(self.quarantine):
                self.quarantine.write(self._invalid(records_df), batch_id=batch_id)
            if needs_commit(self.late):
                self.late.write(self._late(records_df), batch_id=batch_id)
            if needs_commit(self.hourly.versions):
                counts_df = _aggregate_trip_counts(self._tallies(records_df))
                totals_df = _aggregate_trip_counts(
                    self.hourly.lookup(counts_df).unionByName(counts_df)
                )
                self.hourly.upsert(totals_df, batch_id=batch_id)

    def _invalid(self, records_df: DataFrame) -> DataFrame:
        validated_df = records_df.withColumn("outcome", validation_outcome(self.spec))
        return validated_df.filter(col("outcome") != VALID)

    def _late(self, records_df: DataFrame) -> DataFrame:
        return valid_events(records_df, self.spec).filter(self.is_late)

    def _tallies(self, records_df: DataFrame) -> DataFrame:
        return valid_events(records_df, self.spec).select(
            floor_hour(self.spec.time).alias(TIME_COL),
            col(self.spec.key).alias(ZONE_COL),
            (~self.is_late).cast("bigint").alias("on_time_trips"),
            self.is_late.cast("bigint").alias("late_trips"),
            col("received_at").alias("last_received_at"),
        )


def _aggregate_trip_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*KEY_COLS).agg(
        F.sum("on_time_trips").alias("on_time_trips"),
        F.sum("late_trips").alias("late_trips"),
        F.max("last_received_at").alias("last_received_at"),
    )
