"""Date-partitioned demand table with resumable backfills and single-day rebuilds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, xxhash64

from curbcast.columns import KEY_COLS, COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.clock import to_date, timestamp_ntz_lit
from curbcast.operators.cleaning import valid_events
from curbcast.operators.panel import count_events, fill_gaps
from curbcast.session import repartition_by_keys
from curbcast.settings import DAY, PICKUPS, EventSpec, Period
from curbcast.sources import files
from curbcast.sources.tables import read_parquet
from curbcast.sources.versions import Version, VersionedFolder

DATE = "pickup_date"


class DailyDemand:
    """Gap-filled demand for the trips at `source`, stored in `folder` and partitioned by day.

    Every partition includes all zones with a valid trip anywhere in the period. The zone list is
    persisted and recomputed only when the source changes, so writing a day reads only its trips.
    Partitions written with a different zone list are stale and are rebuilt by the next backfill.
    Each instance uses a snapshot of the source as of its first write.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, spec: EventSpec = PICKUPS
    ) -> None:
        self.spark = spark
        self.source = source
        self.spec = spec
        self.zone_lists = VersionedFolder(spark, files.join(folder, "zones"))
        self.writes = VersionedFolder(spark, files.join(folder, "days"))

    def backfill(
        self, days: Sequence[date] | None = None, days_per_write: int = 16
    ) -> list[date]:
        """Write and return the missing or stale days in `days` (default: the full period).

        An interruption loses at most one batch of `days_per_write` days.
        """
        completed_days = {
            day
            for day, version in self.stored_days().items()
            if version.notes["zones"] == self._zones.notes["digest"]
        }
        pending_days = sorted(
            set(self.spec.period.days if days is None else days) - completed_days
        )
        for offset in range(0, len(pending_days), days_per_write):
            self._write(pending_days[offset : offset + days_per_write])
        return pending_days

    def rebuild(self, day: date) -> None:
        """Replace one day's partition without modifying the files of other partitions."""
        self._write([day])

    def stored_days(self) -> dict[date, Version]:
        """Map each stored day to the latest version that contains it."""
        version_by_day: dict[date, Version] = {}
        for version in self.writes.history():
            for day in version.notes["days"]:
                version_by_day.setdefault(date.fromisoformat(day), version)
        return version_by_day

    def read(self) -> DataFrame:
        """Read the stored table. Filters on `pickup_date` use partition pruning."""
        days_by_version = defaultdict(list)
        for day, version in self.stored_days().items():
            days_by_version[version].append(day)
        if not days_by_version:
            raise FileNotFoundError(f"No day is stored in {self.writes.path}")
        dfs = (
            v.read().filter(col(DATE).isin(days)) for v, days in days_by_version.items()
        )
        return reduce(DataFrame.unionByName, dfs)

    def summary(self) -> DataFrame:
        """Return the row count, zero-demand row count and total trips for each stored day."""
        return (
            self.read()
            .groupBy(DATE)
            .agg(
                count("*").alias("hourly_rows"),
                count_if(col(COUNT_COL) == 0).alias("zero_rows"),
                F.sum(COUNT_COL).alias(COUNT_COL),
            )
        )

    @cached_property
    def _trips(self) -> DataFrame:
        return read_parquet(self.spark, self.source)

    @cached_property
    def _zones(self) -> Version:
        fingerprint = repr(
            (VersionedFolder(self.spark, self.source).identity(), self.spec)
        )
        if existing_version := self.zone_lists.made_from(fingerprint):
            return existing_version
        valid_df = valid_events(self._trips, self.spec)
        with self.zone_lists.publish(recipe=fingerprint) as version:
            version.write(
                valid_df.select(col(self.spec.key).alias(ZONE_COL)).distinct()
            )
            version.notes["digest"] = (
                version.read().agg(bit_xor(xxhash64(ZONE_COL))).first()[0]
            )
        return version

    def _write(self, days: list[date]) -> None:
        full_period = self.spec.period
        if not set(days) <= set(full_period.days):
            raise ValueError(
                f"Some of the days {days[0]} to {days[-1]} lie outside the period"
            )
        start, end = (
            datetime.combine(day, time()) for day in (days[0], days[-1] + DAY)
        )
        batch_period = Period(
            max(start, full_period.start), min(end, full_period.end), full_period.step
        )

        counts = count_events(self._trips, replace(self.spec, period=batch_period))
        # Seed the first time step with zeros so that zones without trips are also gap-filled.
        zero_counts = self._zones.read().withColumns(
            {TIME_COL: timestamp_ntz_lit(batch_period.start), COUNT_COL: lit(0)}
        )
        seeded_df = repartition_by_keys(counts.unionByName(zero_counts), ZONE_COL)
        seeded_df = seeded_df.groupBy(*KEY_COLS).agg(F.max(COUNT_COL).alias(COUNT_COL))
        panel = fill_gaps(seeded_df, batch_period).withColumn(DATE, to_date(TIME_COL))

        metadata = {
            "days": [day.isoformat() for day in days],
            "zones": self._zones.notes["digest"],
        }
        with self.writes.publish(**metadata) as version:
            rebalanced_df = panel.filter(col(DATE).isin(days)).hint("rebalance", DATE)
            version.write(
                rebalanced_df.sortWithinPartitions(DATE, *KEY_COLS), partition_by=DATE
            )
