"""Merge trips from a live feed into the demand table with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbcast.columns import KEY_COLS, COUNT_COL, ZONE_COL
from curbcast.operators.cleaning import valid_events
from curbcast.operators.panel import count_events, demand_panel, fill_gaps
from curbcast.settings import PICKUPS, EventSpec, SeriesSpec
from curbcast.sources import files
from curbcast.sources.keyed import KeyedTable
from curbcast.sources.versions import VersionedFolder, distinct_dates

FEED_COUNT = "feed_trips"


class FeedMerger:
    """Maintains a gap-filled demand table and a ledger of ingested feed records in `folder`.

    The ledger acts as a write-ahead log: a merge appends new records to it, then applies pending
    entries to the counts. The counts are committed with the last applied entry number as a
    checkpoint, so a merge interrupted at any point is completed by the next one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: EventSpec = PICKUPS
    ) -> None:
        self.spec = spec
        self.table = KeyedTable(spark, files.join(folder, "demand"), KEY_COLS)
        self.ledger = VersionedFolder(spark, files.join(folder, "ledger"))

    def load_trips(self, trips: DataFrame) -> None:
        """Rebuild the demand table from `trips`. The next merge replays the entire ledger."""
        self.table.replace(
            demand_panel(trips, self.spec).withColumn(FEED_COUNT, lit(0))
        )

    def merge(self, feed: DataFrame) -> None:
        """Add the valid trips in `feed` to the counts, skipping any `record_id` already counted."""
        self.enter_in_ledger(feed)
        self.apply_ledger()

    def enter_in_ledger(self, feed: DataFrame) -> None:
        """Deduplicate valid records and append the new ones to the ledger (merge phase 1).

        Duplicates are identical, so only the ledger partitions for dates in `feed` are read.
        """
        valid_df = valid_events(feed, self.spec).select(
            "record_id", self.spec.time, self.spec.key
        )
        new_records = valid_df.dropDuplicates(["record_id"])
        if self.ledger.current():
            days = distinct_dates(valid_df, self.spec.time)
            partitions = [
                (entry_number, day)
                for entry_number, day in self._ledger_parts()
                if day in days
            ]
            existing_records = self.ledger.read_days(partitions, valid_df.schema)
            new_records = new_records.join(existing_records, "record_id", "left_anti")
        with self.ledger.publish() as entry:
            entry.write_by_day(new_records, self.spec.time)

    def apply_ledger(self) -> None:
        """Increment existing zones' counts and insert full series for new zones (merge phase 2)."""
        checkpoint = self.table.note("ledger_entry", 0)
        pending_partitions = [
            (entry_number, day)
            for entry_number, day in self._ledger_parts()
            if entry_number > checkpoint
        ]
        if not pending_partitions:
            return
        latest_entry = self.ledger.require()
        # The table is gap-filled, so these partitions contain all of its zones.
        existing_df = self.table.read({day for _, day in pending_partitions})
        records = self.ledger.read_days(pending_partitions, latest_entry.schema)
        increments = count_events(records, self.spec, SeriesSpec(value="added"))
        updates = existing_df.join(increments, list(KEY_COLS))
        new_zone_counts = increments.join(
            existing_df.select(ZONE_COL).distinct(), ZONE_COL, "left_anti"
        )
        inserts = fill_gaps(new_zone_counts, self.spec.period)
        changes = updates.unionByName(inserts, allowMissingColumns=True).fillna(0)
        totals = (
            (col(name) + col("added")).alias(name) for name in (COUNT_COL, FEED_COUNT)
        )
        self.table.upsert(
            changes.select(*KEY_COLS, *totals), ledger_entry=latest_entry.number
        )

    def read(self) -> DataFrame:
        """Return the total and feed trip counts per hour and zone."""
        return self.table.read()

    def _ledger_parts(self) -> list[tuple[int, str]]:
        entries = self.ledger.history()
        return [(entry.number, day) for entry in entries for day in entry.notes["days"]]
