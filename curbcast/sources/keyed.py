"""A Parquet table whose upserts and deletes touch only the affected date partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType, TimestampNTZType

from curbcast.sources.versions import Version, VersionedFolder, distinct_dates

_DELETED = "_deleted"
_VERSION = "_version"


class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    Rows are partitioned by the date of the first key column, or share one partition if it is not
    a `timestamp_ntz`. Reads merge the latest change for each key with the partition's snapshot.
    A partition is compacted into a new snapshot after `compact_after` change sets, which bounds
    read cost for long-running streams. Each manifest records which versions hold every
    partition's snapshot and change sets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.versions = VersionedFolder(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.versions.current() is not None

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the latest commit."""
        return self.versions.require().notes.get(name, default)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        layout = {"columns": schema.jsonValue(), "snapshots": {}, "changes": {}}
        self.versions.create_if_missing(schema, **layout)

    def replace(self, df: DataFrame, **notes: Any) -> Version:
        """Replace the table's contents with `df`."""
        return self._write_snapshots(df, {}, {}, notes)

    def upsert(
        self, df: DataFrame, delete_if: Column | None = None, **notes: Any
    ) -> Version:
        """Upsert `df`, which must have one row per key. Rows matching `delete_if` are deleted.

        The change set and the `notes` metadata are committed atomically. Columns outside the
        table schema are kept only in the returned change set.
        """
        previous_notes = self.versions.require().notes
        layout = {
            name: previous_notes[name] for name in ("columns", "snapshots", "changes")
        }
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        with self.versions.publish(**layout, **notes) as version:
            changes_df = df.withColumns(
                {_DELETED: is_deleted, _VERSION: lit(version.number)}
            )
            for day in self._write(version, changes_df):
                layout["changes"].setdefault(day, []).append(version.number)

        to_compact = {
            day
            for day, nums in layout["changes"].items()
            if len(nums) >= self.compact_after
        }
        if to_compact:
            snapshots, changes = (
                {
                    day: entry
                    for day, entry in layout[name].items()
                    if day not in to_compact
                }
                for name in ("snapshots", "changes")
            )
            self._write_snapshots(self.read(to_compact), snapshots, changes, notes)
        return version

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the ISO dates in `days`. Later writes don't affect the result."""
        notes = self.versions.require().notes
        schema = StructType.fromJson(notes["columns"])
        snapshots = [(number, day) for day, number in notes["snapshots"].items()]
        change_sets = [
            (number, day) for day, nums in notes["changes"].items() for number in nums
        ]
        snapshots, change_sets = (
            [(number, day) for number, day in partitions if days is None or day in days]
            for partitions in (snapshots, change_sets)
        )
        snapshot_df = self.versions.read_days(snapshots, schema)
        if not change_sets:
            return snapshot_df
        schema = schema.add(_DELETED, "boolean").add(_VERSION, "integer")
        changes_df = self.versions.read_days(change_sets, schema)
        unchanged_df = snapshot_df.join(
            changes_df.select(self.keys), self.keys, "left_anti"
        )
        if len({number for number, _ in change_sets}) > 1:
            latest = max_by(struct(*snapshot_df.columns, _DELETED), _VERSION).alias(
                "newest"
            )
            changes_df = changes_df.groupBy(self.keys).agg(latest).select("newest.*")
        upserted_df = changes_df.filter(~col(_DELETED)).select(snapshot_df.columns)
        return upserted_df.unionByName(unchanged_df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key appears in `keys_df`, reading only the matching partitions."""
        days = (
            distinct_dates(keys_df, self.keys[0]) if self._is_dated(keys_df) else None
        )
        return self.read(days).join(keys_df.select(self.keys), self.keys, "left_semi")

    def live_versions(self) -> list[Version]:
        """Return the versions needed to read the current table, newest first."""
        current = self.versions.require()
        snapshots = current.notes["snapshots"]
        changes = current.notes["changes"]
        numbers = {current.number}.union(snapshots.values(), *changes.values())
        return [self.versions.get(number) for number in sorted(numbers, reverse=True)]

    def _is_dated(self, df: DataFrame) -> bool:
        return df.schema[self.keys[0]].dataType == TimestampNTZType()

    def _write(self, version: Version, df: DataFrame) -> list[str]:
        if self._is_dated(df):
            return version.write_by_day(df, self.keys[0])
        version.write(df)
        return [""]

    def _write_snapshots(
        self, df: DataFrame, snapshots: dict, changes: dict, notes: dict[str, Any]
    ) -> Version:
        """Publish snapshots for the partitions in `df`, keeping the given entries for the rest."""
        layout = {
            "columns": df.schema.jsonValue(),
            "snapshots": snapshots,
            "changes": changes,
        }
        with self.versions.publish(**layout, **notes) as version:
            snapshots.update(dict.fromkeys(self._write(version, df), version.number))
        return version
