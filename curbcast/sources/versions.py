"""Versioned outputs with atomic commits.

A job never overwrites or deletes files. It writes plain files to a new numbered subfolder, such as
`v00000002`, and commits by writing a manifest. The latest subfolder with a manifest is the current
version, so a failed job leaves the previous version intact and readers never see partial output.
Each folder supports only one writer at a time.

A text file next to the subfolders explains which one external tools should read. Because it isn't
Parquet, it also makes reading the whole folder as one table fail instead of returning duplicates.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbcast.functions.clock import to_date
from curbcast.sources import files

MANIFEST = "_manifest.json"
NOTICE = "READ_ONE_VERSION.txt"
_NOTICE_TEXT = f"""Each subfolder here is one version of an output, so never read them together.
The current one is the last that holds a {MANIFEST}. In Python:

    max(pathlib.Path(folder).glob("v*/{MANIFEST}")).parent
"""
_DIGITS = 8
_DAY = "stored_day"


@dataclass(frozen=True)
class Version:
    """A numbered version of an output, with its manifest metadata in `notes`."""

    spark: SparkSession = field(repr=False, compare=False)
    number: int
    path: str
    notes: dict[str, Any] = field(compare=False)

    def child(self, name: str) -> str:
        """Return the path of a file or subfolder within this version."""
        return files.join(self.path, name)

    def write(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Write `rows` as this version's Parquet table."""
        rows.write.parquet(self.path, partitionBy=partition_by)
        self.notes["schema"] = rows.schema.jsonValue()

    def write_by_day(self, rows: DataFrame, time_col: str) -> list[str]:
        """Write `rows` partitioned by the date of `time_col` and return the partition dates."""
        dated_df = rows.withColumn(_DAY, to_date(time_col).cast("string"))
        dated_df.hint("rebalance", col(_DAY)).write.parquet(self.path, partitionBy=_DAY)
        folders = files.list_names_descending(self.spark, self.path, f"{_DAY}=*")
        days = sorted(name.removeprefix(f"{_DAY}=") for name in folders)
        self.notes.update(schema=rows.schema.jsonValue(), days=days)
        return days

    @property
    def schema(self) -> StructType:
        """The schema of this version's table."""
        return StructType.fromJson(self.notes["schema"])

    def read(self) -> DataFrame:
        """Read this version's table, preserving the original column order."""
        schema = self.schema
        return self.spark.read.schema(schema).parquet(self.path).to(schema.toNullable())


class VersionedFolder:
    """A folder containing the version history of one output."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def get(self, number: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        folder = self._folder(number)
        manifest_path = files.join(folder, MANIFEST)
        if not files.is_file(self.spark, manifest_path):
            return None
        notes = json.loads(files.read_text(self.spark, manifest_path))
        return Version(self.spark, number, folder, notes)

    def history(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return filter(None, map(self.get, self._numbers()))

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.history(), None)

    def require(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError`."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No complete output in {self.path}")
        return version

    def made_from(self, cache_key: str) -> Version | None:
        """Return the current version if its `recipe` (inputs and settings) matches `cache_key`."""
        version = self.current()
        return version if version and version.notes.get("recipe") == cache_key else None

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without error."""
        number = next(self._numbers(), 0) + 1
        notes["id"] = uuid.uuid4().hex
        version = Version(self.spark, number, self._folder(number), notes)
        if not files.is_file(self.spark, files.join(self.path, NOTICE)):
            files.write_text(self.spark, files.join(self.path, NOTICE), _NOTICE_TEXT)
        yield version
        files.write_text(
            self.spark, version.child(MANIFEST), json.dumps(notes, indent=2)
        )

    def write(self, rows: DataFrame, **notes: Any) -> Version:
        """Publish `rows` as a new version."""
        with self.publish(**notes) as version:
            version.write(rows)
        return version

    def create_if_missing(self, schema: StructType, **notes: Any) -> None:
        """Publish an empty initial version if none exists, without running a Spark job."""
        if self.current() is None:
            with self.publish(schema=schema.jsonValue(), **notes):
                pass

    def read_all(self) -> DataFrame:
        """Read all committed versions of a folder used as an append-only log."""
        partitions = [(version.number, "") for version in self.history()]
        return self.read_days(partitions, self.require().schema)

    def read_days(
        self, partitions: Iterable[tuple[int, str]], schema: StructType
    ) -> DataFrame:
        """Read (version number, day) partitions in one scan. A day of '' reads a whole version."""
        paths = [
            (
                files.join(self._folder(number), f"{_DAY}={day}")
                if day
                else self._folder(number)
            )
            for number, day in partitions
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def data_path(self) -> str:
        """Return the current version's path, or the root path if the data is unversioned."""
        return self.require().path if any(self._numbers()) else self.path

    def identity(self) -> str:
        """Return an ID that changes whenever the data does, for use in downstream cache keys.

        Version numbers are unsuitable because they restart at 1 if the folder is cleared.
        """
        if any(self._numbers()):
            return self.require().notes["id"]
        return f"{self.path}@{files.fingerprint(self.spark, self.path)}"

    def _folder(self, number: int) -> str:
        return files.join(self.path, f"v{number:0{_DIGITS}d}")

    def _numbers(self) -> Iterator[int]:
        """Iterate over all version numbers, committed or not, in descending order."""
        names = files.list_names_descending(
            self.spark, self.path, "v" + "[0-9]" * _DIGITS
        )
        return (int(name[1:]) for name in names)


def distinct_dates(rows: DataFrame, time_col: str) -> set[str]:
    """Return the distinct dates of `time_col`, formatted as `write_by_day` partition values.

    There is at most one value per calendar day, so the result is safe to collect.
    """
    return {
        day
        for (day,) in rows.select(to_date(time_col).cast("string")).distinct().collect()
    }
