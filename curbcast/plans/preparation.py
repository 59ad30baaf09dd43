"""Jobs that ingest raw trips, quarantine invalid rows and aggregate valid trips by hour."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from curbcast.columns import COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.clock import floor_hour
from curbcast.operators.cleaning import VALID, validation_outcome
from curbcast.operators.panel import demand_panel
from curbcast.session import temporary_conf
from curbcast.settings import PICKUPS, EventSpec
from curbcast.sources.tables import read_parquet
from curbcast.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Each task sorts by the partition column unless the writer limit exceeds its output partitions.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def land_raw_table(spark: SparkSession, source: str, raw_folder: str) -> Version:
    """Copy the Parquet table at `source` unchanged, unless a complete copy already exists."""
    raw_table = VersionedFolder(spark, raw_folder)
    return raw_table.made_from(source) or raw_table.write(
        read_parquet(spark, source), recipe=source
    )


def prepare_demand(
    spark: SparkSession,
    source: str,
    raw_folder: str,
    demand_folder: str,
    spec: EventSpec = PICKUPS,
    resume: bool = False,
) -> Version:
    """Ingest raw trips and publish a gap-filled demand table, sorted by hour and then zone.

    The version's `notes` record `raw_rows`, `valid_rows` and `hourly_rows`. With `resume`, an
    existing table built from the same raw version and settings is reused.
    """
    raw_version = land_raw_table(spark, source, raw_folder)
    output = VersionedFolder(spark, demand_folder)
    fingerprint = repr((raw_version.notes["id"], spec))
    if resume and (existing_version := output.made_from(fingerprint)):
        return existing_version
    trips = raw_version.read()
    with output.publish(recipe=fingerprint) as version:
        version.write(demand_panel(trips, spec).orderBy(TIME_COL, ZONE_COL))
        valid_rows, hourly_rows = (
            version.read().agg(F.sum(COUNT_COL), count("*")).first()
        )
        row_counts = {"raw_rows": trips.count(), "valid_rows": valid_rows or 0}
        version.notes.update(row_counts, hourly_rows=hourly_rows)
    log.info(
        "%(raw_rows)d raw, %(valid_rows)d valid and %(hourly_rows)d hourly rows",
        version.notes,
    )
    return version


def quarantine(trips: DataFrame, folder: str, spec: EventSpec = PICKUPS) -> Version:
    """Publish the tables `table=clean` and `table=quarantine` together, in one pass over `trips`.

    Rows keep all their columns and gain `outcome` and, if valid, `pickup_hour`. Tasks write to both
    tables as they read, so their memory doesn't grow with the input.
    """
    is_valid = col("outcome") == VALID
    validated_df = trips.withColumn("outcome", validation_outcome(spec)).withColumns(
        {
            TIME_COL: when(is_valid, floor_hour(spec.time)),
            "table": when(is_valid, "clean").otherwise("quarantine"),
        }
    )
    spark = trips.sparkSession
    with temporary_conf(spark, _CONCURRENT_WRITERS_CONF), VersionedFolder(
        spark, folder
    ).publish() as version:
        version.write(validated_df, partition_by="table")
    return version
