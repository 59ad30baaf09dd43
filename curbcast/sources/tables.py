"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.functions.clock import timestamp_ntz_lit
from curbcast.session import temporary_conf
from curbcast.settings import EPOCH
from curbcast.sources import files
from curbcast.sources.versions import VersionedFolder

SCHEMAS = {
    "trips": """
        vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
        pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double,
        extra double, mta_tax double, tip_amount double, tolls_amount double,
        improvement_surcharge double, total_amount double, congestion_surcharge double,
        airport_fee double""",
    "trip_feed": """
        record_id bigint, received_at timestamp_ntz, vendorid bigint,
        tpep_pickup_datetime timestamp_ntz, pulocationid bigint""",
    "taxi_zones": "locationid bigint, district string, zone_name string, service_zone string",
    "zone_demand": "pickup_hour timestamp_ntz, pulocationid bigint, trip_count int",
    "demand_revisions": """
        revision_id bigint, revised_at timestamp_ntz, pickup_hour timestamp_ntz,
        pulocationid bigint, trip_count int""",
    "zone_forecasts": """
        pickup_hour timestamp_ntz, pulocationid bigint, trip_count int,
        baseline_prediction double, model_prediction double""",
    "run_reports": """
        run_id bigint, finished_at timestamp_ntz, metrics_json string, importance_csv string""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
}

_NANOSECONDS = "TIMESTAMP(NANOS"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a Parquet file or folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet files or the current version of a versioned output.

    Spark has no type for the nanosecond timestamps that pandas writes, so they are truncated
    to microseconds.
    """
    path = VersionedFolder(spark, path).data_path()
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if _NANOSECONDS not in str(error):
            raise
    with temporary_conf(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        raw_df = spark.read.parquet(path)
    ts_cols = {}
    for name, dtype in files.read_parquet_logical_types(
        spark, raw_df.inputFiles()[0]
    ).items():
        if dtype.startswith(_NANOSECONDS):
            micros = expr(f"(`{name}` - pmod(`{name}`, 1000)) div 1000")
            ts_ntz = timestamp_ntz_lit(EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros
            ts_cols[name] = (
                timestamp_micros(micros) if dtype.endswith("true)") else ts_ntz
            )
    return raw_df.withColumns(ts_cols)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
