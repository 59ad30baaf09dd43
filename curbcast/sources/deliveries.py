"""Read raw trip deliveries, handling schema drift in column names, types and presence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, count, lit
from pyspark.sql.types import StructField, StructType

from curbcast.settings import PICKUPS
from curbcast.sources.tables import SCHEMAS


class MissingColumnError(ValueError):
    """Raised when a delivered file is missing a column required to count its trips."""


def read_deliveries(
    spark: SparkSession,
    deliveries: Mapping[int | str, str],
    schema: str = SCHEMAS["trips"],
    required_cols: Sequence[str] = (PICKUPS.time, PICKUPS.key),
) -> DataFrame:
    """Union Parquet deliveries, given as a label-to-path mapping, and add a `delivery` column.

    Columns are matched by name, ignoring case, and cast to the declared type. Failed casts and
    missing optional columns become null. A file missing any of `required_cols` raises
    `MissingColumnError`, since its trips would otherwise be silently dropped.
    """
    if not deliveries:
        raise ValueError("There are no deliveries to read")
    target_schema = StructType.fromDDL(schema)
    delivery_dfs = []
    for label, path in deliveries.items():
        raw_df = spark.read.option("mergeSchema", True).parquet(path)
        _require_columns(raw_df, required_cols, path)
        delivery_dfs.append(
            raw_df.select(
                lit(label).alias("delivery"),
                *(_conform_column(raw_df, field) for field in target_schema),
                col("_metadata.file_path").alias("_file"),
            )
        )
    trips_df = reduce(DataFrame.unionByName, delivery_dfs)
    _validate_file_columns(trips_df, required_cols)
    return trips_df.drop("_file")


def _conform_column(df: DataFrame, field: StructField) -> Column:
    source_col = {name.lower(): name for name in df.columns}.get(field.name.lower())
    value = col(source_col) if source_col else lit(None)
    return value.try_cast(field.dataType).alias(field.name)


def _require_columns(df: DataFrame, required_cols: Sequence[str], path: str) -> None:
    present_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in present_cols]
    if missing_cols:
        raise MissingColumnError(f"{path} lacks {', '.join(missing_cols)}")


def _validate_file_columns(trips_df: DataFrame, required_cols: Sequence[str]) -> None:
    """Check that each source file has the required columns.

    Spark reads a missing column as nulls, so only files with an all-null required column
    are reopened.
    """
    min_non_null = array_min(array(*(count(name) for name in required_cols)))
    suspect_df = (
        trips_df.groupBy("_file").agg(min_non_null.alias("filled")).filter("filled = 0")
    )
    for row in suspect_df.toLocalIterator():
        path = unquote(row["_file"])
        _require_columns(trips_df.sparkSession.read.parquet(path), required_cols, path)
