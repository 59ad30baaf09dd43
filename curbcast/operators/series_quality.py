"""Data quality checks for stored demand series: gaps, runs of zeros and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    median,
    sequence,
    when,
)

from curbcast.columns import COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.calendar import is_weekend
from curbcast.functions.clock import to_epoch_hour, from_epoch_hour
from curbcast.operators.features import (
    HOUR_NUMBER,
    count_hours_ago,
    has_full_history,
    series_window,
    with_history_features,
    with_hour_number,
)
from curbcast.session import repartition_by_keys
from curbcast.settings import HOURS_PER_WEEK


def _hours_missing_before() -> Column:
    hour = to_epoch_hour(TIME_COL)
    return coalesce(hour - lag(hour).over(series_window()) - 1, lit(0)).cast("bigint")


def history_report(demand: DataFrame) -> DataFrame:
    """Summarize each zone's time range, gaps, nulls and feature row count.

    A zone is ready if it has feature rows and no gaps or nulls. Gaps shift the row-based lags,
    and each null invalidates a week of feature rows.
    """
    return (
        with_history_features(demand.withColumn("_gap", _hours_missing_before()))
        .groupBy(ZONE_COL)
        .agg(
            F.min(TIME_COL).alias("first_hour"),
            F.max(TIME_COL).alias("last_hour"),
            count("*").alias("stored_rows"),
            count_if(isnull(COUNT_COL)).alias("null_counts"),
            F.sum("_gap").alias("missing_hours"),
            F.max("_gap").alias("longest_gap_hours"),
            count_if(has_full_history()).alias("feature_rows"),
        )
        .withColumn(
            "is_ready",
            expr("missing_hours = 0 AND null_counts = 0 AND feature_rows > 0"),
        )
    )


def find_missing_counts(demand: DataFrame, piece_hours: int = 1024) -> DataFrame:
    """Return zone-hours within a series that are null ('null_count') or absent ('missing_hour').

    An outlier timestamp can create a gap of years, so gaps are chunked and exploded in parallel.
    """
    row_hour = col("_own")
    gap = col("_gap")
    chunk_start = col("_piece")
    missing_hour = col("_hole")
    last_missing_hour = when(isnull(COUNT_COL), row_hour).otherwise(row_hour - 1)
    chunk_end = least(chunk_start + (piece_hours - 1), last_missing_hour)
    return (
        demand.withColumns(
            {"_own": to_epoch_hour(TIME_COL), "_gap": _hours_missing_before()}
        )
        .filter(isnull(COUNT_COL) | (gap > 0))
        .withColumn(
            "_piece",
            explode(sequence(row_hour - gap, last_missing_hour, lit(piece_hours))),
        )
        .transform(repartition_by_keys, ZONE_COL, chunk_start)
        .withColumn("_hole", explode(sequence(chunk_start, chunk_end)))
        .select(
            from_epoch_hour(missing_hour).alias(TIME_COL),
            ZONE_COL,
            when(missing_hour == row_hour, "null_count")
            .otherwise("missing_hour")
            .alias("hole_type"),
        )
    )


def find_zero_runs(demand: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of consecutive zero-demand hours, with the same hours' trip count a week earlier.

    A high prior-week count suggests a reporting outage; a low one suggests an idle zone.
    """
    # Gaps and islands: among a zone's zero rows, hour minus row number identifies each run.
    row_number = F.row_number().over(Window.partitionBy(ZONE_COL).orderBy(HOUR_NUMBER))
    return (
        with_hour_number(demand)
        .withColumn("_week_before", count_hours_ago(HOURS_PER_WEEK))
        .filter(col(COUNT_COL) == 0)
        .withColumn("_run", col(HOUR_NUMBER) - row_number)
        .groupBy(ZONE_COL, "_run")
        .agg(
            F.min(TIME_COL).alias("first_hour"),
            F.max(TIME_COL).alias("last_hour"),
            count("*").cast("int").alias("run_hours"),
            F.sum("_week_before").alias("trips_week_before"),
        )
        .filter(col("run_hours") >= min_hours)
        .drop("_run")
    )


def detect_anomalies(demand: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return hours far above ('surge') or below ('slump') the zone's seasonal median demand.

    Rows are grouped by zone, hour of day and weekday/weekend. Using the median and the median
    absolute deviation (MAD) prevents outliers from masking each other. The score is
    (count - median) / (MAD + 1); adding 1 keeps low-volume zones from alerting on a single trip.
    Each window partition has at most one row per day.
    """
    seasonal_window = Window.partitionBy(
        ZONE_COL, F.hour(TIME_COL), is_weekend(TIME_COL)
    )
    median_demand = col("usual_demand")
    score = col("score")
    return (
        repartition_by_keys(demand.filter(isnotnull(COUNT_COL)), ZONE_COL)
        .select(
            TIME_COL,
            ZONE_COL,
            COUNT_COL,
            median(COUNT_COL).over(seasonal_window).alias("usual_demand"),
        )
        .withColumn(
            "spread",
            median(F.abs(col(COUNT_COL) - median_demand)).over(seasonal_window),
        )
        .withColumn("score", (col(COUNT_COL) - median_demand) / (col("spread") + 1))
        .filter(F.abs(score) >= threshold)
        .withColumn("anomaly", when(score > 0, "surge").otherwise("slump"))
    )
