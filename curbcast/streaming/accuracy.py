"""Monitor model error against the baseline as hourly forecasts arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.functions.clock import time_window
from curbcast.functions.metrics import TIE_TOLERANCE, mae
from curbcast.operators.accuracy import comparable
from curbcast.settings import DAY, HOUR
from curbcast.sources.keyed import KeyedTable
from curbcast.streaming.job import StreamJob, upsert_into


class AccuracyMonitor(StreamJob):
    """Tracks model and baseline MAE per zone over sliding wall-clock windows."""

    reads = "zone_forecasts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = DAY,
        slide: timedelta = 6 * HOUR,
    ) -> None:
        super().__init__(spark, folder)
        self.window_start = time_window(TIME_COL, length, slide).getField("start")
        self.scores = KeyedTable(spark, self.path("scores"), ["window_start", ZONE_COL])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scores_df = (
            comparable(stream_df)
            .groupBy(self.window_start.alias("window_start"), ZONE_COL)
            .agg(
                count("*").alias("scored_rows"),
                mae(BASELINE_PREDICTION_COL).alias("baseline_mae"),
                mae(MODEL_PREDICTION_COL).alias("model_mae"),
            )
            .withColumn(
                "model_behind", col("model_mae") - col("baseline_mae") > TIE_TOLERANCE
            )
        )
        return upsert_into(self.scores, scores_df)

    def read(self) -> DataFrame:
        """Return MAE per scored window and zone, flagging where the baseline beats the model."""
        return self.scores.read()
