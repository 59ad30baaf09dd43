"""Streaming feature computation and scoring for hourly demand, using per-zone history as state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from curbcast.columns import COUNT_COL, HISTORY_FEATURES, TIME_COL, ZONE_COL
from curbcast.functions.clock import to_epoch_hour, from_epoch_hour
from curbcast.models.boosting import DemandModel
from curbcast.operators.features import (
    HISTORY_ROWS,
    LAGS,
    ROLLING_WINDOWS,
    time_split,
    with_calendar_features,
)
from curbcast.sources.tables import SCHEMAS
from curbcast.sources.versions import VersionedFolder
from curbcast.streaming.job import StreamJob

# The Python call overhead is milliseconds per grouping key, so adjacent zone ids are bucketed under
# one key. Each key's state holds one record per zone for at most 2^6 zones, about 85 KB.
_SHARED_ID_BITS = 6
_ZONE_STATE = np.dtype(
    [("zone", "<i8"), ("last_hour", "<i4"), ("counts", "<f8", HISTORY_ROWS)]
)
_HISTORY_SCHEMA = ", ".join(f"{name} double" for name in HISTORY_FEATURES)


def streaming_history_features(demand_df: DataFrame) -> DataFrame:
    """Compute `history_features` on a stream, keeping each zone's last 168 counts as state.

    Rows may be unordered within a micro-batch, but each zone's hours must increase across batches.
    A duplicate or out-of-order hour would invalidate emitted features, so it fails the query.
    """
    bucketed_df = demand_df.select(
        shiftright(ZONE_COL, _SHARED_ID_BITS).alias("neighbours"),
        ZONE_COL,
        to_epoch_hour(TIME_COL).alias("hour"),
        col(COUNT_COL).cast("double"),
    )
    features_df = bucketed_df.groupBy("neighbours").applyInPandasWithState(
        _update_feature_state,
        f"{ZONE_COL} bigint, hour int, {COUNT_COL} int, {_HISTORY_SCHEMA}",
        "zones binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return features_df.select(
        from_epoch_hour(col("hour")).alias(TIME_COL),
        ZONE_COL,
        COUNT_COL,
        *HISTORY_FEATURES,
    )


def _update_feature_state(
    _key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_state = np.frombuffer(state.get[0] if state.exists else b"", _ZONE_STATE)
    state_by_zone = {record[0]: record for record in stored_state.tolist()}
    batch_pdf = pd.concat(batches).sort_values([ZONE_COL, "hour"], ignore_index=True)
    hours = batch_pdf["hour"].to_numpy()
    counts = batch_pdf[COUNT_COL].to_numpy()

    features = np.empty((len(batch_pdf), len(HISTORY_FEATURES)))
    for zone, row_indices in batch_pdf.groupby(ZONE_COL).indices.items():
        initial_state = zone, hours[row_indices[0]] - 1, np.full(HISTORY_ROWS, np.nan)
        _, last_hour, history = state_by_zone.get(zone, initial_state)
        if (np.diff(hours[row_indices], prepend=last_hour) <= 0).any():
            raise ValueError(f"Zone {zone} got an hour twice, or after a later one")
        series = np.concatenate([history, counts[row_indices]])
        features[row_indices] = _compute_history_features(series)
        state_by_zone[zone] = zone, hours[row_indices[-1]], series[-HISTORY_ROWS:]

    state.update((np.array(list(state_by_zone.values()), _ZONE_STATE).tobytes(),))
    batch_pdf[list(HISTORY_FEATURES)] = features
    yield batch_pdf.drop(columns="neighbours").dropna().astype({COUNT_COL: np.int32})


def _compute_history_features(series: np.ndarray) -> np.ndarray:
    """Compute lags and rolling means for values after the first 168. NaN marks a missing count."""
    history_windows = sliding_window_view(series[:-1], HISTORY_ROWS)
    rolling_means = [
        history_windows[:, -size:].mean(axis=1) for size in ROLLING_WINDOWS
    ]
    return np.column_stack(
        [*(history_windows[:, -lag] for lag in LAGS), *rolling_means]
    )


class FeatureStream(StreamJob):
    """Appends lags and rolling means for each incoming hour to a Parquet table, exactly once."""

    reads = "zone_demand"
    needs_order = True

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        features_df = streaming_history_features(stream_df)
        return features_df.writeStream.format("parquet").option(
            "path", self.path("features")
        )

    def read(self) -> DataFrame:
        """Return the feature rows written so far."""
        schema = f"{SCHEMAS[self.reads]}, {_HISTORY_SCHEMA}"
        return self.spark.read.schema(schema).parquet(self.path("features"))


class ScoringStream(StreamJob):
    """Appends a saved model's forecast for each incoming hour to a Parquet table, exactly once.

    Hours before the model's cutoff are used as feature history but are not scored.
    """

    reads = "zone_demand"
    needs_order = True

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.models = VersionedFolder(spark, self.path("model"))

    def install(self, model: DemandModel) -> None:
        """Publish the model version that the stream loads on each start until it is replaced."""
        with self.models.publish() as version:
            model.save(self.spark, version.path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        model = DemandModel.load(self.spark, self.models.require().path)
        _, scoring_df = time_split(streaming_history_features(stream_df), model.cutoff)
        predictions_df = model.prediction_table(with_calendar_features(scoring_df))
        return predictions_df.writeStream.format("parquet").option(
            "path", self.path("predictions")
        )

    def read(self) -> DataFrame:
        """Return the predictions written so far."""
        return self.spark.read.schema(SCHEMAS["zone_forecasts"]).parquet(
            self.path("predictions")
        )
