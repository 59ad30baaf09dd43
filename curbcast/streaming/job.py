"""Base class and helpers for streaming jobs: file sources, checkpointing and historical replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbcast.columns import TIME_COL
from curbcast.functions.clock import in_period
from curbcast.session import SHUFFLE_PARTITIONS_KEY, temporary_conf, task_count
from curbcast.settings import HOUR, Period
from curbcast.sources import files
from curbcast.sources.keyed import KeyedTable
from curbcast.sources.tables import SCHEMAS

BATCH_BYTES = 4 << 30
# Late rows are never dropped, so state is unbounded. Unless the user configures a state store, use
# RocksDB to keep state off the heap, with changelog checkpointing to upload only each batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from an input path and write to `output_dir`.

    The checkpoint is stored in the same directory, so a restarted job resumes where it stopped.
    """

    #: Name of the input table whose declared schema is used to read the source files.
    reads: str
    #: Whether hours must increase across micro-batches, in which case an input batch must not be split.
    needs_order = False

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformation and return a writer for its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of all micro-batches processed so far."""

    def start(
        self,
        input_path: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
        max_bytes_per_batch: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a streaming query on `input_path`.

        `every` is a trigger interval such as '1 minute'. If omitted, the query processes all
        available files and stops.

        A backlog is read in micro-batches of whole files, limited by `max_files_per_batch` if set
        and by `max_bytes_per_batch` otherwise. Jobs that require ordered input read all available
        files in one batch unless `max_files_per_batch` is set.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.reads])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        elif not self.needs_order:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        stream_df = reader.parquet(
            self._as_source(input_path), recursiveFileLookup=True
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).trigger(**trigger)
        with temporary_conf(
            self.spark,
            ROCKSDB_STATE_CONF | {SHUFFLE_PARTITIONS_KEY: str(task_count(self.spark))},
        ):
            return writer.option("checkpointLocation", self.path("checkpoint")).start()

    def catch_up(self, input_path: str, **batch_limits: int) -> DataFrame:
        """Process all new input files and return the output. `batch_limits` is passed to `start`."""
        self.start(input_path, **batch_limits).awaitTermination()
        return self.read()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay each DataFrame as one micro-batch through a new job and return the output.

        This bootstraps the job's state from historical data before it starts on live input.
        """
        input_path = self.path("replayed")
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.parquet(files.join(input_path, f"{batch_index:06d}"))
            self.start(input_path).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        """Return the path of `name` under the job's output directory."""
        return files.join(self.folder, name)

    def _as_source(self, input_path: str) -> str:
        """Convert a single-file path to a glob, since Spark only streams directories and globs."""
        parent, separator, name = input_path.rpartition("/")
        return (
            f"{parent}{separator}{{{name}}}"
            if files.is_file(self.spark, input_path)
            else input_path
        )


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per non-null id, regardless of how often or how late duplicates arrive.

    Spark's streaming deduplication shuffles all rows with the same id to one task. Deduplicating
    each Arrow batch before the shuffle limits the skew caused by a record that is resent repeatedly.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def upsert_into(
    table: KeyedTable, updates_df: DataFrame, delete_if: Column | None = None
) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into `table`.

    The rows hold full aggregate values rather than deltas, so reprocessing a batch is idempotent.
    """
    table.create_if_missing(updates_df.schema)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, delete_if)

    return updates_df.writeStream.outputMode("update").foreachBatch(write_batch)


def split_by_time_range(df: DataFrame, count: int) -> list[DataFrame]:
    """Split hourly rows into at most `count` consecutive time ranges of roughly equal length."""
    min_time, max_time = df.agg(F.min(TIME_COL), F.max(TIME_COL)).first()
    if min_time is None:
        return [df]
    num_hours = (max_time - min_time) // HOUR + 1
    bounds = sorted(
        {min_time + num_hours * i // count * HOUR for i in range(count + 1)}
    )
    return [
        df.filter(in_period(TIME_COL, Period(start, end)))
        for start, end in pairwise(bounds)
    ]
