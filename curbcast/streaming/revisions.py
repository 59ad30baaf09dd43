"""Streaming upserts of demand revisions that arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import KEY_COLS, COUNT_COL
from curbcast.operators.revisions import get_latest_revisions
from curbcast.sources.keyed import KeyedTable
from curbcast.streaming.job import StreamJob, deduplicate_by_id, upsert_into


class RevisionStream(StreamJob):
    """Tracks the latest revision and distinct revision count for each hour and zone of `demand`."""

    reads = "demand_revisions"

    def __init__(self, spark: SparkSession, output_dir: str, demand: DataFrame) -> None:
        super().__init__(spark, output_dir)
        self.demand = demand
        self.newest = KeyedTable(spark, self.path("newest"), KEY_COLS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deduplicated_df = deduplicate_by_id(stream_df, "revision_id")
        latest_df = get_latest_revisions(
            deduplicated_df, count("*").alias("revision_count")
        )
        return upsert_into(self.newest, latest_df)

    def read(self) -> DataFrame:
        """Return the latest revisions, each with its `count_change` relative to the stored count.

        The large demand table is joined once at read time rather than in every micro-batch.
        """
        stored_df = self.demand.select(*KEY_COLS, col(COUNT_COL).alias("stored_count"))
        count_change = (col(COUNT_COL) - col("stored_count")).alias("count_change")
        joined_df = self.newest.read().join(stored_df, list(KEY_COLS), "left")
        return joined_df.select(
            *KEY_COLS,
            "revision_id",
            "revised_at",
            COUNT_COL,
            "revision_count",
            count_change,
        )
