"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

from curbcast.session import temporary_conf, scratch_folder, scratch_scope

ID_ONLY = ("doc_id",)
PASSTHROUGH_COL = "row"

_ANY_NUMBER = 2**24
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash of the text for use as a compact shuffle key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def pack_passthrough(columns: Sequence[str]) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with internal columns."""
    return struct(
        *(col("`" + name.replace("`", "``") + "`") for name in columns)
    ).alias(PASSTHROUGH_COL)


def select_with_passthrough(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the passthrough columns, then `result_cols`, which replace any of the same name."""
    names = [
        name
        for name in df.schema[PASSTHROUGH_COL].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(PASSTHROUGH_COL)[name].alias(name) for name in names), *result_cols
    )


def unpack_passthrough(df: DataFrame) -> DataFrame:
    """Restore the original columns from the passthrough struct."""
    return df.select(f"{PASSTHROUGH_COL}.*")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage and clean up its shuffle files.

    Like a checkpoint, the result survives executor loss. Unlike a checkpoint, it is compressed,
    supports column pruning, and gives Spark size statistics for choosing a join strategy.
    """
    return _materialize_at(df, scratch_folder(df.sparkSession, "corpus"))


def materialize_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step(df, ...)` to materialize its result, then delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        path = scratch_folder(df.sparkSession, "corpus")
        with scratch_scope(df.sparkSession):
            return _materialize_at(step(df, *args), path)

    return wrapper


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with temporary_conf(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique `row_id` and materialize the result so IDs stay stable across task retries."""
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, join_key: str
) -> DataFrame:
    """Join per-key aggregates back to `df`, allowing skewed keys to be split across tasks.

    AQE only splits a skewed join if both sides come directly from a shuffle. The coalesce merges
    no partitions; it hides from the planner that the aggregates are already partitioned by the key.
    """
    return df.join(aggregates_df.coalesce(_ANY_NUMBER).hint("shuffle_hash"), join_key)


def hash_fraction(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Sample at most `limit` rows by the hash of `keys`, keeping all rows if within the limit.

    A prefilter reduces the input of the final top-k to about twice `limit`, whatever the data size.
    """
    sample_key = hash_fraction(*keys)
    return (
        df.filter(sample_key < 2 * limit / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )
