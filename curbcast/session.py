"""Spark session setup and helpers for shared scratch space, checkpoints and parallelism."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from curbcast.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
CONCURRENT_JOBS = 6
# A task can sort, write or read this many feature rows in well under 100 MB.
ROWS_PER_TASK = 500_000
# High enough that a skewed key shares its hash bucket with only a small fraction of a task's rows.
_BUCKETS_PER_TASK = 64

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_roots: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("curbcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    if not spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, task_count(spark))
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if needed.

    The path comes from `spark.checkpoint.dir`. It is optional only in local mode, which
    falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="curbcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_roots:
        _scratch_roots[app_id] = files.make_temporary_folder(
            spark, shared_folder(spark)
        )
    return _scratch_roots[app_id]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, deleted with the active `scratch_scope` or else on exit."""
    parent = _scope_folder.get() or application_folder(spark)
    return files.join(parent, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders this thread requests inside the block when it exits."""
    with files.temporary_folder(spark, application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within the block, without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_count(spark: SparkSession) -> int:
    """Return the target tasks per stage: the larger of shuffle partitions and default parallelism.

    Spark's default shuffle partition count is sized for a cluster, so local mode uses the
    setting only if it was set explicitly.
    """
    if _is_local_mode(spark) and not spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return spark.sparkContext.defaultParallelism
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(
    rows: DataFrame, *keys: str | Column, size: int = 0
) -> DataFrame:
    """Repartition by `keys` at full parallelism before a row-expanding or compute-heavy step.

    Adaptive query execution sizes partitions by input bytes, so such a step would get too few.
    If `size` gives the row count, the partition count grows in multiples of `task_count` until
    each partition holds at most about `ROWS_PER_TASK` rows.
    """
    parallelism = task_count(rows.sparkSession)
    num_waves = max(math.ceil(size / (parallelism * ROWS_PER_TASK)), 1)
    return rows.repartition(parallelism * num_waves, *keys)


def repartition_if_large(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Count `rows` and repartition by `keys` if the count exceeds `ROWS_PER_TASK`."""
    num_rows = rows.count()
    return (
        repartition_by_keys(rows, *keys, size=num_rows)
        if num_rows > ROWS_PER_TASK
        else rows
    )


def detect_skewed_keys(rows: DataFrame, *keys: str) -> tuple[Column, int]:
    """Return a predicate matching potentially skewed keys, and the count of non-matching rows.

    Rows are counted per hash bucket to minimize the data shuffled and collected.
    """
    parallelism = task_count(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(parallelism * _BUCKETS_PER_TASK))
    sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = min(sum(sizes.values()) / parallelism, ROWS_PER_TASK)
    skewed_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size > threshold
    ]
    return bucket.isin(skewed_buckets), sum(
        size for size in sizes.values() if size <= threshold
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs in a thread pool and return results in the order of `items`."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
