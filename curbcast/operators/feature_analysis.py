"""Feature selection diagnostics: autocorrelation, pairwise correlation and drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    isnan,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from curbcast.columns import COUNT_COL, TIME_COL, ZONE_COL
from curbcast.functions.clock import is_before, to_epoch_hour
from curbcast.functions.numeric import snap_to_zero
from curbcast.operators.ranking import with_running_totals
from curbcast.session import cached, detect_skewed_keys, repartition_by_keys
from curbcast.settings import HOURS_PER_WEEK, TEST_START
from curbcast.sources.tables import create_small_dataframe

# Moment sums over lagged pairs (x earlier, y later), as (x component, y component, factor) terms.
# Components are small enough that their products sum exactly over a block in double precision.
_MOMENT_TERMS = {
    "pair_count": [("one", "one", 1)],
    "x": [("whole", "one", 1)],
    "y": [("one", "whole", 1)],
    "xx": [("square_low", "one", 1), ("square_high", "one", 2**32)],
    "yy": [("one", "square_low", 1), ("one", "square_high", 2**32)],
    "xy": [
        ("low", "low", 1),
        ("low", "high", 2**16),
        ("high", "low", 2**16),
        ("high", "high", 2**32),
    ],
}
_PRODUCTS = {
    f"{x}_by_{y}": (x, y) for terms in _MOMENT_TERMS.values() for x, y, _ in terms
}
_MAX_BLOCK_HOURS = 2**20
_ZONES_PER_BATCH = 64

# Mergeable batch statistics: row count, first row (the origin), column means relative to the
# origin, and the scatter matrix. Shifting by an actual row preserves precision for large values
# and gives a constant column a scatter of exactly 0.
_SUMMARY_SCHEMA = (
    "rows bigint, origin array<double>, offset array<double>, scatter array<double>"
)


def autocorrelation(
    demand: DataFrame, max_lag: int = HOURS_PER_WEEK, block_hours: int = 8192
) -> DataFrame:
    """Compute the Pearson autocorrelation of non-null counts per zone and clock-hour lag.

    Each series is split into blocks that also include the preceding `max_lag` hours. A few dot
    products give a block's moment sums, so pairs are never materialized as rows. The sums are
    exact integers, so rounding cannot cause a zero variance and a spurious null correlation.

    A zone's blocks are aggregated in a single task, so its sums need no shuffle. Only skewed zones,
    which are too large for one task, are partitioned by block and have their partial sums merged.
    """
    if not max_lag <= block_hours <= _MAX_BLOCK_HOURS:
        raise ValueError(
            f"A block must have from {max_lag} to {_MAX_BLOCK_HOURS} hours"
        )
    hour = to_epoch_hour(TIME_COL)
    block_ids = sequence(
        floor(hour / block_hours), floor((hour + max_lag) / block_hours)
    )
    position = when(isnotnull(COUNT_COL), hour - col("block") * block_hours)
    schema = ", ".join(
        [f"{ZONE_COL} bigint", "lag_hours int", *(f"{p} bigint" for p in _PRODUCTS)]
    )
    moments = (
        sum(
            col(f"{x}_by_{y}").cast("decimal(38)") * factor for x, y, factor in terms
        ).alias(name)
        for name, terms in _MOMENT_TERMS.items()
    )

    def compute_partition_sums(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(ZONE_COL, "block")
            .agg(
                collect_list(position).alias("positions"),
                collect_list(COUNT_COL).alias("counts"),
            )
            .sortWithinPartitions(ZONE_COL)
            .mapInArrow(partial(_compute_block_moments, max_lag=max_lag), schema)
        )

    is_skewed, unskewed_count = detect_skewed_keys(demand, ZONE_COL)
    block_id = explode(block_ids)
    unskewed = repartition_by_keys(
        demand.filter(~is_skewed), ZONE_COL, size=unskewed_count
    ).withColumn("block", block_id)
    skewed = repartition_by_keys(
        demand.filter(is_skewed).withColumn("block", block_id), ZONE_COL, "block"
    )
    sums = (
        compute_partition_sums(skewed)
        .groupBy(ZONE_COL, "lag_hours")
        .agg(*(F.sum(name).alias(name) for name in _PRODUCTS))
        .union(compute_partition_sums(unskewed))
        .select(ZONE_COL, "lag_hours", *moments)
    )
    pair_count = col("pair_count")

    def scaled_cov(one: str, other: str) -> Column:
        return (pair_count * col(one + other) - col(one) * col(other)).cast("double")

    pearson = try_divide(
        scaled_cov("x", "y"), sqrt(scaled_cov("x", "x") * scaled_cov("y", "y"))
    )
    return sums.withColumn("pearson", pearson).select(
        ZONE_COL,
        "lag_hours",
        pair_count.cast("bigint"),
        snap_to_zero(col("pearson")).alias("correlation"),
    )


def _compute_block_moments(
    batches: Iterator[pa.RecordBatch], max_lag: int
) -> Iterator[pa.RecordBatch]:
    """Sum `_PRODUCTS` by zone and lag. Input blocks must be sorted by zone."""
    per_block = (
        (
            zone,
            _compute_lagged_moments(
                positions.values.to_numpy(), counts.values.to_numpy(), max_lag
            ),
        )
        for batch in batches
        for zone, positions, counts in zip(
            batch[ZONE_COL].to_numpy(), batch["positions"], batch["counts"], strict=True
        )
    )
    per_zone = (
        (zone, sum(moments for _, moments in blocks))
        for zone, blocks in groupby(per_block, key=lambda block: block[0])
    )
    while totals := dict(islice(per_zone, _ZONES_PER_BATCH)):
        zones = np.repeat(np.array(list(totals), np.int64), max_lag)
        lags = np.tile(np.arange(1, max_lag + 1, dtype=np.int32), len(totals))
        sums = np.hstack(list(totals.values()))
        yield pa.record_batch([zones, lags, *sums], [ZONE_COL, "lag_hours", *_PRODUCTS])


def _compute_lagged_moments(
    positions: np.ndarray, counts: np.ndarray, max_lag: int
) -> np.ndarray:
    """Sum `_PRODUCTS` by lag over the pairs whose later count is in the block (position >= 0)."""
    if not len(positions):
        return np.zeros((len(_PRODUCTS), max_lag), np.int64)
    offsets = positions - positions.min()
    counts = counts.astype(np.int64)
    components = {"one": 1, "whole": counts}
    components["high"], components["low"] = np.divmod(counts, 2**16)
    components["square_high"], components["square_low"] = np.divmod(counts**2, 2**32)
    lagged = {name: np.zeros(max_lag + offsets.max() + 1) for name in components}
    current = {name: np.zeros(offsets.max() + 1) for name in components}
    for name, values in components.items():
        lagged[name][max_lag + offsets] = values
        current[name][offsets] = values * (positions >= 0)
    sums = [
        np.correlate(lagged[x][:-1], current[y])[::-1] for x, y in _PRODUCTS.values()
    ]
    return np.array(sums, np.int64)


def pairwise_correlations(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of non-null columns; null if either is constant.

    Scans the input once, caching only per-batch summary statistics, which are then merged.
    """
    names = sorted(columns)
    values = train_df.select(*(col(name).cast("double") for name in names))
    with cached(values.mapInArrow(_summarize_batches, _SUMMARY_SCHEMA)) as summaries:
        row_count = summaries.agg(F.sum("rows")).first()[0] or 0
        matrix = np.full((len(names), len(names)), np.nan)
        if row_count > 1:
            scatter = np.reshape(
                summaries.rdd.treeReduce(_merge_summaries).scatter, matrix.shape
            )
            norms = np.sqrt(scatter.diagonal())
            with np.errstate(invalid="ignore"):
                matrix = scatter / np.outer(norms, norms)
    pairs = create_small_dataframe(
        train_df.sparkSession,
        [
            (a, b, row_count, matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(names), 2)
        ],
        "column_a string, column_b string, training_rows bigint, correlation double",
    )
    correlation_or_null = when(~isnan("correlation"), col("correlation"))
    return pairs.withColumn("correlation", snap_to_zero(correlation_or_null, 1e-7))


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([column.to_numpy() for column in batch.columns]).T
        shifted = values - values[0]
        offset = shifted.mean(axis=0)
        deviations = shifted - offset
        scatter = (deviations.T @ deviations).ravel()
        yield pa.record_batch(
            {
                "rows": [len(values)],
                "origin": [values[0]],
                "offset": [offset],
                "scatter": [scatter],
            }
        )


def _merge_summaries(one: Row, other: Row) -> Row:
    """Merge two `_SUMMARY_SCHEMA` rows, adding their within-group and between-group scatter."""
    row_count = one.rows + other.rows
    mean_diff = np.subtract(other.origin, one.origin) + np.subtract(
        other.offset, one.offset
    )
    between_scatter = np.outer(mean_diff, mean_diff).ravel() * (
        one.rows * other.rows / row_count
    )
    return Row(
        rows=row_count,
        origin=one.origin,
        offset=mean_diff * (other.rows / row_count) + one.offset,
        scatter=between_scatter + one.scatter + other.scatter,
    )


def compute_drift(
    features: DataFrame, columns: Sequence[str], cutoff: date = TEST_START
) -> DataFrame:
    """Compute each column's train and test means and exact Kolmogorov-Smirnov distance.

    The test set starts at `cutoff`. Rows are first aggregated to a count per distinct value, so
    only that histogram needs sorting.
    """
    is_train = col("is_early")
    values = array(*(col(name).cast("double") for name in columns))
    histogram = (
        features.withColumn("is_early", is_before(TIME_COL, cutoff))
        .select(is_train, posexplode(values).alias("index", "value"))
        .groupBy("index", "value")
        .agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
        )
    )
    # Zero-count placeholders give each column an output row even if the input is empty.
    placeholders = [(index, 0, 0, 0) for index in range(len(columns))]
    schema = histogram.schema.toDDL()
    histogram = histogram.union(
        create_small_dataframe(features.sparkSession, placeholders, schema)
    )
    split_counts = {split: col(f"{split}_rows") for split in ("train", "test")}
    means = (
        try_divide(F.sum(col("value") * row_count), F.sum(row_count)).alias(
            f"{split}_mean"
        )
        for split, row_count in split_counts.items()
    )
    cdf_diff = F.abs(try_divide("train", "all_train") - try_divide("test", "all_test"))
    return (
        with_running_totals(histogram, [asc("value")], split_counts, within=["index"])
        .groupBy(get(lit(list(columns)), "index").alias("feature"))
        .agg(*means, snap_to_zero(F.max(cdf_diff)).alias("ks_distance"))
    )
