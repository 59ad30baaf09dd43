"""Global ranks and running totals that avoid shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, row_number, spark_partition_id

from curbcast.session import materialize

_RANGE_ID = "_range"


def top_ranked(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows sorted by `order_by`, numbered from 1 in `rank_col`.

    Each task keeps only its local top rows, so at most `limit` rows reach the unpartitioned window.
    """
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total, ordered by `order_by`, and its grand total.

    The columns are named `<name>` and `all_<name>`, and reset for each non-null value of `within`.
    The input is range-partitioned; each partition is summed independently and offset by the totals
    of the preceding partitions. The partitioned data is checkpointed so that a retried task sees
    the same range bounds as its first attempt.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        _RANGE_ID, spark_partition_id()
    )
    partitioned = materialize(partitioned.withColumns(dict(measures)))
    range_keys = [*within, _RANGE_ID]

    # These two windows process only one row per range.
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy(_RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(range_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(F.sum(name).over(group_window).alias(f"all_{name}") for name in measures),
        )
    )
    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: coalesce(f"_before_{name}", lit(0)) + F.sum(name).over(running_window)
        for name in measures
    }
    temp_cols = [_RANGE_ID, *(f"_before_{name}" for name in measures)]
    return partitioned.join(offsets, range_keys).withColumns(totals).drop(*temp_cols)
