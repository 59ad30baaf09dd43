"""Size-balanced sharding by minimax contiguous partitioning, using only DataFrame functions.

Documents are sorted by text fingerprint, which randomizes the corpus order and makes duplicates
adjacent. A group of identical texts is never split. A capacity is feasible if greedily filling
shards up to it assigns every group; binary search finds the smallest feasible capacity.
A group that exceeds the capacity gets its own shard, so it doesn't inflate all the others.
Each greedy pass needs one small lookup per shard in the materialized running totals.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    split,
)

from curbcast.llm.frames import (
    ID_ONLY,
    pack_passthrough,
    fingerprint,
    materialize_with_row_id,
    materialize,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.operators.ranking import with_running_totals

# One greedy pass evaluates every capacity that the next twelve binary search steps could probe.
_CAPACITIES_PER_PASS = 2**12
_MAX_CELLS_PER_GROUP = 2**16
_SEARCH_GROWTH_FACTOR = 16


class _ShardBoundary(NamedTuple):
    """The start of a shard, as a byte offset and a 1-based row rank."""

    byte: int
    rank: int


class _CorpusSummary(NamedTuple):
    """Total corpus bytes and the sorted byte ranges of the N largest groups, for N shards."""

    total: int
    largest: list[tuple[int, int]]

    def may_fit(self, offset: int, capacity: int, num_shards: int) -> bool:
        """Check if the bytes from `offset` on fit, treating only the largest groups as atomic."""
        for _ in range(num_shards):
            limit = offset + capacity
            num_started = bisect_right(self.largest, limit, key=lambda group: group[0])
            start, end = self.largest[num_started - 1] if num_started else (0, 0)
            if limit >= end:
                offset = limit
            else:
                offset = start if start > offset else end
        return offset >= self.total


def assign_shards(
    docs_df: DataFrame, num_shards: int = 16, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Return each row's `size`, `shard`, consecutive `slot` within the shard, and `capacity`.

    A row's size is its text's UTF-8 byte length plus 1, so null and empty texts, which form one
    group, have size 1. Identical texts, including duplicate rows, share a shard and are ordered by
    doc_id, nulls first. `capacity` is the size of the largest shard and is minimal over all
    contiguous partitions. If that shard is a single oversized group, the largest multi-group shard
    is also minimized. With no more groups than shards, each group gets its own shard and any
    trailing shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sized_df = docs_df.select(
        pack_passthrough(keep),
        "doc_id",
        fingerprint(sanitized_text()).alias("group"),
        (octet_length(sanitized_text()).cast("long") + 1).alias("size"),
    )
    sort_cols = [col("group"), col("doc_id"), col("row_id")]
    ranked_df = with_running_totals(
        materialize_with_row_id(sized_df),
        sort_cols,
        {"end": col("size"), "rank": lit(1)},
    )
    groups_df = ranked_df.groupBy("group").agg(
        F.min(col("end") - col("size")).alias("start"),
        F.max("end").alias("end"),
        F.min("rank").alias("first_rank"),
        (F.max("rank") + 1).alias("next_rank"),
    )
    capacity, boundaries = _find_min_capacity(
        materialize(groups_df.drop("group")), num_shards
    )

    first_ranks = lit([boundary.rank for boundary in boundaries])
    shard_index = (
        F.size(F.filter(first_ranks, lambda first_rank: first_rank <= col("rank"))) - 1
    )
    sharded_df = ranked_df.withColumn("shard", shard_index).withColumns(
        {
            "slot": col("rank") - first_ranks[col("shard")],
            "capacity": lit(capacity).cast("long"),
        }
    )
    return select_with_passthrough(sharded_df, "size", "shard", "slot", "capacity")


def write_shards(docs_df: DataFrame, output_dir: str, num_shards: int = 16) -> None:
    """Write all columns to new `shard=<n>` partitions; each file holds a sorted range of slots."""
    sharded_df = assign_shards(docs_df, num_shards, docs_df.columns).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_min_capacity(
    groups_df: DataFrame, num_shards: int
) -> tuple[int, list[_ShardBoundary]]:
    """Return the largest shard size and the shard boundaries at the minimum feasible capacity.

    The search starts at the lower bound set by the largest groups, where the answer usually lies
    and lookups touch few groups. It expands until it finds a feasible capacity, then narrows.
    """
    group_size = col("end") - col("start")
    num_groups, total_bytes, max_group_size = groups_df.agg(
        count("*"), F.max("end"), F.max(group_size)
    ).first()
    if not num_groups:
        return 0, [_ShardBoundary(0, 1)]
    largest_df = (
        groups_df.orderBy(group_size.desc(), "start")
        .limit(num_shards)
        .select("start", "end")
    )
    summary = _CorpusSummary(total_bytes, sorted(map(tuple, largest_df.collect())))
    cell_size = max(total_bytes // num_groups, max_group_size // _MAX_CELLS_PER_GROUP)
    low = bisect_left(
        range(total_bytes),
        True,
        key=lambda capacity: summary.may_fit(0, capacity, num_shards),
    )
    high = low + _SEARCH_GROWTH_FACTOR * cell_size
    while True:
        step = (high - low) // _CAPACITIES_PER_PASS + 1
        feasible = _fill_greedily(
            groups_df, range(high, low - 1, -step), num_shards, summary, cell_size
        )
        if not feasible:
            low, high = high + 1, high + _SEARCH_GROWTH_FACTOR * (high - low)
        elif step > 1:
            low = max(low, min(feasible) - step + 1)
            high = min(feasible)
        else:
            capacity, boundaries = min(feasible.items())
            return max(capacity, max_group_size), boundaries


def _fill_greedily(
    groups_df: DataFrame,
    capacities: range,
    num_shards: int,
    summary: _CorpusSummary,
    cell_size: int,
) -> dict[int, list[_ShardBoundary]]:
    """Fill shards greedily and return the shard boundaries for each feasible capacity.

    A shard ends before the group containing the first byte past its capacity, or after that group
    if it is the first in the shard.
    """
    plans = {capacity: [_ShardBoundary(0, 1)] for capacity in capacities}

    def is_done(capacity: int) -> bool:
        return summary.may_fit(plans[capacity][-1].byte, capacity, 1)

    for _ in range(num_shards - 1):
        overflow_offsets = {
            size: plan[-1].byte + size
            for size, plan in plans.items()
            if not is_done(size)
        }
        if not overflow_offsets:
            break
        group_bounds = _find_group_boundaries(
            groups_df, set(overflow_offsets.values()), cell_size
        )
        for capacity, offset in overflow_offsets.items():
            group_start, group_end = group_bounds[offset]
            plans[capacity].append(
                group_end if group_start == plans[capacity][-1] else group_start
            )
    return {capacity: plan for capacity, plan in plans.items() if is_done(capacity)}


def _find_group_boundaries(
    groups_df: DataFrame, offsets: Collection[int], cell_size: int
) -> dict[int, tuple[_ShardBoundary, _ShardBoundary]]:
    """Map up to _CAPACITIES_PER_PASS byte offsets to the start and end of their enclosing groups.

    The range filter is pushed down to the scan; binning by `cell_size` bytes allows an equi-join.
    """
    min_offset = min(offsets)
    max_offset = max(offsets)
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")
    offsets_df = groups_df.sparkSession.range(1, numPartitions=1).select(
        explode(offsets_array).alias("byte")
    )
    cells_expr = f"sequence(greatest(start, {min_offset}) div {cell_size}, least(end - 1, {max_offset}) div {cell_size})"
    join_condition = expr(
        f"cell = byte div {cell_size} AND start <= byte AND byte < end"
    )
    matched_df = (
        groups_df.filter(f"end > {min_offset} AND start <= {max_offset}")
        .selectExpr("*", f"explode({cells_expr}) AS cell")
        .join(broadcast(offsets_df), join_condition)
        .select("byte", "start", "first_rank", "end", "next_rank")
    )
    return {
        row[0]: (_ShardBoundary(*row[1:3]), _ShardBoundary(*row[3:]))
        for row in matched_df.collect()
    }
