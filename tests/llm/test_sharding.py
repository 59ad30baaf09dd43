"""Test minimax shard assignment against a sequential search."""

import zlib
from bisect import bisect_left
from collections import Counter
from itertools import combinations, groupby, pairwise

import pandas as pd
import pytest

from curbcast.llm import queries
from curbcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_pandas_table,
    generate_text,
    make_document_rows,
)

UNIFORM_ROWS = make_document_rows(
    generate_text(5 + 97 * n % 1500, n % 150) for n in range(200)
)
SKEWED_ROWS = UNIFORM_ROWS + make_document_rows([generate_text(900, 7)] * 100, 1000)


def count_required_shards(sizes, capacity):
    count, remaining = 0, 0
    for size in sizes:
        count, remaining = (
            (count, remaining - size)
            if size <= remaining
            else (count + 1, capacity - size)
        )
    return count


@pytest.mark.parametrize(
    ("rows", "shards"),
    [
        (UNIFORM_ROWS + EDGE_CASE_ROWS, 5),
        (SKEWED_ROWS, 4),
        (UNIFORM_ROWS[:2], 3),
        (EDGE_CASE_ROWS, 1),
    ],
    ids=["odd rows", "hot group", "few groups", "one shard"],
)
def test_minimizes_largest_shard_size(spark, rows, shards):
    sharded_df = assign_shards(
        make_documents_df(spark, rows), shards, ["doc_id", "text", "size"]
    )
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    expected = [(*row[:2], len((row[1] or "").encode()) + 1) for row in rows]
    assert Counter(row[:3] for row in actual) == Counter(expected)

    groups = [
        list(group)
        for _, group in groupby(actual, lambda row: (row.text or "", row.shard))
    ]
    assert len(groups) == len({row[1] or "" for row in rows})
    sizes = [sum(row["size"] for row in group) for group in groups]
    capacities = range(max(sizes), sum(sizes) + 1)
    min_capacity = capacities[
        bisect_left(
            capacities, True, key=lambda c: count_required_shards(sizes, c) <= shards
        )
    ]
    by_shard = [list(shard) for _, shard in groupby(actual, lambda row: row.shard)]
    assert (
        max(sum(row["size"] for row in shard) for shard in by_shard)
        == min_capacity
        == actual[0].capacity
    )
    assert actual[-1].shard == len(by_shard) - 1 < shards
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in by_shard
    )


def test_oversized_duplicate_group_leaves_no_empty_shards(spark):
    sharded_pdf = assign_shards(make_documents_df(spark, SKEWED_ROWS), 8).toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    (hot_shard,) = set(sharded_pdf[sharded_pdf.doc_id >= 1000].shard)
    assert list(sizes.index) == list(range(8))
    assert (sharded_pdf.shard == hot_shard).sum() == 100
    assert sizes.drop(hot_shard).max() < sizes.drop(hot_shard).sum() / 5


@pytest.mark.parametrize(
    "lengths", [[9000, 5, 7000, 40, 3, 800, 60, 61, 0], [10**5, 1, 2, 3, 4]]
)
def test_shard_boundaries_are_optimal_with_oversized_groups(spark, lengths):
    sharded_df = assign_shards(
        make_documents_df(spark, make_document_rows("x" * n for n in lengths)), 4
    )
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    sizes = [row["size"] for row in actual]

    def get_max_multi_group_size(split_points):
        shards = (
            sizes[start:end] for start, end in pairwise([0, *split_points, len(sizes)])
        )
        return max(sum(shard) for shard in shards if len(shard) > 1)

    boundaries = [i for i, row in enumerate(actual) if row.shard and not row.slot]
    assert len(boundaries) <= 3
    assert get_max_multi_group_size(boundaries) == min(
        map(get_max_multi_group_size, combinations(range(1, len(sizes)), 3))
    )


def test_writes_complete_shards_in_slot_order(spark, tmp_path):
    write_shards(make_documents_df(spark, UNIFORM_ROWS), str(tmp_path / "shards"), 2)
    shards = [
        pd.read_parquet(tmp_path / "shards" / f"shard={shard_id}")
        for shard_id in range(2)
    ]
    assert all(list(shard.slot) == list(range(len(shard))) for shard in shards)
    assert sorted(pd.concat(shards).text) == sorted(row[1] for row in UNIFORM_ROWS)


def test_manifest_has_sixteen_balanced_shards_and_valid_checksums(spark, larger_dir):
    manifest_pdf = queries.shard_manifest(spark, larger_dir).toPandas()
    manifest_pdf = manifest_pdf.merge(read_pandas_table(larger_dir, "documents"))
    assert list(manifest_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in manifest_pdf.text
    ]
    sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16))
    assert (
        sizes.max() <= sizes.mean() + manifest_pdf.groupby("text")["size"].sum().max()
    )
