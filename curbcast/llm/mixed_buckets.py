"""Generate candidate pairs from LSH buckets that contain multiple near-duplicate clusters.

A bucket can hold a third of all nodes without any matches, e.g. pages that share a template.
Oversized buckets are therefore split into smaller ones keyed by each node's rarest shingles. This
is prefix filtering (Xiao, Wang, Lin and Yu, 2008), which keeps every pair that meets the threshold.
Buckets are then searched in tiles of bounded size, skipping pairs within the same cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, expr, greatest, least, struct

from curbcast.llm.arrays import unpack_binary
from curbcast.llm.batches import (
    VECTOR_CHUNK_SCHEMA,
    map_slices,
    slice_batches,
    sum_vectors,
    chunk_vector,
)
from curbcast.llm.dart_minhash import MinHashConfig, build_weighted_shingles
from curbcast.llm.frames import join_aggregates, materialize
from curbcast.llm.words import SHINGLE_BITS

# Number of hashed counters for shingle frequencies. Collisions affect run time, but not recall.
_NUM_COUNTERS = 2**18
# Relax bounds by this factor so that rounding can't exclude a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_cross_cluster_pairs(
    members: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) from different clusters that pass all pruning filters.

    `members` has `bucket`, `node` and its cluster's `root`. `nodes` has each node's `weight`,
    `signature` and `text`.
    """
    mixed_members = materialize(_filter_mixed_buckets(members))
    is_oversized = col("others") > config.crowd
    nodes_to_rebucket = materialize(
        mixed_members.filter(is_oversized)
        .select("node", "root")
        .distinct()
        .join(nodes, "node")
    )
    prefix_members = _filter_mixed_buckets(
        materialize(_build_prefix_filter_buckets(nodes_to_rebucket, config))
    )
    return _search_tiles(
        mixed_members.filter(~is_oversized).unionByName(prefix_members), nodes, config
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep multi-cluster buckets, adding the `largest` cluster, its size and the count of other nodes."""
    cluster_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        F.max("count").alias("in_largest"),
        (F.sum("count") - F.max("count")).alias("others"),
    )
    mixed_buckets = bucket_stats.filter("others > 0")
    return join_aggregates(
        members.select("bucket", "node", "root"), mixed_buckets, "bucket"
    )


def _build_prefix_filter_buckets(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Bucket nodes by each shingle that could be the rarest one shared by a matching pair.

    Such a pair's overlap is at most `rest`, the total weight of this and all more frequent shingles.
    """
    threshold = config.threshold * _TOLERANCE_FACTOR

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS)
        for batch in slice_batches(batches):
            keys = build_weighted_shingles(batch["text"], config.shingle_words).keys
            np.add.at(counters, keys % _NUM_COUNTERS, 1.0)
        yield chunk_vector(counters)

    frequencies = sum_vectors(
        nodes.select("text").mapInArrow(count_shingles, VECTOR_CHUNK_SCHEMA),
        _NUM_COUNTERS,
    )

    def extract_prefixes(batch: pa.RecordBatch) -> list:
        row_indices, keys, weights, totals = build_weighted_shingles(
            batch["text"], config.shingle_words
        )
        order = np.lexsort((keys, frequencies[keys % _NUM_COUNTERS], row_indices))
        suffix_weights = (
            np.cumsum(totals)[row_indices] - np.cumsum(weights[order]) + weights[order]
        )
        in_prefix = suffix_weights >= threshold * totals[row_indices]
        prefix_rows = batch.select(["node", "root", "weight"]).take(
            row_indices[in_prefix]
        )
        return [
            (keys[order[in_prefix]] % 2**SHINGLE_BITS).view(np.int64),
            suffix_weights[in_prefix],
            *prefix_rows.columns,
        ]

    schema = "bucket long, rest double, node long, root long, weight double"
    members = materialize(map_slices(nodes.drop("signature"), extract_prefixes, schema))
    min_weights = members.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    min_overlap = threshold / (1 + threshold) * (col("weight") + col("lightest"))
    return join_aggregates(members, min_weights, "bucket").filter(
        col("rest") >= min_overlap
    )


def _search_tiles(
    members: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare weights and signatures within each tile (a pair of blocks from one bucket).

    The largest cluster gets its own blocks, numbered after the other nodes' `minor` blocks. Every
    tile includes a minor block, so a huge cluster with a few outliers needs only one tile per block.
    """
    block_counts = {
        "major": ceil(col("in_largest") / config.block_nodes),
        "minor": ceil(col("others") / config.block_nodes),
    }
    block_expr = (
        "if(root = largest, minor + pmod(hash(node), major), pmod(hash(node), minor))"
    )
    partner_expr = "explode(sequence(0, if(root = largest, minor, minor + major) - 1))"
    tiles = (
        members.join(nodes.drop("text"), "node")
        .withColumns(block_counts)
        .withColumn("block", expr(block_expr))
        .withColumn("partner", expr(partner_expr))
        .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
        .agg(collect_list(struct("node", "root", "weight", "signature")).alias("tile"))
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_candidate_pairs(batch["tile"], config)

    return (
        tiles.select("tile").mapInArrow(search_partition, "a long, b long").distinct()
    )


def _iter_candidate_pairs(
    tiles: pa.Array, config: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by comparing nodes `gap` positions apart, vectorised across tiles."""
    *numeric_columns, signature = tiles.flatten().flatten()
    node, root, weight = (column.to_numpy() for column in numeric_columns)
    signature = unpack_binary(signature)[0].reshape(-1, config.coordinates)
    tile_sizes = tiles.value_lengths().to_numpy()
    tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    indices, gap = np.arange(len(node)), 1
    while len(indices := indices[indices + gap < tile_end[indices]]):
        ratio = weight[indices] / weight[indices + gap]
        has_similar_weight = (
            np.minimum(ratio, 1 / ratio) >= config.threshold * _TOLERANCE_FACTOR
        )
        left = indices[has_similar_weight & (root[indices] != root[indices + gap])]
        left = left[
            (signature[left] == signature[left + gap]).sum(axis=1)
            >= config.least_agreement
        ]
        if len(left):
            yield pa.record_batch(
                list(np.sort([node[left], node[left + gap]], axis=0)), ["a", "b"]
            )
        gap += 1
