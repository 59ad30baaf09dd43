"""Cluster near-duplicate documents using DartMinHash LSH and exact verification.

1. Identical texts collapse into one node, and nodes with a matching signature band share a bucket.
2. Each node is compared with a few of its buckets' leaders. This connects a group of duplicates of
   any size in a linear number of comparisons.
3. Buckets that still contain multiple clusters are searched for cross-cluster matches.

Bucket sizes are never capped, and every match is verified against the full texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    struct,
    substring,
    xxhash64,
)

from curbcast.llm.arrays import pack_binary
from curbcast.llm.batches import map_slices, map_texts
from curbcast.llm.components import find_connected_components
from curbcast.llm.dart_minhash import (
    MinHashConfig,
    compute_signatures,
    weighted_jaccard,
    build_weighted_shingles,
)
from curbcast.llm.frames import (
    ID_ONLY,
    PASSTHROUGH_COL,
    pack_passthrough,
    fingerprint,
    join_aggregates,
    materialize_with_row_id,
    unpack_passthrough,
    materialize,
    materialize_result,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.mixed_buckets import find_cross_cluster_pairs

_LEADERS_TRIED = 3
_SIGNATURE_SLICE_BYTES = 128 << 10


def find_duplicate_clusters(
    docs: DataFrame,
    likeness: MinHashConfig = MinHashConfig(),
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Return each row's cluster (`class_id`, `class_size`) and a `kept` flag for its representative.

    Two texts match if the weighted Jaccard similarity of their shingles meets the threshold. Without
    repeated shingles this equals plain Jaccard similarity. A cluster is a connected component of
    matches. Its id is its smallest doc_id, null only if all are null. Exactly one row with that id
    is kept, even among duplicate rows. A text shorter than a shingle counts as one shingle. Texts
    without words match only identical texts, and null is treated as empty.
    """
    return select_with_passthrough(
        _assign_clusters(docs, likeness, keep), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per cluster, as defined by `find_duplicate_clusters`."""
    return unpack_passthrough(
        _assign_clusters(docs, likeness, docs.columns).filter("kept")
    )


def _assign_clusters(
    docs: DataFrame, likeness: MinHashConfig, keep: Sequence[str]
) -> DataFrame:
    def compute_minhash(texts: pa.Array) -> list:
        shingles = build_weighted_shingles(texts, likeness.shingle_words)
        offsets = np.arange(len(texts) + 1) * likeness.coordinates
        return [
            shingles.totals,
            pack_binary(
                compute_signatures(shingles, likeness.coordinates).ravel(), offsets
            ),
        ]

    rows = docs.select(pack_passthrough(keep), "doc_id", sanitized_text()).withColumn(
        "key", fingerprint("text")
    )
    signed = materialize_with_row_id(
        map_texts(
            rows,
            compute_minhash,
            "weight double, signature binary",
            _SIGNATURE_SLICE_BYTES,
        )
    )
    return signed.join(_cluster_distinct_texts(signed, rows, likeness), "key").select(
        PASSTHROUGH_COL,
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("row_id") == col("keeper.row_id")).alias("kept"),
    )


@materialize_result
def _cluster_distinct_texts(
    signed: DataFrame, rows: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Map each distinct text's `key` to its cluster's representative (`keeper`) and `class_size`."""
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "key", "row_id")
    nodes = signed.groupBy("key", "weight", "signature").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("node", col("first.row_id")))

    members = materialize(_find_shared_buckets(nodes, likeness))
    candidates = materialize(
        _join_texts(nodes.join(members.select("node").distinct(), "node"), rows)
    )
    roots = find_connected_components(
        _confirm(_pair_with_leaders(members), candidates, likeness)
    )
    cross_cluster_pairs = find_cross_cluster_pairs(
        _with_root(members, roots), candidates, likeness
    )
    roots = find_connected_components(
        _confirm(cross_cluster_pairs, candidates, likeness).union(roots)
    )

    clustered_nodes = _with_root(nodes, roots)
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    representative = struct("keeper.doc_id", "keeper.row_id").alias("keeper")
    return join_aggregates(clustered_nodes, clusters, "root").select(
        "key", representative, "class_size"
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_shared_buckets(nodes: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return `bucket`, `node` and bucket size (`count`) for LSH buckets with at least two nodes."""
    band_hashes = [
        xxhash64(lit(start), substring("signature", start + 1, likeness.band_size))
        for start in range(0, likeness.coordinates, likeness.band_size)
    ]
    members = nodes.filter("weight > 0").select(
        explode(array(*band_hashes)).alias("bucket"), "node"
    )
    return join_aggregates(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )


def _join_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each node to its first row's text, salting by doc_id to avoid skew from duplicates."""
    salted_nodes = nodes.selectExpr(
        "node", "weight", "signature", "key", "hash(first.doc_id) AS salt"
    )
    texts = rows.select("key", F.hash("doc_id").alias("salt"), "text")
    joined = texts.join(salted_nodes.hint("shuffle_hash"), ["key", "salt"])
    return joined.drop("key", "salt").distinct()


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each node with the most frequent leaders among its buckets.

    A bucket's leader is the member whose buckets have the largest total size. Among edited copies
    this is the least edited one, which matches the most other nodes.
    """
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    leaders = (
        members.withColumn("company", total_bucket_size).groupBy("bucket").agg(leader)
    )
    leader_pairs = join_aggregates(members, leaders, "bucket").filter("node != leader")
    pair_counts = leader_pairs.groupBy("node", "leader").count()
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "leader")
    )
    top_pairs = pair_counts.withColumn("rank", rank).filter(
        col("rank") <= _LEADERS_TRIED
    )
    return top_pairs.selectExpr("node AS a", "leader AS b")


def _confirm(
    pairs: DataFrame, suspects: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Keep the pairs (`a`, `b`) whose exact weighted Jaccard similarity meets the threshold."""

    def verify_pairs(batch: pa.RecordBatch) -> list:
        shingles = (
            build_weighted_shingles(batch[name], likeness.shingle_words)
            for name in ("text", "other")
        )
        is_match = weighted_jaccard(*shingles) >= likeness.threshold - 1e-12
        return batch.select(["a", "b"]).filter(is_match).columns

    texts = suspects.select("node", "text")
    text_pairs = pairs.join(texts.toDF("b", "other"), "b").join(
        texts.toDF("a", "text"), "a"
    )
    return map_slices(text_pairs, verify_pairs, "a long, b long")
