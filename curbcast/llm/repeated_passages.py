"""Exact substring deduplication: remove every repeated passage, using one FM-index per shard.

Searching every document in every shard would be quadratic, so the data is sharded by content. The
anchor (minimizer) of a word window is the smallest hash among its shorter n-grams, so identical
windows always share an anchor, and adjacent windows usually do.

1. Count anchors. A window whose anchor occurs only once cannot be a duplicate.
2. Turn each remaining run of windows with the same anchor into a segment, sharded by that anchor.
   If an anchor is too frequent for one shard, each window becomes its own segment and is sharded
   by its own hash. Identical segments are sent once, with an occurrence count.
3. Index each shard's segments and query them against that index. Emit an interval wherever a
   matching statistic reaches the window length.
4. Join the intervals back to the texts and remove the words they cover.

Hashes only determine where words are compared. The index compares the actual words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from curbcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
    segment_sums,
)
from curbcast.llm.batches import (
    arrow_schema,
    extend_schema,
    map_slices,
    to_record_batch,
)
from curbcast.llm.fm_index import FMIndex
from curbcast.llm.frames import (
    ID_ONLY,
    PASSTHROUGH_COL,
    pack_passthrough,
    fingerprint,
    join_aggregates,
    materialize,
    materialize_result,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.words import Words, window_hashes

_SEGMENT_SLICE_BYTES = 512 << 10
_INTERVAL_SCHEMA = "segment binary, skip int, length int"
_RESULT_SCHEMA = """n_words long, n_removed long, removed array<struct<start: int, end: int>>,
    kept_text string"""


@dataclass(frozen=True)
class PassageDedupConfig:
    """Deduplication settings. `window` is the minimum repeat length in words; the rest only tune performance."""

    window: int = 35
    anchor_words: int = 12
    shard_words: int = 400_000
    # Anchors more frequent than this are spread across all shards to avoid skew.
    hot_anchor: int = 4096

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError("An anchor must be a part of a window")


def remove_repeated_passages(
    docs: DataFrame,
    repeats: PassageDedupConfig = PassageDedupConfig(),
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Return each row's `n_words`, `n_removed`, `removed` word intervals and `kept_text`.

    A word is removed if it lies in a window that also occurs elsewhere in the input, including in
    the same text. All occurrences are removed, so identical texts and duplicate rows are emptied
    unless they are shorter than a window. Remaining words are joined by single spaces. Null and
    empty texts have no words and yield an empty string. Intervals are zero-based and end-exclusive.
    """
    rows = docs.select(pack_passthrough(keep), sanitized_text()).withColumn(
        "key", fingerprint("text")
    )
    with_intervals = rows.join(
        _find_repeated_intervals(rows, repeats).hint("shuffle_hash"), "key", "left"
    )
    cleaned = map_slices(
        with_intervals,
        _remove_words,
        extend_schema(rows.select(PASSTHROUGH_COL), _RESULT_SCHEMA),
    )
    return select_with_passthrough(
        cleaned, "n_words", "n_removed", "removed", "kept_text"
    )


@materialize_result
def _find_repeated_intervals(rows: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return the repeated word `intervals` per text `key`, omitting texts without repeats."""
    # A 64-bit hash is enough for this join key: a collision only adds extra candidate segments.
    hashed_texts = rows.select(xxhash64("text").alias("tag"), "key", "text")
    candidates = hashed_texts.join(
        _find_repeated_anchors(hashed_texts, repeats).hint("shuffle_hash"), "tag"
    )
    segments = map_slices(
        candidates,
        lambda part: _split_into_segments(part, repeats),
        "key binary, start int, copies long, size int, anchor long, words string",
        size=_SEGMENT_SLICE_BYTES,
    )
    segments = materialize(segments.withColumn("segment", fingerprint("words")))

    start = col("start") + col("skip")
    return (
        segments.select("segment", "key", "start")
        .join(_search_shards(segments, repeats).hint("shuffle_hash"), "segment")
        .groupBy("key")
        .agg(collect_set(struct(start.alias("start"), "length")).alias("intervals"))
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of up to `width` values starting at each position."""
    values, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = ufunc(values[:-step], values[step:])
        current_width += step
    return values


class _Windows:
    """All windows in a batch, each with its text index (`owner`), batch word offset (`first`) and `anchor`."""

    def __init__(self, texts: pa.Array, repeats: PassageDedupConfig):
        self.words = Words(texts)
        self.choices = repeats.window - repeats.anchor_words + 1
        self.phrases = window_hashes(self.words.hashes(), repeats.anchor_words).view(
            np.int64
        )
        counts = np.maximum(self.words.counts - repeats.window + 1, 0)
        self.owner, self.first = lengths_to_parent_indices(counts), concat_ranges(
            self.words.bounds[:-1], counts
        )
        self.anchor = _sliding_reduce(np.minimum, self.phrases, self.choices)[
            self.first
        ]

    def anchor_places(self) -> np.ndarray:
        """Return every position whose n-gram hash is the minimum of some window, including ties."""
        anchors = np.full(len(self.phrases), np.iinfo(np.int64).min)
        anchors[self.first] = self.anchor
        max_covering_anchor = _sliding_reduce(np.maximum, anchors[::-1], self.choices)[
            ::-1
        ]
        return np.flatnonzero(max_covering_anchor == self.phrases)


def _find_repeated_anchors(
    hashed_texts: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """For each `tag`, return its `anchors` that are repeated in the corpus and the `hot` subset."""

    def count_anchors(part: pa.RecordBatch) -> list:
        windows = _Windows(part["text"], repeats)
        positions = windows.anchor_places()
        text_indices = (
            np.searchsorted(windows.words.bounds, positions, side="right") - 1
        )
        run_starts, counts = runs(text_indices, windows.phrases[positions])
        return [
            part["tag"].take(text_indices[run_starts]),
            windows.phrases[positions[run_starts]],
            counts,
        ]

    anchors = materialize(
        map_slices(
            hashed_texts.drop("key"), count_anchors, "tag long, anchor long, n long"
        )
    )
    totals = anchors.groupBy("anchor").agg(
        F.sum("n").alias("total"), (count("*") > repeats.hot_anchor).alias("is_hot")
    )
    hot_anchor = when(col("is_hot"), col("anchor"))
    return materialize(
        join_aggregates(anchors, totals.filter("total > 1"), "anchor")
        .groupBy("tag")
        .agg(
            collect_set("anchor").alias("anchors"), collect_set(hot_anchor).alias("hot")
        )
    )


def _split_into_segments(part: pa.RecordBatch, repeats: PassageDedupConfig) -> list:
    """Split each distinct text into segments so that every candidate window is in exactly one."""
    keys = part["key"].dictionary_encode().indices.to_numpy()
    _, unique_indices, copies = np.unique(keys, return_index=True, return_counts=True)
    part = part.take(unique_indices)
    windows = _Windows(part["text"], repeats)
    run_starts, run_lengths = runs(windows.owner, windows.anchor)

    def is_anchor_in(column: str) -> np.ndarray:
        mask = pc.is_in(windows.anchor[run_starts], part[column].flatten())
        return mask.to_numpy(zero_copy_only=False)

    # Only periodic text has runs longer than `choices`. Splitting them gives mostly identical segments.
    is_hot = is_anchor_in("hot")
    max_windows = np.where(is_hot, 1, windows.choices)
    segment_counts = -(-run_lengths // max_windows) * is_anchor_in("anchors")
    run_indices = lengths_to_parent_indices(segment_counts)
    offsets_in_run = concat_ranges(0, segment_counts) * max_windows[run_indices]
    window_indices = run_starts[run_indices] + offsets_in_run
    text_indices = windows.owner[window_indices]
    word_starts = windows.first[window_indices]
    sizes = (
        np.minimum(max_windows[run_indices], run_lengths[run_indices] - offsets_in_run)
        + repeats.window
        - 1
    )
    return [
        part["key"].take(text_indices),
        word_starts - windows.words.bounds[text_indices],
        copies[text_indices],
        sizes,
        pa.array(windows.anchor[window_indices], mask=is_hot[run_indices]),
        windows.words.joined(concat_ranges(word_starts, sizes), sizes),
    ]


def _search_shards(segments: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return the maximal repeated intervals of each distinct segment."""
    n_shards = (segments.agg(F.sum("size")).first()[0] or 0) // repeats.shard_words + 1
    output_schema = arrow_schema(_INTERVAL_SCHEMA)

    def search_shard(shard: pa.Table) -> pa.Table:
        words = Words(shard["words"].combine_chunks())
        symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
        index = FMIndex(symbols, words.bounds, shard["copies"].to_numpy())
        lengths = index.matching_statistics(symbols, words.bounds, least=2)
        positions = np.flatnonzero(
            (lengths >= repeats.window) & (lengths >= np.roll(lengths, 1))
        )
        segment_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        segment_keys = shard["segment"].combine_chunks().take(segment_indices)
        columns = [
            segment_keys,
            positions - words.bounds[segment_indices],
            lengths[positions],
        ]
        return pa.Table.from_batches([to_record_batch(columns, output_schema)])

    distinct_segments = segments.groupBy("anchor", "words").agg(
        F.sum("copies").alias("copies")
    )
    shard_key = xxhash64(coalesce("anchor", xxhash64("words")))
    sharded_segments = distinct_segments.select(
        pmod(shard_key, lit(n_shards)).alias("shard"),
        fingerprint("words").alias("segment"),
        "words",
        "copies",
    )
    return sharded_segments.groupBy("shard").applyInArrow(
        search_shard, _INTERVAL_SCHEMA
    )


def _remove_words(part: pa.RecordBatch) -> list:
    words = Words(part["text"])
    intervals = part["intervals"].flatten()
    interval_text_indices = pc.list_parent_indices(part["intervals"]).to_numpy()
    starts = words.bounds[interval_text_indices] + intervals.field("start").to_numpy()
    ends = starts + intervals.field("length").to_numpy()
    size = words.bounds[-1] + 1
    coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
        ends, minlength=size
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0
    n_removed = segment_sums(is_removed, words.bounds)

    text_indices = lengths_to_parent_indices(words.counts)
    run_starts, run_lengths = runs(text_indices, is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    starts = run_starts - words.bounds[text_indices[run_starts]]
    removed = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices[run_starts], minlength=len(part))),
        pa.StructArray.from_arrays([starts, starts + run_lengths], ["start", "end"]),
    )
    kept_text = words.joined(np.flatnonzero(~is_removed), words.counts - n_removed)
    return [part[PASSTHROUGH_COL], words.counts, n_removed, removed, kept_text]
