"""Pack documents into training windows that all have the same mixture of sources.

Each source is a queue of tokens, scheduled by deficit round-robin. On each turn a queue adds its
quantum to its deficit, emits that many whole tokens, and carries the fraction over to its next
turn. The output stream is split into windows, so only the last window needs padding.

After r rounds a queue has emitted floor(r * quantum) tokens, capped at its size. Any task can
therefore compute the deficits carried over from earlier windows and partitions, and the result
matches a single sequential pass regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    isnotnull,
    lit,
    rpad,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from curbcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from curbcast.llm.batches import extend_schema, map_slices, map_texts
from curbcast.llm.frames import (
    ID_ONLY,
    PASSTHROUGH_COL,
    pack_passthrough,
    materialize_with_row_id,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.tokenizing import Encoder
from curbcast.operators.ranking import with_running_totals

# Fixed-point scale for quanta and deficits, in units per token.
TOKEN_PARTS = 2**16

_ENCODE_SLICE_BYTES = 4 << 20
_PIECE_COLS = ("start", "length", "doc_tokens", "sequence_id", "offset")


@dataclass(frozen=True)
class PackingConfig:
    """Window size and source mixture settings for sequence packing."""

    window: int = 1024
    end_id: int = 0
    # Target share of a window per source. Unlisted sources share a default queue with the remainder.
    # Without targets, the largest `max_queues` sources and the default queue get their corpus shares,
    # and sources in the default queue are interleaved by document to preserve their shares too.
    targets: Mapping[str, float] | None = None
    max_queues: int = 64
    # Number of windows filled by one round over all queues. Higher values split documents
    # proportionally less often, but shares then hold per group of windows rather than per window.
    windows_per_round: int = 1

    def __post_init__(self):
        if min(self.window, self.windows_per_round) < 1:
            raise ValueError(
                "A round must fill at least one window of at least one token"
            )
        shares = list((self.targets or {}).values())
        if any(share <= 0 for share in shares) or sum(shares) > 1 + 1e-9:
            raise ValueError("Targets must be positive and add up to at most 1")


@dataclass(frozen=True)
class _DeficitRoundRobin:
    """Closed-form deficit round-robin schedule, vectorised over queues."""

    quanta: np.ndarray
    totals: np.ndarray

    def round_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at `token_idx`."""
        return ((token_idx + 1) * TOKEN_PARTS - 1) // self.quanta[queue]

    def taken(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        rounds = np.minimum(rounds, self.round_of(queue, self.totals[queue]) + 1)
        return np.minimum(
            rounds * self.quanta[queue] // TOKEN_PARTS, self.totals[queue]
        )

    def place_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the position of a queue's token in the output stream."""
        current_round = self.round_of(queue, token_idx)
        position = token_idx.copy()
        for other in range(len(self.quanta)):
            position += (other != queue) * self.taken(
                other, current_round + (other < queue)
            )
        return position

    def turns(
        self, queue: np.ndarray, range_start: np.ndarray, range_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split token ranges into turns and return each turn's range index, start and length."""
        first_round = self.round_of(queue, range_start)
        turn_counts = np.minimum(
            self.round_of(queue, range_end - 1) - first_round + 1,
            range_end - range_start,
        )
        range_idx = lengths_to_parent_indices(turn_counts)
        turn_idx = concat_ranges(0, turn_counts)
        queue = queue[range_idx]
        # A queue with a quantum below one token skips rounds and emits a single token per turn.
        start = np.maximum(
            self.taken(queue, first_round[range_idx] + turn_idx),
            range_start[range_idx] + turn_idx,
        )
        stop = np.minimum(
            self.taken(queue, self.round_of(queue, start) + 1), range_end[range_idx]
        )
        return range_idx, start, stop - start


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Return one row per document piece, with its window position and token `ids`.

    Each document is tokenized and terminated with `end_id`, so null or empty text yields one token.
    A piece holds `length` of the document's `doc_tokens` tokens from `start`, placed at `offset` in
    window `sequence_id`. `ids` are little-endian uint32. Every token belongs to exactly one piece.
    Queues are ordered by doc_id (nulls first), then by content hash. Duplicate rows are each packed.
    Null sources go to the default queue. Sources beyond `max_queues` are interleaved there, each in
    the same order, so their shares hold across consecutive windows to within about one document.
    When a queue is exhausted, the others fill the windows in proportion to their shares.
    `tokenizer_path` defaults to a tokenizer file in $TOKENIZER_DIR.
    """
    encoder = Encoder(tokenizer_path)
    id_type = encoder.id_type
    texts = docs.select(
        pack_passthrough(keep), "doc_id", col("source").cast("string"), sanitized_text()
    )
    encoded = map_texts(
        texts, lambda batch: [encoder.encode(batch)], "ids binary", _ENCODE_SLICE_BYTES
    )
    derived_columns = {
        "tokens": expr(f"length(ids) div {id_type.itemsize} + 1"),
        "tie": xxhash64("ids"),
    }
    encoded = materialize_with_row_id(encoded.withColumns(derived_columns))

    queue, scheduler, has_overflow = _build_source_queues(encoded, config)
    entries, order_by = encoded, ["doc_id", "tie", "row_id"]
    if has_overflow:
        entries = _with_progress(
            encoded.select("source", "tokens", *order_by), order_by
        )
        order_by = ["progress", *order_by]
    queue_offsets = with_running_totals(
        entries.select(queue.alias("queue"), "tokens", *order_by),
        [col(name) for name in order_by],
        {"end": col("tokens")},
        within=["queue"],
    )
    queued_docs = encoded.select("row_id", PASSTHROUGH_COL, "ids").join(
        queue_offsets.select("row_id", "queue", "end").hint("shuffle_hash"), "row_id"
    )
    piece_schema = ", ".join(f"{name} long" for name in _PIECE_COLS) + ", ids binary"
    pieces = map_slices(
        queued_docs,
        lambda batch: _split_into_pieces(batch, scheduler, config, id_type),
        extend_schema(queued_docs.select(PASSTHROUGH_COL), piece_schema),
        sized_by="ids",
    )
    return select_with_passthrough(pieces, *_PIECE_COLS, "ids")


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Group pieces into one row per window, with `n_tokens` and `ids` padded with `end_id`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", F.hex("ids").alias("ids")))
    )
    padding = config.end_id.to_bytes(4, "little").hex()
    ids = unhex(
        rpad(concat_ws("", sorted_pieces["ids"]), len(padding) * config.window, padding)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ids.alias("ids")
    )


def _with_progress(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `progress`, the fraction of a source's tokens that precede each document's midpoint."""
    source_keys = {"named": isnotnull("source"), "name": coalesce("source", lit(""))}
    running_totals = with_running_totals(
        entries.withColumns(source_keys),
        [col(name) for name in order_by],
        {"given": col("tokens")},
        within=list(source_keys),
    )
    progress = (col("given") - col("tokens") / 2) / col("all_given")
    return running_totals.select(*entries.columns, progress.alias("progress"))


def _build_source_queues(
    encoded: DataFrame, config: PackingConfig
) -> tuple[Column, _DeficitRoundRobin, bool]:
    """Return the queue index column (0 is the default queue), the scheduler and an overflow flag.

    The flag is true when no targets are set and there are more than `max_queues` sources.
    """
    if config.targets:
        source_names = sorted(config.targets)
        has_overflow = False
    else:
        source_sizes = (
            encoded.dropna(subset="source")
            .groupBy("source")
            .agg(F.sum("tokens").alias("n"))
        )
        top_sources = (
            source_sizes.orderBy(desc("n"), "source")
            .limit(config.max_queues + 1)
            .collect()
        )
        source_names = sorted(row.source for row in top_sources[: config.max_queues])
        has_overflow = len(top_sources) > len(source_names)
    source_array = lit(source_names).cast("array<string>")
    queue = coalesce(array_position(source_array, col("source")), lit(0))
    totals = np.zeros(len(source_names) + 1, np.int64)
    for queue_idx, num_tokens in encoded.groupBy(queue).sum("tokens").collect():
        totals[queue_idx] = num_tokens

    shares = totals / max(totals.sum(), 1)
    if config.targets:
        shares = np.array(
            [1 - sum(config.targets.values()), *map(config.targets.get, source_names)]
        )
    tokens_per_round = config.window * config.windows_per_round
    quanta = np.maximum(np.rint(shares * tokens_per_round * TOKEN_PARTS), 1).astype(
        np.int64
    )
    return queue, _DeficitRoundRobin(quanta, totals), has_overflow


def _split_into_pieces(
    docs: pa.RecordBatch,
    scheduler: _DeficitRoundRobin,
    config: PackingConfig,
    id_type: np.dtype,
) -> list:
    """Split documents at round-robin turn boundaries, then at window boundaries."""
    ids, doc_offsets = unpack_binary(docs["ids"], id_type)
    ids = np.insert(ids.astype("<u4"), doc_offsets[1:], config.end_id)
    doc_tokens = np.diff(doc_offsets) + 1
    queue = docs["queue"].to_numpy()
    end = docs["end"].to_numpy()
    doc_idx, token_idx, turn_length = scheduler.turns(queue, end - doc_tokens, end)
    turn_pos = scheduler.place_of(queue[doc_idx], token_idx)

    window_size = config.window
    window_counts = (
        (turn_pos + turn_length - 1) // window_size - turn_pos // window_size + 1
    )
    turn_idx = lengths_to_parent_indices(window_counts)
    window_idx = concat_ranges(turn_pos // window_size, window_counts)
    piece_pos = np.maximum(turn_pos[turn_idx], window_idx * window_size)
    length = (
        np.minimum((turn_pos + turn_length)[turn_idx], (window_idx + 1) * window_size)
        - piece_pos
    )
    doc_idx = doc_idx[turn_idx]
    piece_offsets = lengths_to_offsets(length)
    start = piece_offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_idx]
    piece_columns = (
        start,
        length,
        doc_tokens[doc_idx],
        window_idx,
        piece_pos % window_size,
    )
    return [
        docs[PASSTHROUGH_COL].take(doc_idx),
        *piece_columns,
        pack_binary(ids, piece_offsets),
    ]
