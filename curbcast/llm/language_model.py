"""Score whole documents with a GRU language model trained on the corpus itself.

1. Count all training words. The most frequent get dedicated symbols. The rest are bucketed by
   prefix into shared symbols, whose probability is split in proportion to smoothed word counts.
2. Encode texts as symbols once. Counts of frequent words come from a bounded lookup table and the
   rest from a join, so the vocabulary size is unlimited.
3. Train the network for one epoch, split into rounds. Replicas train on shards of bounded size,
   and their weights are averaged on the cluster after each round.
4. Score each document from start to end without resetting the hidden state.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from curbcast.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    mix64,
    segment_sums,
    unpack_binary,
)
from curbcast.llm.batches import (
    VECTOR_CHUNK_SCHEMA,
    arrow_schema,
    extend_schema,
    map_slices,
    map_texts,
    slice_batches,
    sum_vectors,
    to_record_batch,
    chunk_vector,
)
from curbcast.llm.frames import (
    ID_ONLY,
    pack_passthrough,
    materialize_with_row_id,
    materialize,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.gru import END_SYMBOL, GRUNetwork
from curbcast.llm.words import Words

SMOOTHING = 0.1
# Words are never empty, so the empty string is safe to use as the end-of-document token.
END_TOKEN = ""

_COUNT_SLICE_BYTES = 4 << 20
_MAX_PENDING_COUNTS = 1_000_000
_BINS_PER_DOUBLING = 16
_RESULT_COLS = (
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model dimensions and training hyperparameters."""

    width: int = 16
    own_symbols: int = 767
    shared_symbols: int = 256
    classes: int = 32
    # Maximum words in the count lookup table sent to tasks, each at most `table_word` bytes long.
    table_size: int = 2**17
    table_word: int = 64
    # Backpropagation through time is truncated to `window` tokens.
    window: int = 16
    lanes: int = 1024
    learning_rate: float = 0.02
    averagings: int = 3
    replica_tokens: int = 2_000_000

    def __post_init__(self):
        if self.own_symbols + self.shared_symbols >= 2**16:
            raise ValueError("Symbols must fit in 16 bits")


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: LanguageModelConfig = LanguageModelConfig(),
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Train on the rows that are not `held_out`, and return every row's log10 probability `score`.

    Tokens are the ASCII-lowercased words plus an end token, so a null or empty text has one token.
    `n_known` is how many of the `n_tokens` occur among the `train_tokens`. `base_score` is the log10
    probability under an add-0.1 unigram baseline. Rows where `held_out` is null are used for
    training. Duplicate rows all contribute to word counts, but are deduplicated by ID and symbols
    for network training. With no training rows, scores come from the untrained network. Shards are
    assigned by hash and sorted, so results are independent of partitioning and core count, apart
    from floating-point rounding.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    docs_df = docs.select(
        pack_passthrough(keep),
        "doc_id",
        is_held_out.alias("held_out"),
        sanitized_text(),
    )
    counts_df = materialize(_count_words(docs_df.filter("NOT held_out"), settings))
    vocabulary = _Vocabulary(counts_df, settings)
    encoded_df = materialize_with_row_id(
        map_texts(docs_df, vocabulary.encode, vocabulary.ENCODED, _COUNT_SLICE_BYTES)
    )

    network = GRUNetwork(vocabulary.class_bounds(), settings.width)
    weights = network.initial(vocabulary.masses)
    weights = _train(
        encoded_df.filter("NOT held_out"), network, weights, vocabulary.tokens, settings
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        log_likelihoods = network.log_likelihoods(
            weights, *unpack_binary(batch["symbols"], "<u2")
        )
        return [*batch.drop_columns("symbols").columns, log_likelihoods / math.log(10)]

    input_df = encoded_df.drop("unlisted")
    schema = extend_schema(input_df.drop("symbols"), "log_symbols double")
    scored_df = map_slices(
        input_df, score_batch, schema, sized_by="symbols", size=_COUNT_SLICE_BYTES
    )

    joined_df = _join_counts(encoded_df, counts_df)
    n_known = col("n_listed") + coalesce("n_joined", lit(0))
    log_unknown = (col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_counts = col("log_listed") + coalesce("log_joined", lit(0.0)) + log_unknown
    result_cols = {
        "n_known": n_known,
        "train_tokens": lit(vocabulary.tokens).cast("long"),
        "base_score": log_counts
        - col("n_tokens") * math.log10(vocabulary.unigram_mass),
        "score": col("log_symbols") + log_counts - col("log_masses"),
    }
    return select_with_passthrough(
        scored_df.join(joined_df, "row_id", "left").withColumns(result_cols),
        *_RESULT_COLS,
    )


def _prefix_groups(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash each word to a bucket by its first three bytes, a strong signal of its language."""
    data, offsets = unpack_binary(words)
    prefixes = np.zeros(len(words), np.uint64)
    for byte_idx in range(3):
        prefixes = (
            prefixes << 8 | data[np.minimum(offsets[:-1] + byte_idx, offsets[1:] - 1)]
        )
    return (mix64(prefixes) % num_buckets).astype(np.int32)


def _count_words(df: DataFrame, settings: LanguageModelConfig) -> DataFrame:
    """Return each distinct token's `word`, prefix bucket (`beginning`) and count (`n`).

    Counts are pre-aggregated within each task before the shuffle.
    """
    schema = "word string, beginning int, n long"
    output_schema = arrow_schema(schema)

    def merge_counts(pending: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pa.Table.from_batches(pending).group_by("values", use_threads=False)
        for batch in groups.aggregate([("counts", "sum")]).to_batches():
            words = batch["values"]
            buckets = _prefix_groups(words, settings.shared_symbols)
            yield to_record_batch([words, buckets, batch["counts_sum"]], output_schema)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_batches(batches, size=_COUNT_SLICE_BYTES):
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
            words = Words(pc.ascii_lower(batch["text"])).strings().cast(pa.string())
            pending.append(pa.RecordBatch.from_struct_array(words.value_counts()))
            yield to_record_batch([[END_TOKEN], [-1], [len(batch)]], output_schema)
        if pending:
            yield from merge_counts(pending)

    partial_counts_df = df.select("text").mapInArrow(count_partition, schema)
    return partial_counts_df.groupBy("word", "beginning").agg(F.sum("n").alias("n"))


def _join_counts(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Count each row's known words missing from the lookup table, and sum their log counts."""
    unlisted_df = encoded_df.select("row_id", explode("unlisted").alias("word"))
    log_count = log10(col("n") + SMOOTHING)
    return (
        unlisted_df.join(counts_df.select("word", "n").hint("shuffle_hash"), "word")
        .groupBy("row_id")
        .agg(F.count("*").alias("n_joined"), F.sum(log_count).alias("log_joined"))
    )


def _get_top_words(counts_df: DataFrame, settings: LanguageModelConfig) -> pa.Table:
    """Return up to `table_size` short words by descending count, using a histogram-based cutoff."""
    short_words_df = counts_df.filter(
        octet_length("word").between(1, settings.table_word)
    )
    frequency_bin = floor(_BINS_PER_DOUBLING * log2("n"))
    min_bin, num_words = math.inf, 0
    for bin_id, count in sorted(
        short_words_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        num_words += count
        if num_words <= settings.table_size:
            min_bin = bin_id
    top_words = short_words_df.filter(frequency_bin >= min_bin).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


class _Vocabulary:
    """A bounded word count table and symbol encoder.

    Symbols are ordered `END_SYMBOL`, dedicated, then shared. A symbol's mass is the total smoothed
    count of its words; shared symbols also reserve mass for an unknown word. P(word | symbol) is
    therefore the word's smoothed count divided by the symbol's mass.
    """

    ENCODED = """symbols binary, n_tokens long, n_listed long, log_listed double, log_masses double,
        unlisted array<string>"""

    def __init__(self, counts_df: DataFrame, settings: LanguageModelConfig):
        self._settings = settings
        # The last element (bucket -1) holds the end-of-document token.
        token_counts, distinct_counts = np.zeros(
            (2, settings.shared_symbols + 1), np.int64
        )
        bucket_counts_df = counts_df.groupBy("beginning").agg(F.sum("n"), F.count("*"))
        for bucket, *totals in bucket_counts_df.collect():
            token_counts[bucket], distinct_counts[bucket] = totals
        self.tokens = int(token_counts.sum())
        self._ends = int(token_counts[-1])
        self.unigram_mass = self.tokens + SMOOTHING * (int(distinct_counts.sum()) + 1)

        top_words = _get_top_words(counts_df, settings)
        self._words = top_words["word"].combine_chunks().cast(pa.large_string())
        self._smoothed = top_words["n"].to_numpy() + SMOOTHING
        dedicated_masses = self._smoothed[: settings.own_symbols]
        shared_masses = (token_counts + SMOOTHING * (distinct_counts + 1))[:-1]
        np.subtract.at(
            shared_masses,
            top_words["beginning"].to_numpy()[: len(dedicated_masses)],
            dedicated_masses,
        )
        self._own = len(dedicated_masses)
        self.masses = np.concatenate(
            [[self._ends + SMOOTHING], dedicated_masses, shared_masses]
        )

    def class_bounds(self) -> np.ndarray:
        """Return class boundaries that balance sqrt(mass), so frequent symbols get small classes."""
        cumulative = np.cumsum(np.sqrt(self.masses))
        split_points = np.searchsorted(
            cumulative, np.linspace(0, cumulative[-1], self._settings.classes + 1)[1:-1]
        )
        return np.unique([0, *split_points, len(cumulative)])

    def encode(self, texts: pa.Array) -> list:
        """Encode texts as the `ENCODED` columns. `unlisted` holds words whose counts need a join."""
        words = Words(pc.ascii_lower(texts))
        tokens = words.strings().dictionary_encode()
        distinct_words = tokens.dictionary
        word_ids = tokens.indices.to_numpy()
        rank = pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy()
        shared_ids = self._own + _prefix_groups(
            distinct_words, self._settings.shared_symbols
        )
        symbols = (
            1 + np.where((rank >= 0) & (rank < self._own), rank, shared_ids)
        ).astype("<u2")[word_ids]
        symbols = np.insert(symbols, words.bounds[1:], END_SYMBOL)
        offsets = lengths_to_offsets(words.counts + 1)

        is_listed = (rank >= 0)[word_ids]
        n_listed = segment_sums(is_listed, words.bounds)
        log_listed = segment_sums(
            np.log10(np.append(self._smoothed, 1)[rank])[word_ids], words.bounds
        )
        unlisted = distinct_words.take(word_ids[~is_listed])
        return [
            pack_binary(symbols, offsets),
            words.counts + 1,
            n_listed + (self._ends > 0),
            log_listed + (self._ends > 0) * math.log10(self._ends + SMOOTHING),
            segment_sums(np.log10(self.masses)[symbols], offsets),
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(words.counts - n_listed), unlisted
            ),
        ]


def _train(
    encoded_df: DataFrame,
    network: GRUNetwork,
    weights: np.ndarray,
    num_tokens: int,
    settings: LanguageModelConfig,
) -> np.ndarray:
    """Train for one epoch in rounds, averaging the replicas' weights after each round."""
    num_replicas = num_tokens // (settings.averagings * settings.replica_tokens) + 1
    sharded_df = encoded_df.select(
        xxhash64("doc_id", "symbols").alias("draw"), "symbols"
    )
    sharded_df = sharded_df.withColumn("share", pmod(F.hash("draw"), lit(num_replicas)))
    for round_idx in range(settings.averagings):
        round_df = sharded_df.filter(
            pmod("draw", lit(settings.averagings)) == round_idx
        )
        round_df = round_df.repartitionById(num_replicas, "share").distinct()
        weights = _train_and_average_replicas(round_df, network, weights, settings)
    return weights


def _train_and_average_replicas(
    sharded_df: DataFrame,
    network: GRUNetwork,
    weights: np.ndarray,
    settings: LanguageModelConfig,
) -> np.ndarray:
    """Train one replica per shard and average their parameters, weighted by token count."""

    def train_replica(shard: pa.Table) -> pa.Table:
        symbols, _ = unpack_binary(
            shard.sort_by("draw")["symbols"].combine_chunks(), "<u2"
        )
        trained_weights = network.train(
            weights, symbols, settings.learning_rate, settings.window, settings.lanes
        )
        return pa.Table.from_batches(
            [chunk_vector(np.append(trained_weights, 1.0) * len(symbols))]
        )

    replicas_df = sharded_df.groupBy("share").applyInArrow(
        train_replica, VECTOR_CHUNK_SCHEMA
    )
    weighted_sum = sum_vectors(replicas_df, len(weights) + 1)
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(weights.dtype)
        if weighted_sum[-1]
        else weights
    )
