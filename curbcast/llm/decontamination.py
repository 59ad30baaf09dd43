"""Detect documents that contain a verbatim or paraphrased benchmark item.

Latent semantic search generates candidate (document passage, item) pairs. Each candidate is
verified using the longest common subsequence (LCS) of the item and the words around the passage:
high overlap indicates a copy, and lower overlap indicates a paraphrase if the item's answer is also
present. A long shared n-gram also counts as a match. Surrounding text can dilute a leak's cosine
similarity, so an exact index of rare words and n-grams adds all other candidates that could pass.

The corpus is scanned once for term frequencies, once for sampling, and once per benchmark block.
Each block's index is bounded in size and sent to the executors, so the search needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
)

from curbcast.llm.batches import map_texts
from curbcast.llm.frames import (
    ID_ONLY,
    PASSTHROUGH_COL,
    pack_passthrough,
    fingerprint,
    unpack_passthrough,
    materialize,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.latent_index import (
    PASSAGE_WORDS,
    STRIDE,
    LatentIndex,
    Passages,
    compute_idf,
    sample_passages,
)
from curbcast.llm.word_index import WordIndex
from curbcast.operators.ranking import with_running_totals

_MATCHES_TYPE = "array<struct<item_id: string, overlap: double, cosine: double, has_answer: boolean>>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and search parameters for contamination detection."""

    # Minimum fraction of an item's words that must appear in order. The paraphrase threshold
    # applies when the answer is also present.
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    # A shared n-gram of this many words is a match regardless of item length.
    quoted_words: int = 13
    # Number of trailing words to use as the answer when an item has none.
    closing_words: int = 3
    # Shorter items are ignored because they can match by chance.
    min_item_words: int = 5
    least_cosine: float = 0.3
    rank: int = 128
    # The SVD is fitted on all passages of a benchmark block plus at most this many corpus passages.
    sampled_passages: int = 8192
    block_bytes: int = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Return each row's `contaminated` flag and `matches`, with one entry per leaked item.

    `benchmark` has `item_id`, `text` and optionally `answer`. Each match contains the item ID as a
    string, the fraction of its words found in order (`overlap`), the TF-IDF `cosine` similarity of
    the candidate passages, and `has_answer`. Matching ignores case and ASCII punctuation. Null,
    empty and very short items never match, and duplicate items count once. Documents with null or
    empty text are never flagged.
    """
    flagged_df = _find_matches(docs, benchmark, evidence, keep).withColumn(
        "contaminated", size("matches") > 0
    )
    return select_with_passthrough(flagged_df, "contaminated", "matches")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag."""
    return unpack_passthrough(
        _find_matches(docs, benchmark, evidence, docs.columns).filter(
            "size(matches) = 0"
        )
    )


def lcs_length(item_words: Sequence[int], doc_words: Sequence[int]) -> int:
    """Return the longest common subsequence length using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(item_words):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item_words)) - 1
    for word in doc_words:
        if matched := unmatched & match_masks.get(word, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item_words) - unmatched.bit_count()


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig,
    keep: Sequence[str],
) -> DataFrame:
    """Return the passthrough struct and `matches` for each document.

    The last benchmark block is searched lazily as part of the returned plan. Matches from earlier
    blocks are materialized, keyed by text fingerprint, and attached with a single join.
    """
    docs_df = docs.select(pack_passthrough(keep), sanitized_text())
    keyed_df = docs_df.select(fingerprint("text").alias("key"), "text")
    last_matcher, block_dfs = None, []
    for matcher in _build_matchers(docs_df, benchmark, evidence):
        if last_matcher:
            block_dfs.append(
                materialize(
                    last_matcher.apply(keyed_df).select("key", explode("matches"))
                )
            )
        last_matcher = matcher
    if not last_matcher:
        return docs_df.select(
            PASSTHROUGH_COL, array().cast(_MATCHES_TYPE).alias("matches")
        )
    if not block_dfs:
        return last_matcher.apply(docs_df)
    prior_matches_df = (
        reduce(DataFrame.union, block_dfs)
        .groupBy("key")
        .agg(collect_set("col").alias("more"))
    )
    joined_df = last_matcher.apply(docs_df.withColumn("key", fingerprint("text"))).join(
        prior_matches_df, "key", "left"
    )
    matches = concat("matches", coalesce("more", array()))
    return joined_df.select(PASSTHROUGH_COL, sort_array(matches).alias("matches"))


def _build_matchers(
    df: DataFrame, benchmark: DataFrame, evidence: ContaminationConfig
) -> Iterator[_BenchmarkMatcher]:
    """Yield one matcher per benchmark block.

    The corpus sample only affects the latent space, not which documents are flagged.
    """
    idf, total = compute_idf(df)
    sample = sample_passages(df, total, evidence.sampled_passages)
    for items in _iter_benchmark_blocks(benchmark, evidence.block_bytes):
        passages = Passages(items["text"].combine_chunks())
        if len(passages.owner):
            index = LatentIndex(passages, sample, idf, evidence.rank)
            yield _BenchmarkMatcher(items, passages, index, idf, evidence)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks of at most `block_bytes` bytes plus one item."""
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items_df = benchmark.select(
        col("item_id").cast("string"),
        sanitized_text(),
        coalesce(answer, lit("")).alias("answer"),
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", *items_df.columns))
    items_df = with_running_totals(
        items_df, [col(name) for name in items_df.columns], {"end": item_bytes}
    )
    items_df = materialize(items_df)
    for start in range(0, items_df.agg(F.max("end")).first()[0] or 0, block_bytes):
        yield items_df.filter(
            col("end").between(start + 1, start + block_bytes)
        ).toArrow().sort_by("end")


class _BenchmarkMatcher:
    """Matches documents against one benchmark block."""

    def __init__(
        self,
        items: pa.Table,
        passages: Passages,
        index: LatentIndex,
        idf: np.ndarray,
        evidence: ContaminationConfig,
    ):
        self._ids = items["item_id"].to_pylist()
        self._items = passages
        self._answers = Passages(items["answer"].combine_chunks())
        self._index, self._evidence = index, evidence
        item_lengths = np.diff(passages.bounds)
        # Bucket passages by half the item length so that nearby candidates are verified once.
        self._steps = np.maximum(item_lengths // 2, STRIDE)
        self._reaches = item_lengths + [
            len(self._answer_of(item_idx)) for item_idx in range(len(item_lengths))
        ]
        self._exact = WordIndex(
            passages,
            idf,
            self._steps,
            self._reaches,
            share=min(evidence.paraphrase_overlap, evidence.copy_overlap),
            run=evidence.quoted_words,
            shortest=evidence.min_item_words,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the `text` column with this block's `matches`."""
        matches_df = map_texts(
            df, lambda texts: [self._matches(texts)], f"matches {_MATCHES_TYPE}"
        )
        return matches_df.withColumn("matches", sort_array("matches"))

    def _matches(self, texts: pa.Array) -> list[list[tuple]]:
        passages, best = Passages(texts), {}

        @cache
        def verify_candidate(doc_idx: int, item_idx: int, start: int) -> tuple | None:
            return self._check(
                item_idx,
                passages.words_of(doc_idx)[self._window(item_idx, start)].tolist(),
            )

        for passage_idx, query_idx, cosine in self._index.search(
            passages, self._evidence.least_cosine
        ):
            doc_idx, item_idx = (
                passages.owner[passage_idx],
                self._items.owner[query_idx],
            )
            step = self._steps[item_idx]
            if match := verify_candidate(
                doc_idx, item_idx, passages.first_word[passage_idx] // step * step
            ):
                overlap, has_answer = match
                best[doc_idx, item_idx] = max(
                    best.get((doc_idx, item_idx), ()), (overlap, cosine, has_answer)
                )
        for doc_idx, item_idx, start in self._exact.search(passages):
            if match := verify_candidate(doc_idx, item_idx, start):
                overlap, has_answer = match
                if (doc_idx, item_idx) not in best or overlap > best[doc_idx, item_idx][
                    0
                ]:
                    cosine = self._cosine(passages, doc_idx, item_idx, start)
                    best[doc_idx, item_idx] = overlap, cosine, has_answer
        matches = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), metrics in best.items():
            matches[doc_idx].append((self._ids[item_idx], *metrics))
        return matches

    def _answer_of(self, item_idx: int) -> list[int]:
        trailing_words = self._items.words_of(item_idx)[-self._evidence.closing_words :]
        return self._answers.words_of(item_idx).tolist() or trailing_words.tolist()

    def _window(self, item_idx: int, start: int) -> slice:
        """Return the word range of a passage bucket, padded on both sides to fit the item."""
        padding = self._reaches[item_idx]
        return slice(
            max(start - padding, 0), start + self._steps[item_idx] + STRIDE + padding
        )

    def _cosine(
        self, passages: Passages, doc_idx: int, item_idx: int, start: int
    ) -> float:
        """Return the maximum cosine between the item's passages and those overlapping a window."""
        window = self._window(item_idx, start)
        doc_passages = passages.passages_of(doc_idx)
        passage_starts = passages.first_word[doc_passages]
        overlapping = doc_passages[
            (passage_starts + PASSAGE_WORDS > window.start)
            & (passage_starts < window.stop)
        ]
        return self._index.best_cosine(
            passages.terms(overlapping), self._items.passages_of(item_idx)
        )

    def _check(self, item_idx: int, window_words: list[int]) -> tuple | None:
        """Return `(overlap, has_answer)` if `window_words` matches the item, otherwise None."""
        config = self._evidence
        item_words = self._items.words_of(item_idx).tolist()
        if len(item_words) < config.min_item_words:
            return None
        num_matched = lcs_length(item_words, window_words)
        overlap = num_matched / len(item_words)
        if overlap < config.paraphrase_overlap and num_matched < config.quoted_words:
            return None
        answer = self._answer_of(item_idx)
        has_answer = _has_common_ngram(answer, window_words, len(answer))
        threshold = config.paraphrase_overlap if has_answer else config.copy_overlap
        is_match = overlap >= threshold or _has_common_ngram(
            item_words, window_words, config.quoted_words
        )
        return (overlap, has_answer) if is_match else None


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(n)))

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))
