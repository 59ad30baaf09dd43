"""Find candidate corpus windows that may share many words, or a long n-gram, with a query.

Uses prefix filtering: a window with k of a query's n words is missing at most n - k, so it contains
at least m of the n - k + m rarest. Looking up only those words prunes most windows with no false
negatives, regardless of what else the windows contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from curbcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
    segment_sums,
)
from curbcast.llm.latent_index import STRIDE, NUM_TERM_BUCKETS, Passages
from curbcast.llm.words import window_hashes

_HIT_BATCH_SIZE = 1 << 16


class _InvertedIndex:
    """An index from term hashes to queries, with each query's required match count per window."""

    def __init__(
        self, hashes: np.ndarray, query_ids: np.ndarray, min_matches: np.ndarray
    ):
        order = np.lexsort((hashes, query_ids))
        run_starts, self.repeats = runs(query_ids[order], hashes[order])
        self._hashes = hashes[order[run_starts]]
        self.query = query_ids[order[run_starts]]
        self._bounds = lengths_to_offsets(
            np.bincount(self.query, minlength=len(min_matches))
        )
        self._is_used = np.zeros(NUM_TERM_BUCKETS, bool)
        self._is_used[hashes & (NUM_TERM_BUCKETS - 1)] = True
        self.needed = min_matches

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted term ids and their positions in `hashes`, in batches of whole queries."""
        positions = np.flatnonzero(self._is_used[hashes & (NUM_TERM_BUCKETS - 1)])
        positions = positions[np.argsort(hashes[positions], kind="stable")]
        starts = np.searchsorted(hashes[positions], self._hashes)
        counts = np.searchsorted(hashes[positions], self._hashes, "right") - starts
        for first_query, num_queries in zip(
            *runs(np.cumsum(segment_sums(counts, self._bounds)) // _HIT_BATCH_SIZE)
        ):
            batch = slice(
                self._bounds[first_query], self._bounds[first_query + num_queries]
            )
            if counts[batch].any():
                term_ids = batch.start + lengths_to_parent_indices(counts[batch])
                yield term_ids, positions[concat_ranges(starts[batch], counts[batch])]


class WordIndex:
    """Finds every window with a fraction `share` of a query's words, or `run` consecutive ones.

    A query's windows start at multiples of its step, which is at least STRIDE. Each spans step +
    STRIDE words, plus the query's margin on both sides. Queries under `shortest` words are skipped.
    """

    def __init__(
        self,
        queries: Passages,
        idf: np.ndarray,
        steps: np.ndarray,
        margins: np.ndarray,
        share: float,
        run: int,
        shortest: int,
    ):
        self._steps = steps
        self._reaches = margins
        self._run = run
        word_hashes = queries.hashes
        starts = queries.bounds[:-1]
        lengths = np.diff(queries.bounds)
        min_overlap = np.maximum(np.ceil(share * lengths - 1e-9), 1).astype(np.int64)
        # Any value from 1 to `min_overlap` preserves recall. Higher values index more common words
        # but produce fewer candidates.
        min_matches = np.minimum(min_overlap, 2 + min_overlap // 4)
        counts = np.maximum(lengths - min_overlap + min_matches, 0) * (
            lengths >= shortest
        )
        hashes_by_idf = word_hashes[
            np.lexsort(
                (
                    -idf[word_hashes & (NUM_TERM_BUCKETS - 1)],
                    lengths_to_parent_indices(lengths),
                )
            )
        ]
        self._rare_words = _InvertedIndex(
            hashes_by_idf[concat_ranges(starts, counts)],
            lengths_to_parent_indices(counts),
            min_matches,
        )

        counts = np.maximum(lengths - run + 1, 0) * (lengths >= shortest)
        ngram_hashes = window_hashes(word_hashes, run)[concat_ranges(starts, counts)]
        self._quotations = _InvertedIndex(
            ngram_hashes, lengths_to_parent_indices(counts), np.ones_like(min_matches)
        )

    def search(self, texts: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, query index, first word offset) for each candidate window."""
        yield from self._windows(texts, texts.hashes, self._rare_words)
        yield from self._windows(
            texts, window_hashes(texts.hashes, self._run), self._quotations
        )

    def _windows(
        self, texts: Passages, hashes: np.ndarray, index: _InvertedIndex
    ) -> Iterator[tuple]:
        # A text has no more windows than passages, so passage ids can be reused to number windows.
        passage_offsets = np.searchsorted(texts.owner, np.arange(len(texts.bounds)))
        text_id_by_position = lengths_to_parent_indices(np.diff(texts.bounds))
        for term_ids, positions in index.hits(hashes):
            query_ids = index.query[term_ids]
            text_ids = text_id_by_position[positions]
            steps = self._steps[query_ids]
            margins = self._reaches[query_ids]
            word_offsets = positions - texts.bounds[text_ids]
            last_passage_starts = texts.first_word[passage_offsets[text_ids + 1] - 1]
            base_ids = query_ids * len(texts.owner) + passage_offsets[text_ids]
            starts = base_ids + np.maximum(word_offsets - margins - STRIDE, 0) // steps
            ends = (
                base_ids
                + np.minimum(word_offsets + margins, last_passage_starts) // steps
                + 1
            )
            # Count each term once per window, even if the text repeats it.
            starts[1:] = np.maximum(
                starts[1:], ends[:-1] * (term_ids[1:] == term_ids[:-1])
            )
            counts = np.maximum(ends - starts, 0)
            window_ids = np.repeat(
                concat_ranges(starts, counts),
                np.repeat(index.repeats[term_ids], counts),
            )
            window_ids, match_counts = np.unique(window_ids, return_counts=True)
            is_candidate = match_counts >= index.needed[window_ids // len(texts.owner)]
            query_ids, passage_ids = np.divmod(
                window_ids[is_candidate], len(texts.owner)
            )
            window_starts = (
                texts.first_word[passage_ids] // STRIDE * self._steps[query_ids]
            )
            yield from zip(
                texts.owner[passage_ids].tolist(),
                query_ids.tolist(),
                window_starts.tolist(),
            )
