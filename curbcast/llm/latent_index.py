"""Latent semantic search for corpus passages that are similar to those in a query set.

Texts are split into 32-word passages with 50% overlap, each represented as an L2-normalised TF-IDF
vector over hashed words. A randomised SVD (Halko, Martinsson and Tropp, 2011) finds the top
singular vectors, and cosine similarity is approximated in the subspace they span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from curbcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from curbcast.llm.batches import (
    VECTOR_CHUNK_SCHEMA,
    to_list_array,
    to_matrix,
    map_slices,
    slice_batches,
    sum_vectors,
    chunk_vector,
)
from curbcast.llm.frames import hash_fraction, materialize
from curbcast.llm.words import Words, is_alphanumeric
from curbcast.session import cached

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Number of hash buckets for words. Term 0 is reserved for padding a text's last passage.
NUM_TERM_BUCKETS = 2**18

_MARGIN = 0.8
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_SVD_TASKS = 8
_MATMUL_BATCH_ROWS = 256


class Passages:
    """Overlapping passages from a batch of texts, ignoring case and ASCII punctuation."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts), is_alphanumeric)
        self.hashes = words.hashes()
        self.bounds = words.bounds
        counts = np.maximum((words.counts - 1) // STRIDE, words.counts > 0)
        half_offsets = lengths_to_offsets(counts + 1)
        terms = np.zeros(half_offsets[-1] * STRIDE, np.int32)
        terms[concat_ranges(half_offsets[:-1] * STRIDE, words.counts)] = np.maximum(
            self.hashes & (NUM_TERM_BUCKETS - 1), 1
        )
        # Passage p consists of the rows `first_half[p]` and `first_half[p] + 1` of `halves`.
        self.halves = terms.reshape(-1, STRIDE)
        self.first_half = concat_ranges(half_offsets[:-1], counts)
        self.owner = lengths_to_parent_indices(counts)
        self.first_word = STRIDE * concat_ranges(0, counts)

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of the given text."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def passages_of(self, text_idx: int) -> np.ndarray:
        """Return the passage indices of the given text."""
        return np.arange(*np.searchsorted(self.owner, [text_idx, text_idx + 1]))

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row per selected passage, with its terms in ascending order."""
        half_idx = self.first_half[indices]
        return np.sort(np.hstack([self.halves[half_idx], self.halves[half_idx + 1]]))


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all passages in `text`, and the passage count."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(NUM_TERM_BUCKETS + 1, np.int64)
        for batch in slice_batches(batches):
            terms = Passages(batch["text"]).terms()
            frequencies += np.bincount(
                terms[np.diff(terms, prepend=0) > 0], minlength=NUM_TERM_BUCKETS + 1
            )
            frequencies[NUM_TERM_BUCKETS] += len(terms)
        yield chunk_vector(frequencies)

    frequencies = sum_vectors(
        texts.select("text").mapInArrow(count_terms, VECTOR_CHUNK_SCHEMA),
        NUM_TERM_BUCKETS + 1,
    )
    idf = (
        np.log(
            (frequencies[NUM_TERM_BUCKETS] + 2) / (frequencies[:NUM_TERM_BUCKETS] + 1)
        ).astype(np.float32)
        + 0.5
    )
    idf[0] = 0
    return idf, int(frequencies[NUM_TERM_BUCKETS])


def sample_passages(texts: DataFrame, num_passages: int, limit: int) -> DataFrame:
    """Return the `terms` of up to `limit` distinct passages out of `num_passages`, sampled by hash."""
    sampled_texts = texts.select("text").filter(
        hash_fraction("text") < 2 * limit / max(num_passages, 1)
    )
    passages = map_slices(
        sampled_texts,
        lambda batch: [to_list_array(Passages(batch["text"]).terms())],
        "terms array<int>",
    )
    return materialize(passages.distinct().orderBy(xxhash64("terms")).limit(limit))


def _tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    flat_terms = terms.ravel()
    starts, counts = runs(flat_terms, np.arange(flat_terms.size) // PASSAGE_WORDS)
    squared_norms = np.bincount(
        starts // PASSAGE_WORDS, (counts * idf[flat_terms[starts]]) ** 2, len(terms)
    )
    return np.sqrt(squared_norms, dtype=np.float32)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping numerically negligible directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    is_significant = eigenvalues > 1e-12 * eigenvalues[-1]
    return (
        matrix
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
    ).astype(np.float32)


class LatentIndex:
    """Latent semantic index over a bounded set of query passages, restricted to their vocabulary.

    Out-of-vocabulary terms add nothing to a dot product with a query, so they only affect norms.
    """

    def __init__(
        self, queries: Passages, sample: DataFrame, idf: np.ndarray, rank: int
    ):
        terms = queries.terms()
        vocabulary = np.union1d(terms, [0])
        self._idf = idf
        self._column = np.zeros(NUM_TERM_BUCKETS, np.int32)
        self._column[vocabulary] = np.arange(len(vocabulary))
        self._query_lengths = _tfidf_norms(terms, idf)
        self._query_columns = self._column[terms]
        # Give the queries the same total weight as the sample, so the latent space separates them.
        query_df = sample.sparkSession.createDataFrame(
            pa.table({"terms": to_list_array(terms)})
        )
        matrix = query_df.withColumn("weight", lit(1 / len(terms))).union(
            sample.withColumn("weight", lit(1 / max(sample.count(), 1)))
        )
        eigenvalues, components = self._decompose(matrix, len(vocabulary), rank)
        # The top components capture language and common words. Without damping, any two passages
        # in the same language would look similar.
        median_eigenvalue = np.median(eigenvalues)
        components = components * np.sqrt(
            median_eigenvalue / np.maximum(eigenvalues, median_eigenvalue)
        )
        self._term_vectors = (components * idf[vocabulary, None]).astype(np.float32)
        # Scale so that a passage identical to the query scores 1, regardless of projection loss.
        embeddings = self._project(queries, self._query_lengths)
        self._probes = embeddings / np.maximum(
            (embeddings**2).sum(axis=1, keepdims=True), 1e-12
        )

    def search(
        self, passages: Passages, least: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, query index, exact cosine) for candidates with cosine >= `least`."""
        terms = passages.terms()
        norms = _tfidf_norms(terms, self._idf)
        columns = self._column[terms]
        weights = (columns > 0) * self._idf[terms] ** 2 / norms[:, None]
        query_counts = np.zeros(len(self._term_vectors), np.float32)
        for query_idx, candidates in self.propose(passages, least, norms):
            np.add.at(query_counts, self._query_columns[query_idx], np.float32(1))
            match_counts = query_counts.take(columns.take(candidates, axis=0))
            query_counts[self._query_columns[query_idx]] = 0
            dot_products = np.einsum(
                "ij,ij->i", match_counts, weights.take(candidates, axis=0)
            )
            cosines = dot_products / self._query_lengths[query_idx]
            for i in np.flatnonzero(cosines >= least):
                yield int(candidates[i]), query_idx, float(cosines[i])

    def best_cosine(self, terms: np.ndarray, query_indices: np.ndarray) -> float:
        """Return the maximum exact cosine between the passages in `terms` and the given queries."""
        columns = self._column[terms]
        weights = (
            (columns > 0)
            * self._idf[terms] ** 2
            / _tfidf_norms(terms, self._idf)[:, None]
        )

        def max_cosine(query_idx: int) -> float:
            match_counts = (columns[:, :, None] == self._query_columns[query_idx]).sum(
                axis=2
            )
            return float(
                (match_counts * weights).sum(axis=1).max()
                / self._query_lengths[query_idx]
            )

        return max(map(max_cosine, query_indices))

    def propose(
        self, passages: Passages, least: float, norms: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query index, candidate indices) for passages whose cosine may reach `least`.

        The threshold is relaxed to allow for approximation error. `norms` may be precomputed.
        """
        if norms is None:
            norms = _tfidf_norms(passages.terms(), self._idf)
        embeddings = self._project(passages, norms)
        for start in range(0, len(self._probes), _MATMUL_BATCH_ROWS):
            is_candidate = (
                self._probes[start : start + _MATMUL_BATCH_ROWS] @ embeddings.T
                >= _MARGIN * least
            )
            for i in np.flatnonzero(is_candidate.any(axis=1)).tolist():
                yield start + i, np.flatnonzero(is_candidate[i])

    def _project(self, passages: Passages, norms: np.ndarray) -> np.ndarray:
        half_vectors = np.zeros(
            (len(passages.halves), self._term_vectors.shape[1]), np.float32
        )
        columns = self._column[passages.halves]
        for start in range(0, len(half_vectors), _MATMUL_BATCH_ROWS):
            rows = slice(start, start + _MATMUL_BATCH_ROWS)
            for term_indices in columns[rows].T:
                half_vectors[rows] += self._term_vectors.take(term_indices, axis=0)
        return (
            half_vectors[passages.first_half] + half_vectors[passages.first_half + 1]
        ) / norms[:, None]

    def _decompose(
        self, matrix: DataFrame, vocab_size: int, rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top squared singular values and right singular vectors of passage matrix A.

        Uses subspace iteration with random initialisation, without collecting A to the driver.
        """
        product = np.random.default_rng(0).standard_normal(
            (vocab_size, rank + _OVERSAMPLING)
        )
        with cached(matrix.repartition(_SVD_TASKS)) as cached_matrix:
            for _ in range(_POWER_ITERATIONS + 1):
                basis = _orthonormalize(product)
                product = self._gram_product(cached_matrix, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        return eigenvalues[-rank:], basis @ eigenvectors[:, -rank:]

    def _gram_product(self, matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
        """Compute `A.T @ A @ basis` as a sum over row blocks of A."""
        idf, term_to_column = self._idf, self._column

        def multiply_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product = np.zeros(basis.shape)
            for batch in batches:
                for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                    rows = batch.slice(start, _MATMUL_BATCH_ROWS)
                    terms = to_matrix(rows["terms"], PASSAGE_WORDS)
                    scales = np.sqrt(rows["weight"].to_numpy()) / _tfidf_norms(
                        terms, idf
                    )
                    values = idf[terms] * (term_to_column[terms] > 0) * scales[:, None]
                    used_columns, inverse = np.unique(
                        term_to_column[terms], return_inverse=True
                    )
                    block = np.zeros((len(rows), len(used_columns)))
                    np.add.at(block, (np.arange(len(rows))[:, None], inverse), values)
                    product[used_columns] += block.T @ (block @ basis[used_columns])
            yield chunk_vector(product)

        chunks = matrix.mapInArrow(multiply_partition, VECTOR_CHUNK_SCHEMA)
        return sum_vectors(chunks, basis.size).reshape(basis.shape)
