"""DartMinHash signatures of documents as weighted sets of word shingles (Christiani, 2020).

Each shingle defines a (weight, rank) plane divided into unit regions. A hash of the shingle and
region determines the number and positions of the darts (random points) in it. A dart hits a
document if it falls below the document's weight for that shingle. Each dart maps to one signature
coordinate, which keeps the lowest-ranked hit. Two documents match in a coordinate with probability
equal to their weighted Jaccard similarity. A document with n shingles needs only about n + k log k
darts for k coordinates, instead of n * k hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from curbcast.llm.words import SHINGLE_BITS, Words, count_shingles

# Dart hash layout: weight offset in the region (16 bits), signature coordinate (16), rank (32).
_NO_HIT = np.iinfo(np.uint64).max
_POISSON_TABLE_SIZE = 2**16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DARTS_PER_REGION = np.searchsorted(
    _POISSON_CDF, (np.arange(_POISSON_TABLE_SIZE) + 0.5) / _POISSON_TABLE_SIZE
).astype("u1")


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is about 1 in 10,000 for a pair exactly at the
    threshold, and below 1 in a million at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    # A bucket with more than this many nodes outside its largest class is split by rare shingles.
    crowd: int = 8
    # Approximate number of nodes per block. Each tile compares two blocks.
    block_nodes: int = 512

    @property
    def coordinates(self) -> int:
        """The signature length."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum matching coordinates: the mean at the threshold minus 4 standard deviations."""
        expected_matches = self.coordinates * self.threshold
        return expected_matches - 4 * math.sqrt(expected_matches * (1 - self.threshold))


class WeightedShingleSets(NamedTuple):
    """The distinct shingles and total weight of each document in a batch."""

    owners: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedShingleSets:
    """Build lowercase word shingles, weighted by 1 + ln(count) within each document."""
    words = Words(pc.utf8_lower(texts))
    doc_idx, keys, counts = count_shingles(words.hashes(), words.counts, shingle_size)
    weights = 1 + np.log(counts)
    return WeightedShingleSets(
        doc_idx, keys, weights, np.bincount(doc_idx, weights, len(texts))
    )


def weighted_jaccard(
    left: WeightedShingleSets, right: WeightedShingleSets
) -> np.ndarray:
    """Return the row-wise weighted Jaccard similarity. Every document must contain a word."""
    right_idx = np.minimum(np.searchsorted(right.keys, left.keys), len(right.keys) - 1)
    min_weights = np.minimum(left.weights, right.weights[right_idx]) * (
        right.keys[right_idx] == left.keys
    )
    intersection = np.bincount(left.owners, min_weights, len(left.totals))
    return intersection / (left.totals + right.totals - intersection)


def compute_signatures(
    shingles: WeightedShingleSets, signature_size: int
) -> np.ndarray:
    """Return the low byte of the minimum dart rank for each document and coordinate.

    No darts are generated for documents without words.
    """
    min_ranks = np.full((len(shingles.totals), signature_size), _NO_HIT)
    num_levels = np.ceil(shingles.weights).astype(np.int64)
    shingle_idx = lengths_to_parent_indices(num_levels)
    level = concat_ranges(0, num_levels)
    # A strip is the row of regions along the rank axis for one unit of a shingle's weight.
    strip_hashes = mix64(
        (shingles.keys[shingle_idx] << (64 - SHINGLE_BITS)) | level.astype(np.uint64)
    )
    hit_thresholds = (
        np.minimum(shingles.weights[shingle_idx] - level, 1) * _POISSON_TABLE_SIZE
    ).astype(np.uint64)
    doc_idx = shingles.owners[shingle_idx]

    next_rank = np.zeros(len(min_ranks), np.int64)
    target_darts = signature_size * math.log(signature_size)
    while len(strip_hashes):
        num_ranks = (target_darts // np.maximum(shingles.totals, 1)).astype(
            np.int64
        ) + 1
        strip_idx = lengths_to_parent_indices(num_ranks[doc_idx])
        region_ranks = concat_ranges(next_rank[doc_idx], num_ranks[doc_idx]).view(
            np.uint64
        )
        region_hashes = mix64(strip_hashes[strip_idx] + region_ranks * GOLDEN_GAMMA)
        dart_counts = _DARTS_PER_REGION[(region_hashes >> 48).view(np.int64)]
        for dart_idx in range(dart_counts.max()):
            region_idx = np.flatnonzero(dart_counts > dart_idx)
            dart_hashes = mix64(region_hashes[region_idx] + np.uint64(dart_idx))
            dart_strip_idx = strip_idx[region_idx]
            dart_ranks = (region_ranks[region_idx] << 32) | (dart_hashes & 0xFFFFFFFF)
            dart_ranks[dart_hashes >> 48 >= hit_thresholds[dart_strip_idx]] = _NO_HIT
            coordinate = ((dart_hashes >> 32 & 0xFFFF) * signature_size >> 16).view(
                np.int64
            )
            np.minimum.at(
                min_ranks.ravel(),
                doc_idx[dart_strip_idx] * signature_size + coordinate,
                dart_ranks,
            )
        next_rank += num_ranks
        target_darts = 2 * signature_size
        is_incomplete = (min_ranks == _NO_HIT).any(axis=1)[doc_idx]
        strip_hashes = strip_hashes[is_incomplete]
        hit_thresholds = hit_thresholds[is_incomplete]
        doc_idx = doc_idx[is_incomplete]
    return min_ranks.astype(np.uint8)
