"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    runs,
    mix64,
    unpack_binary,
)

# A shingle key packs the text's index in the batch, followed by this many bits of the shingle hash.
SHINGLE_BITS = 48


def is_non_whitespace(content: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, tab through carriage return)."""
    return (content != ord(" ")) & (content - ord("\t") > 4)


def is_ascii_letter(content: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in A-Z or a-z."""
    return (content | 0x20) - ord("a") < 26


def is_alphanumeric(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return is_ascii_letter(content) | (content - ord("0") < 10) | (content >= 0x80)


class Words:
    """Texts split into maximal runs of word bytes. Text i has words `bounds[i]:bounds[i + 1]`."""

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_non_whitespace,
    ):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "\n", ""
        )
        self._content, text_offsets = unpack_binary(terminated_texts)
        self._edges = np.flatnonzero(
            np.diff(is_word_byte(self._content), prepend=False)
        )
        self._starts = self._edges[::2].copy()
        self.sizes = self._edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as strings, in order."""
        words_and_separators = pack_binary(
            self._content, np.append(self._edges, len(self._content))
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2)).view(
            pa.large_string()
        )

    def joined(self, word_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the selected words with spaces, using the next `lengths[i]` words for text i."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self.strings().take(word_indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        padded = np.append(self._content, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self._content), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            remaining_bytes = remaining_bytes.astype(np.uint64)
            return mix64(
                (chunks[starts] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self._starts, self.sizes)
        long_word_indices = np.flatnonzero(self.sizes > 8)
        num_extra_chunks = (self.sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self._starts[word_indices] + chunk_offsets,
                self.sizes[word_indices] - chunk_offsets,
            ),
        )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def count_shingles(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's `width`-word shingles, returning text indices, sorted keys and frequencies.

    A text shorter than `width` words yields one shingle, and a text with no words yields none.
    """
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = hashes
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    keys = window_hashes(padded_hashes, width)[
        concat_ranges(offsets[:-1], n_shingles)
    ] >> (64 - SHINGLE_BITS)
    keys |= lengths_to_parent_indices(n_shingles).astype(np.uint64) << SHINGLE_BITS
    keys.sort()
    run_starts, frequencies = runs(keys)
    keys = keys[run_starts]
    return (keys >> SHINGLE_BITS).astype(np.int64), keys, frequencies
