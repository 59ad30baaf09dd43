"""Byte-level BPE tokenization, cached so that each distinct word is encoded once per task."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbcast.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from curbcast.llm.words import is_ascii_letter, is_non_whitespace

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_STRING = 64
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Batch encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    The vocabulary file is read at construction and serialized to the tasks with the encoder.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._markers = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"] | self._markers
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")
        self._tokenizer = None
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of an `id_type` array."""
        content, text_offsets = unpack_binary(texts)
        split_points = _find_safe_split_points(content, text_offsets)
        words = pack_binary(content, split_points).dictionary_encode()
        ids, id_offsets = unpack_binary(self._look_up(words.dictionary), self.id_type)
        word_indices = words.indices.to_numpy()
        lengths = np.diff(id_offsets)[word_indices]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_points, text_offsets)
        ]
        return self._redo_marked(
            texts,
            pack_binary(ids[concat_ranges(id_offsets[word_indices], lengths)], offsets),
        )

    def _redo_marked(self, texts: pa.Array, encoded: pa.Array) -> pa.Array:
        """Re-encode whole texts that contain a special token, which splitting may have broken."""
        for special_token in self._markers:
            has_token = pc.match_substring_regex(texts, rf"\Q{special_token}\E")
            if has_token.true_count:
                reencoded = [
                    self._ids([text]).tobytes()
                    for text in texts.filter(has_token).to_pylist()
                ]
                encoded = pc.replace_with_mask(
                    encoded, has_token, pa.array(reencoded, encoded.type)
                )
        return encoded

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        num_cached = len(self._words) if len(self._words) <= _WORD_CACHE_SIZE else 0
        merged = pa.concat_arrays(
            [self._words[:num_cached], distinct_words]
        ).dictionary_encode()
        self._words = merged.dictionary
        new_ids = self._encode_words(self._words[num_cached:])
        self._word_ids = pa.concat_arrays([self._word_ids[:num_cached], new_ids])
        return self._word_ids.take(merged.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where safe to reduce tokenizer calls.

        A word that starts with a space and a letter can be appended to the previous word without
        changing any ids. Token byte lengths determine where each word's ids end.
        """
        content, offsets = unpack_binary(words)
        is_boundary = np.arange(len(offsets)) % _WORDS_PER_STRING == 0
        is_boundary[:-1] |= ~np.asarray(pc.match_substring_regex(words, "^ [A-Za-z]"))
        is_boundary[-1] = True
        ids = self._ids(
            pack_binary(content, offsets[is_boundary])
            .view(pa.large_string())
            .to_pylist()
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids(self, strings: list[str]) -> np.ndarray:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )


def _find_safe_split_points(
    content: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    Splits occur before the last whitespace character preceding a non-whitespace character, and
    between an ASCII letter and a following ASCII non-letter.
    """
    is_non_space = is_non_whitespace(content)
    is_letter = is_ascii_letter(content)
    is_definite_non_space = content > ord(" ")
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_definite_non_space &= content != lead_byte
    is_split = np.zeros(len(content) + 1, bool)
    is_split[:-2] = ~is_non_space[:-1] & is_definite_non_space[1:]
    is_split[text_offsets - 1] = False
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
