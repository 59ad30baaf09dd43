"""Test word tokenization, word hashing and batch slicing within a task."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.batches import slice_batches
from curbcast.llm.words import Words, count_shingles
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(st.text("ab é\t\n\x0b\x00 😀", max_size=40), min_size=1, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_shingles_match_regex_tokenization(texts):
    words = Words(pa.array(["cut off", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.strings().to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    doc_indices, _, counts = count_shingles(words.hashes(), words.counts, 2)
    for doc_index, doc_words in enumerate(expected):
        shingles = Counter(
            zip(doc_words, doc_words[1:]) if len(doc_words) > 1 else doc_words
        )
        assert sorted(counts[doc_indices == doc_index]) == sorted(shingles.values())


def test_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    variants += ["a" + "\x00" * count for count in range(20)]
    hashes = Words(pa.array([" ".join(variants)] * 2)).hashes().reshape(2, -1)
    assert len(np.unique(hashes)) == len(variants)
    assert (hashes[0] == hashes[1]).all()


def test_batch_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": [text or "" for text in EDGE_CASE_TEXTS] * 3})
    chunks = list(slice_batches([batch, batch.slice(0, 0)], size=1000))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert all(
        sum(len(text.as_buffer()) for text in chunk["text"][1:]) <= 1000
        for chunk in chunks
    )
