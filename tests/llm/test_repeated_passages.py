"""Test the FM-index against naive search and passage deduplication against n-gram counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import queries, queries_sql
from curbcast.llm.arrays import lengths_to_offsets
from curbcast.llm.fm_index import FMIndex
from curbcast.llm.repeated_passages import PassageDedupConfig, remove_repeated_passages
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    make_document_rows,
    words_of,
)

PASSAGE = words_of(generate_text(70, 1))
TEXTS = [
    *(
        f"{generate_text(n, 100 + n)} {' '.join(PASSAGE)} {generate_text(2 * n, 200 + n)}"
        for n in range(30)
    ),
    *(
        f"{generate_text(size, size)} own{n} {generate_text(40, 300 + n)}"
        for n, size in enumerate([34, 35] * 2)
    ),
    *(replace_words(generate_text(300, 2), range(n, 300, 45 + n), n) for n in range(6)),
    f"{generate_text(40, 3)} between {generate_text(40, 3)}",
    *(
        generate_text(50, 4),
        generate_text(50, 4).replace(" ", "\t \n"),
        generate_text(50, 4).upper(),
    ),
    *("tick " * 35, "tock " * 36, "to fro " * 18, "up down " * 18 + "up"),
    *(
        " ".join(np.random.default_rng(n).choice(["a", "b"], 90, p=[0.9, 0.1]))
        for n in range(12)
    ),
    # Two halves that would match the passage if n-grams crossed document boundaries.
    *(" ".join(PASSAGE[:20]), " ".join(PASSAGE[20:40])),
    *[generate_text(45, 5)] * 30,
]
ROWS = make_document_rows(TEXTS) + EDGE_CASE_ROWS


def flatten_sequences(sequences):
    return np.array(sum(sequences, []), int), lengths_to_offsets(
        list(map(len, sequences))
    )


def sequences_strategy(max_value):
    return st.lists(
        st.lists(st.integers(1, max_value), max_size=14), min_size=1, max_size=8
    )


@settings(database=None, deadline=None, max_examples=200)
@given(sequences_strategy(3), sequences_strategy(5), st.integers(1, 3))
def test_matching_statistics_match_naive_search(indexed_seqs, query_seqs, min_count):
    frequencies, query_seqs = (
        np.arange(len(indexed_seqs)) % 2 + 1,
        query_seqs + indexed_seqs,
    )
    ngram_counts = Counter()
    for sequence, count in zip(indexed_seqs, frequencies):
        for end in range(len(sequence) + 1):
            ngram_counts.update(
                {tuple(sequence[start:end]): count for start in range(end)}
            )
    expected = [
        sum(
            ngram_counts[tuple(sequence[start : end + 1])] >= min_count
            for end in range(start, len(sequence))
        )
        for sequence in query_seqs
        for start in range(len(sequence))
    ]
    index = FMIndex(*flatten_sequences(indexed_seqs), frequencies)
    assert (
        index.matching_statistics(*flatten_sequences(query_seqs), min_count).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "repeats",
    [
        PassageDedupConfig(),
        PassageDedupConfig(shard_words=500, hot_anchor=5),
        PassageDedupConfig(window=4, anchor_words=1),
    ],
    ids=["defaults", "small shards and hot anchors", "short windows"],
)
def test_removed_words_match_brute_force(spark, repeats):
    def extract_ngrams(words):
        return [
            tuple(words[i : i + repeats.window])
            for i in range(len(words) - repeats.window + 1)
        ]

    ngram_counts = Counter(
        ngram for row in ROWS for ngram in extract_ngrams(words_of(row[1]))
    )
    actual = remove_repeated_passages(
        make_documents_df(spark, ROWS), repeats, ["doc_id", "text"]
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in ROWS)
    for row in actual:
        words = words_of(row.text)
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {i + n for i in starts for n in range(repeats.window)}
        assert [i for start, end in row.removed for i in range(start, end)] == sorted(
            removed_positions
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert row.kept_text == " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def test_sample_removals_match_sql(spark, sample_dir):
    expected = run_sql(queries_sql.REPEATED_PASSAGE_REMOVALS_SQL, sample_dir)
    assert_same_rows(queries.repeated_passage_removals(spark, sample_dir), expected)
