"""Tests for detecting verbatim and perturbed benchmark items, checked against brute-force search."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm import queries
from curbcast.llm.decontamination import (
    ContaminationConfig,
    lcs_length,
    find_contamination,
)
from curbcast.llm.latent_index import (
    LatentIndex,
    Passages,
    compute_idf,
    sample_passages,
)
from curbcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    read_pandas_table,
    generate_text,
    make_document_rows,
    words_of,
)

ITEM_SCHEMA = "item_id long, text string, answer string"
ITEMS = [generate_text(10 + n % 60, 5000 + n) for n in range(400)]
QUESTION = generate_text(40, 6000)
ANSWER = "forty two furlongs"


def embed_in_filler_text(passage, seed):
    return f"{generate_text(40 + seed % 37, seed)} {passage} {generate_text(seed % 90, seed + 10_000)}"


def perturb_item(item, seed):
    num_words = len(words_of(item))
    return replace_words(
        item,
        np.random.default_rng(seed).choice(num_words, num_words // 4, replace=False),
    )


def get_contaminated_pairs(rows):
    return {(row.doc_id, match.item_id) for row in rows for match in row.matches}


VERBATIM_ROWS = make_document_rows(
    embed_in_filler_text(item, n) for n, item in enumerate(ITEMS[:150])
)
PERTURBED_ROWS = make_document_rows(
    (embed_in_filler_text(perturb_item(ITEMS[n], n), n) for n in range(150, 300)), 150
)
PERTURBED_QUESTION = replace_words(QUESTION, [*range(0, 40, 4), *range(1, 40, 8)])
SPECIAL_CASE_ROWS = make_document_rows(
    [
        embed_in_filler_text(
            ITEMS[300].upper().replace(",", " ;").replace(" ", "\n"), 1
        ),
        f"{generate_text(15_000, 2)} {ITEMS[301]} {ITEMS[302]}",
        embed_in_filler_text(f"{PERTURBED_QUESTION} {ANSWER}", 3),
        embed_in_filler_text(f"{PERTURBED_QUESTION} nobody knows", 3),
        embed_in_filler_text(ANSWER, 4),
        embed_in_filler_text(" ".join(reversed(words_of(ITEMS[359]))), 5),
        embed_in_filler_text(generate_text(400, 6001), 6),
        embed_in_filler_text(" ".join(words_of(ITEMS[358])[20:45]), 7),
    ],
    500,
)
CLEAN_ROWS = make_document_rows((generate_text(300, n) for n in range(600, 700)), 600)
ROWS = VERBATIM_ROWS + PERTURBED_ROWS + SPECIAL_CASE_ROWS + CLEAN_ROWS + EDGE_CASE_ROWS
BENCHMARK_ROWS = [
    *((n, item, None) for n, item in enumerate(ITEMS)),
    *[(400, QUESTION, ANSWER)] * 2,
    (None, generate_text(400, 6001), None),
    *[(401, None, None), (402, "", ""), (403, "one", None), (404, "?!", None)],
]


@pytest.fixture(scope="module")
def found(spark):
    return find_contamination(
        make_documents_df(spark, ROWS),
        create_small_dataframe(spark, BENCHMARK_ROWS, ITEM_SCHEMA),
    ).collect()


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=12)
)
def test_lcs_length_matches_dynamic_programming(item, text):
    dp = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(item), len(text)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (item[i] == text[j]), dp[i, j + 1], dp[i + 1, j]
        )
    assert lcs_length(item, text) == dp[-1, -1]


@pytest.mark.parametrize("count", [0, 1, 16, 32, 33, 48, 49, 200])
def test_passages_cover_all_words(count):
    passages = Passages(pa.array(["", generate_text(count, 1)]))
    covered = {start + offset for start in passages.first_word for offset in range(32)}
    assert covered >= set(range(count))
    assert np.count_nonzero(passages.halves) == count


def test_flags_all_verbatim_copies_and_no_clean_rows(found):
    assert Counter(row.doc_id for row in found) == Counter(row[0] for row in ROWS)
    assert {pair for pair in get_contaminated_pairs(found) if pair[0] < 150} == {
        (n, str(n)) for n in range(150)
    }
    flagged_ids = {row.doc_id for row in found if row.contaminated}
    assert flagged_ids.isdisjoint(row[0] for row in CLEAN_ROWS + EDGE_CASE_ROWS)


def test_perturbed_item_recall_against_brute_force(found):
    items, docs = (
        Passages(pa.array(texts))
        for texts in (ITEMS, [row[1] for row in PERTURBED_ROWS])
    )
    expected = set()
    for item_idx, doc_idx in np.ndindex(len(ITEMS), len(PERTURBED_ROWS)):
        item_words, doc_words = (
            items.words_of(item_idx).tolist(),
            docs.words_of(doc_idx).tolist(),
        )
        if lcs_length(item_words, doc_words) >= 0.7 * len(item_words):
            windows = (
                doc_words[start : start + 2 * len(item_words)]
                for start in range(len(doc_words))
            )
            if any(lcs_length(item_words, w) >= 0.7 * len(item_words) for w in windows):
                expected.add((PERTURBED_ROWS[doc_idx][0], str(item_idx)))
    assert len(expected) >= len(PERTURBED_ROWS)
    assert len(get_contaminated_pairs(found) & expected) >= 0.95 * len(expected)


def test_search_prunes_candidates_with_high_recall_and_exact_cosines(spark):
    rows = VERBATIM_ROWS + CLEAN_ROWS
    texts_df = make_documents_df(spark, rows).select("text")
    idf, total = compute_idf(texts_df)
    items = Passages(pa.array(ITEMS))
    passages = Passages(pa.array([row[1] for row in rows]))
    index = LatentIndex(
        items, sample_passages(texts_df, total, 2000), idf, ContaminationConfig.rank
    )

    terms = np.vstack([passages.terms(), items.terms()])
    unique_terms, term_indices = np.unique(terms, return_inverse=True)
    vectors = np.zeros((len(terms), len(unique_terms)))
    np.add.at(vectors, (np.arange(len(terms))[:, None], term_indices), idf[terms])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_cosines = vectors[: len(passages.owner)] @ vectors[len(passages.owner) :].T

    passage_indices, query_indices, cosines = zip(
        *index.search(passages, ContaminationConfig.least_cosine)
    )
    np.testing.assert_allclose(
        cosines, exact_cosines[passage_indices, query_indices], atol=1e-5
    )
    assert (
        (exact_cosines[passage_indices, query_indices] >= 0.4).sum()
        >= 0.9 * (exact_cosines >= 0.4).sum()
        > 200
    )
    candidate_batches = index.propose(passages, ContaminationConfig.least_cosine)
    assert (
        sum(len(candidates) for _, candidates in candidate_batches)
        < 0.05 * exact_cosines.size
    )


def test_matching_uses_word_order_and_answers_but_ignores_case_and_punctuation(found):
    special_case_pairs = {
        pair for pair in get_contaminated_pairs(found) if 500 <= pair[0] < 600
    }
    full_match_pairs = {(500, "300"), (501, "301"), (501, "302"), (506, None)}
    assert special_case_pairs == full_match_pairs | {(502, "400"), (507, "358")}


def test_detects_contamination_regardless_of_surrounding_text(spark):
    # The items and the documents padded with one repeated word are synthetic.
    items = [
        generate_text(size, 7000 + n) for n, size in enumerate([5, 6, 12, 60, 200] * 8)
    ]
    texts = []
    for n, item in enumerate(items):
        words, filler = words_of(item), f"filler{n} " * (20 + n)
        excerpt = " ".join(words[n : n + 13]) if len(words) > 13 else item
        texts += [
            embed_in_filler_text(excerpt, n),
            f"{excerpt} {filler}",
            f"{filler}{excerpt} {filler}",
            filler + excerpt,
        ]
        texts.append(
            filler + " ".join(words_of(excerpt)[: 12 if len(words) > 13 else 2])
        )
    normalized_items, normalized_texts = (
        [re.sub(r"\W+", " ", f" {text.lower()} ") for text in group]
        for group in (items, texts)
    )
    expected = set()
    for n, words in enumerate(map(str.split, normalized_items)):
        ngrams = [
            f" {' '.join(words[start : start + 13])} "
            for start in range(max(len(words) - 12, 1))
        ]
        matching_ids = (
            doc_id
            for doc_id, text in enumerate(normalized_texts)
            if any(ngram in text for ngram in ngrams)
        )
        expected |= {(doc_id, str(n)) for doc_id in matching_ids}
    assert len(expected) == 4 * len(items)

    for n, words in enumerate(map(words_of, items)):
        # Keeping three of every four words counts as a copy. Keeping every other word plus the
        # final words counts as a paraphrase.
        for replaced_positions in (
            range(2, len(words), 4),
            range(0, len(words) - 3, 2),
        ):
            perturbed_words = (
                f"filler{n}" if i in replaced_positions else word
                for i, word in enumerate(words)
            )
            expected.add((len(texts), str(n)))
            texts.append(f"filler{n} " * (20 + n) + " ".join(perturbed_words))
    benchmark_df = create_small_dataframe(
        spark, [(n, item, None) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    rows = find_contamination(
        make_documents_df(spark, make_document_rows(texts)), benchmark_df
    ).collect()
    assert len(get_contaminated_pairs(rows) & expected) == len(expected)
    assert get_contaminated_pairs(rows).isdisjoint(
        (5 * n + 4, str(n)) for n in range(len(items))
    )
    assert all(0 < match.cosine < 1.001 for row in rows for match in row.matches)


@pytest.mark.parametrize(
    "evidence",
    [
        ContaminationConfig(sampled_passages=1),
        ContaminationConfig(sampled_passages=10**6),
        ContaminationConfig(least_cosine=2),
    ],
    ids=["one passage", "all passages", "no latent proposals"],
)
def test_matches_are_independent_of_passage_sampling(spark, found, evidence):
    benchmark_df = create_small_dataframe(spark, BENCHMARK_ROWS, ITEM_SCHEMA)
    rows = find_contamination(
        make_documents_df(spark, ROWS), benchmark_df, evidence
    ).collect()
    assert get_contaminated_pairs(rows) == get_contaminated_pairs(found)


def test_finds_all_items_when_benchmark_spans_multiple_blocks(spark):
    benchmark_df = create_small_dataframe(spark, BENCHMARK_ROWS[:12], ITEM_SCHEMA).drop(
        "answer"
    )
    result_df = find_contamination(
        make_documents_df(spark, VERBATIM_ROWS[:20]),
        benchmark_df,
        ContaminationConfig(block_bytes=700),
    )
    assert get_contaminated_pairs(result_df.collect()) == {
        (n, str(n)) for n in range(12)
    }


def test_sample_data_flags_match_substring_search(spark, larger_dir):
    result_pdf = queries.benchmark_leaks(spark, larger_dir).toPandas()
    result_pdf = result_pdf.merge(read_pandas_table(larger_dir, "documents"))
    items = list(read_pandas_table(larger_dir, "benchmark").text)
    assert list(result_pdf.contaminated) == [
        any(item in text for item in items) for text in result_pdf.text
    ]
