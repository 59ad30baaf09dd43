"""Test DartMinHash signatures and near-duplicate clustering against brute-force comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curbcast.llm import near_duplicates
from curbcast.llm.components import find_connected_components
from curbcast.llm.dart_minhash import (
    compute_signatures,
    weighted_jaccard,
    build_weighted_shingles,
)
from curbcast.llm.near_duplicates import MinHashConfig, find_duplicate_clusters
from curbcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    make_document_rows,
    words_of,
)

BASE = generate_text(200, 1)
BOILERPLATE = generate_text(80, 2)
TEXTS = [
    # A transitive chain with dissimilar ends, variants near the threshold, and shared boilerplate.
    *(replace_words(BASE, range(0, 6 * num_edits, 6)) for num_edits in range(0, 30, 3)),
    *(
        replace_words(generate_text(150, 3), range(n, 150, 150 // (1 + n % 4)), n)
        for n in range(40)
    ),
    *(f"{BOILERPLATE} {generate_text(4 + n, 100 + n)}" for n in range(40)),
    *(generate_text(5 + 7 * n, 200 + n) for n in range(20)),
    *[generate_text(50, 4)] * 70,
    BASE.upper(),
    "ONE",
    "again " * 280,
    "again " * 8,
]
ROWS = make_document_rows(TEXTS) + EDGE_CASE_ROWS


def weights(text):
    words = words_of((text or "").lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def jaccard_similarity(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (sum(left.values()) + sum(right.values()) - overlap)


def cluster_by_brute_force(rows):
    weights_by_text = {row[1] or "": weights(row[1]) for row in rows}
    clusters = {text: frozenset([text]) for text in weights_by_text}
    for left, right in combinations(weights_by_text, 2):
        if jaccard_similarity(weights_by_text[left], weights_by_text[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return clusters


def assert_clusters_match_brute_force(actual):
    clusters = cluster_by_brute_force(ROWS)
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in ROWS)
    for texts in set(clusters.values()):
        members = [row for row in actual if (row.text or "") in texts]
        min_doc_id = min(
            (row.doc_id for row in members if row.doc_id is not None), default=None
        )
        assert {(row.class_id, row.class_size) for row in members} == {
            (min_doc_id, len(members))
        }
        assert [row.doc_id for row in members if row.kept] == [min_doc_id]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (BASE, replace_words(BASE, range(0, 200, 20))),
        (generate_text(9, 5), generate_text(9, 5) + " more"),
        ("again " * 300, "again " * 9),
        (f"{BOILERPLATE} " * 5, BOILERPLATE),
        (BASE, BOILERPLATE),
    ],
    ids=["edits", "short", "one shingle", "weights", "unrelated"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    expected = jaccard_similarity(weights(one), weights(other))
    left, right = (
        build_weighted_shingles(pa.array([text]), 5) for text in (one, other)
    )
    assert weighted_jaccard(left, right)[0] == pytest.approx(expected)
    assert (
        compute_signatures(left, 4096) == compute_signatures(right, 4096)
    ).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_batch():
    single, batched = (
        build_weighted_shingles(pa.array(texts), 5)
        for texts in ([BASE], ["", "a", BASE])
    )
    assert (
        compute_signatures(single, 192)[0] == compute_signatures(batched, 192)[2]
    ).all()


def test_clusters_match_brute_force(spark):
    assert_clusters_match_brute_force(
        find_duplicate_clusters(
            make_documents_df(spark, ROWS), keep=["doc_id", "text"]
        ).collect()
    )


@pytest.mark.parametrize("crowd", [0, 1000], ids=["by rare shingles", "by bands"])
def test_small_blocks_find_all_duplicates_without_leader_matching(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(near_duplicates, "_LEADERS_TRIED", 0)
    docs_df = make_documents_df(spark, ROWS)
    config = MinHashConfig(crowd=crowd, block_nodes=4)
    assert_clusters_match_brute_force(
        find_duplicate_clusters(docs_df, config, ["doc_id", "text"]).collect()
    )


def test_large_cluster_needs_few_comparisons_per_document_when_original_is_last(
    spark, monkeypatch
):
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng = np.random.default_rng(1)
    variants = [
        replace_words(BASE, rng.choice(200, 4 if n % 3 else 9), n) for n in range(600)
    ]
    clusters_df = find_duplicate_clusters(
        make_documents_df(spark, make_document_rows([*variants, BASE]))
    )
    assert clusters_df.filter("doc_id = 600").first().class_size > 400
    assert sum(pair_counts) < 5 * len(variants)


def test_shuffled_path_forms_one_connected_component(spark):
    path = np.random.default_rng(0).permutation(24).tolist()
    edges_df = create_small_dataframe(
        spark, [*zip(path, path[1:]), (70, 71), (71, 70), (80, 80)], "a long, b long"
    )
    assert dict(find_connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 24), 0
    ) | {71: 70}
