"""Boosted trees against an exhaustive split search, and quality scores on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbcast.llm import queries
from curbcast.llm.boosted_trees import BoostingParams, fit_boosted_trees
from curbcast.llm.quality_classifier import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from curbcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_pandas_table,
    generate_text,
    make_document_rows,
)

# Every third text is deliberately corrupted.
TEXTS = [
    generate_text(40 + n, n).replace(" ", " " if n % 3 else "$$ ") for n in range(150)
]
ROWS = make_document_rows(TEXTS) + EDGE_CASE_ROWS
LABELS = [(n, int(n % 3 > 0)) for n in range(100)]
LABELS += [(1, 1), (None, 0), (2, None), (9100, 1), (-5, 0)]


def test_decision_stump_selects_highest_gain_split():
    rng = np.random.default_rng(0)
    samples = rng.integers(0, 12, (500, 3)).astype(float)
    labels = (samples[:, 1] + rng.normal(0, 3, 500) > 7).astype(float)
    model = fit_boosted_trees(samples, labels, BoostingParams(trees=1, depth=1))
    prior = 1 / (1 + np.exp(-model.prior))

    def compute_gain(split):
        left_mask = samples[:, split[0]] <= split[1]
        residuals = labels[left_mask] - prior, labels[~left_mask] - prior
        return sum(
            side.sum() ** 2 / (len(side) * prior * (1 - prior) + 1)
            for side in residuals
        )

    splits = [(feature, value + 0.5) for feature in range(3) for value in range(11)]
    assert (model.features[0, 1], model.thresholds[0, 1]) == max(
        splits, key=compute_gain
    )


def test_model_matches_tree_traversal_and_learns_feature_interaction():
    samples = np.random.default_rng(1).normal(size=(2400, 4))
    labels = (samples[:, 0] * samples[:, 1] > 0).astype(float)
    model = fit_boosted_trees(samples[:2000], labels[:2000])

    def traverse_tree(sample, features, thresholds, leaves):
        node = 1
        while node < len(leaves):
            node = 2 * node + int(sample[features[node]] > thresholds[node])
        return leaves[node - len(leaves)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = model.margins(samples[2000:])
    assert margins == pytest.approx(
        [
            model.prior + sum(traverse_tree(x, *tree) for tree in trees)
            for x in samples[2000:]
        ]
    )
    assert ((margins > 0) == labels[2000:]).mean() > 0.95


def test_extracts_features_from_short_text():
    empty_values, values = extract_text_features(pa.array(["", "Aa b#\nAa b#\n"]))
    features = dict(zip(FEATURE_NAMES, values))
    assert not empty_values.any()
    assert [features[name] for name in ("upper_case", "symbols", "line_breaks")] == [
        2 / 12
    ] * 3
    assert [features[name] for name in ("distinct_words", "repeated_lines")] == [
        0.5,
        0.5,
    ]
    assert [
        features[name] for name in ("word_size", "words_per_line", "repeated_pairs")
    ] == [2, 2, 0.25]


def test_scores_every_row_by_text_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, ROWS)
    labels_df = create_small_dataframe(spark, LABELS, "doc_id long, quality int")
    model, repartitioned_model = (
        fit_quality_model(df, labels_df, max_examples=60)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (model.leaves == repartitioned_model.leaves).all()
    actual = score_quality(docs_df, model, keep=["doc_id", "text", "score"]).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in ROWS)
    assert len({(row.text or "", row.score) for row in actual}) == len(
        {row[1] or "" for row in ROWS}
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in actual
        if row.doc_id in range(100, 150)
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, ROWS[:3])
    model = fit_quality_model(
        docs_df, create_small_dataframe(spark, [], "doc_id long, quality int")
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5] * 3


def test_predicts_held_out_sample_labels(spark, larger_dir):
    scores_pdf = queries.quality_scores(spark, larger_dir).where("held_out").toPandas()
    scores_pdf = scores_pdf.merge(read_pandas_table(larger_dir, "labels"))
    assert (scores_pdf.predicted == scores_pdf.quality).groupby(
        scores_pdf.quality
    ).mean().min() > 0.9
