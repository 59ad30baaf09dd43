"""Test document statistics against brute force, and the robust outlier detection built on them."""

import re
from collections import Counter

import numpy as np
import pytest

from curbcast.llm import queries, queries_sql
from curbcast.llm.quality_rules import evaluate_quality
from curbcast.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from curbcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_pandas_table,
    generate_text,
    make_document_rows,
    words_of,
)


def make_menu_text(seed):
    return " | ".join(words_of(generate_text(80, seed)))


CLEAN_ROWS = make_document_rows(generate_text(30 + 3 * n, n) for n in range(70))
# Deliberate outliers: a third of the source is menus and all-caps text.
LOW_QUALITY_ROWS = make_document_rows(
    [
        *map(make_menu_text, range(25)),
        *(generate_text(80, n).upper() for n in range(10)),
    ],
    100,
)
TABULAR_ROWS = make_document_rows(
    map(make_menu_text, range(200, 255)), 200, "xx", "tables"
)
SMALL_SOURCE_ROWS = make_document_rows(
    [generate_text(80, 300), make_menu_text(301), make_menu_text(302)],
    300,
    source="tiny",
)
REPETITIVE_ROWS = make_document_rows(
    [
        "a b c d e f g h",
        "a " * 9,
        "a b c d e f g a b c d e f g",
        f"{generate_text(8, 1)} {generate_text(50, 2)} {generate_text(8, 1)}",
        f"{generate_text(15, 3)} {generate_text(70, 4)} {generate_text(15, 3)}",
        f"{generate_text(15, 3)} {generate_text(69, 4)} {generate_text(15, 3)}",
        "x\n\nx\n \n \nx \nx\r\nx\n#*$%&|<>",
    ],
    400,
)
ROWS = (
    CLEAN_ROWS
    + LOW_QUALITY_ROWS
    + TABULAR_ROWS
    + SMALL_SOURCE_ROWS
    + REPETITIVE_ROWS
    + EDGE_CASE_ROWS
)


def compute_expected_stats(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_symbols, num_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return evaluate_quality(make_documents_df(spark, ROWS)).collect()


def kept(results, rows):
    kept_by_id = {row.doc_id: row.kept for row in results}
    return [kept_by_id[row[0]] for row in rows]


def test_statistics_match_brute_force(verdicts):
    expected = [(row[0], *compute_expected_stats(row[1] or "")) for row in ROWS]
    assert Counter(row[:7] for row in verdicts) == Counter(expected)
    assert {(row.kept, row.distance) for row in verdicts if row.base_failed} == {
        (False, None)
    }


def test_detects_outliers_at_one_third_contamination(verdicts):
    assert all(kept(verdicts, CLEAN_ROWS))
    assert not any(kept(verdicts, LOW_QUALITY_ROWS))


def test_uses_per_source_baseline_except_for_small_sources(verdicts):
    assert all(kept(verdicts, TABULAR_ROWS))
    assert kept(verdicts, SMALL_SOURCE_ROWS) == [True, False, False]


def test_keeps_valid_rows_with_nulls_and_duplicates(verdicts):
    edge_cases = [
        row
        for row in verdicts
        if row.doc_id in (None, 9008, 9100, -(2**63)) and row.n_words
    ]
    assert [row.kept for row in edge_cases] == [True] * 7


def test_robust_covariance_recovers_normal_distribution_despite_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.6], [1.6, 1]])
    inliers = rng.multivariate_normal([3, -1], covariance, 8000)
    contaminated = np.vstack([inliers[:3000], rng.normal([6, -6], 0.5, (1000, 2))])
    rows = [("sound", list(v)) for v in inliers] + [
        ("spoiled", list(v)) for v in contaminated
    ]
    vectors_df = create_small_dataframe(
        spark, rows, "scope string, vector array<double>"
    )
    estimates = {
        row.scope: row
        for row in fit_robust_covariance(vectors_df, [0.01, 0.01]).collect()
    }
    for row in estimates.values():
        fitted_cov = np.linalg.inv(np.reshape(row.precision, (2, 2)))
        assert row.log_det == pytest.approx(np.linalg.slogdet(fitted_cov)[1])
        np.testing.assert_allclose(row.centre, [3, -1], atol=0.15)
        np.testing.assert_allclose(fitted_cov / fitted_cov[1, 1], covariance, rtol=0.15)
    assert estimates["sound"].log_det == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.15
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_sample_statistics_match_sql_and_verdicts_match_labels(spark, larger_dir):
    verdicts_df = queries.quality_verdicts(spark, larger_dir)
    assert_same_rows(
        verdicts_df.drop("kept", "distance"),
        run_sql(queries_sql.QUALITY_STATISTICS_SQL, larger_dir),
    )
    labeled_pdf = (
        verdicts_df.where("NOT base_failed")
        .toPandas()
        .merge(read_pandas_table(larger_dir, "labels"))
    )
    retention_rate = labeled_pdf.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.98
    assert retention_rate[0] < 0.15
