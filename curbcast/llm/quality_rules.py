"""Reject documents whose statistics are outliers for their language and source.

Texts are scanned once, and statistics are computed per row with array functions. Later stages
operate on five features per document. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from curbcast.llm.frames import (
    ID_ONLY,
    PASSTHROUGH_COL,
    pack_passthrough,
    unpack_passthrough,
    materialize,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 8

# Feature expressions, each mapped to the minimum scale below which differences are treated as
# noise. The arcsine square root transform stabilises the variance of a proportion.
FEATURE_MIN_SCALES = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.20,
}
_GLOBAL_SCOPE = ""
_COUNT_COLS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules and the outlier test."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Fraction of each group assumed to be inliers.
    support: float = 0.6
    # Fraction of documents that would be kept if features were normally distributed.
    coverage: float = 0.999
    # Smaller groups fall back to their language's estimate, and smaller languages to the global one.
    min_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Return each row's statistics, `base_failed`, `kept` and robust Mahalanobis `distance`.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in 8-grams repeated within the text. Texts that
    are too short (including null and empty ones) or too repetitive fail the base rules, get a null
    distance and are excluded from the estimates. A null language or source forms its own group.
    Duplicate rows all count, and rows in a group with identical statistics get the same result.
    """
    return select_with_passthrough(
        _apply_rules(docs, rules, keep), *_COUNT_COLS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`."""
    return unpack_passthrough(_apply_rules(docs, rules, docs.columns).filter("kept"))


def _apply_rules(
    docs: DataFrame, rules: QualityRules, keep: Sequence[str]
) -> DataFrame:
    base_failed = (col("n_words") < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    stats = materialize(
        _compute_text_stats(
            docs.select(pack_passthrough(keep), "lang", "source", sanitized_text())
        )
    )
    stats = stats.withColumns(
        {
            "base_failed": base_failed,
            "vector": when(~base_failed, array(*map(F.expr, FEATURE_MIN_SCALES))),
        }
    )
    valid_docs = stats.filter(~col("base_failed"))
    scopes = materialize(_assign_scopes(valid_docs, rules.min_group))
    enclosing_scopes = array("group", "language", lit(_GLOBAL_SCOPE))
    scoped_vectors = valid_docs.select(
        explode(enclosing_scopes).alias("scope"), "vector"
    )
    scoped_vectors = scoped_vectors.join(
        scopes.select("scope").distinct(), "scope", "semi"
    )
    estimates = fit_robust_covariance(
        scoped_vectors, list(FEATURE_MIN_SCALES.values()), rules.support
    )

    max_distance = chi_square_quantile(rules.coverage, len(FEATURE_MIN_SCALES)) ** 0.5
    return (
        stats.join(materialize(scopes.join(estimates, "scope")), "group", "left")
        .withColumn(
            "distance", sqrt(F.abs(squared_mahalanobis(len(FEATURE_MIN_SCALES))))
        )
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
    )


def _assign_scopes(valid_docs: DataFrame, min_group_size: int) -> DataFrame:
    """Assign each group a reference population: itself, its language or the whole corpus."""
    group_counts = valid_docs.groupBy("group", "language").agg(
        F.count("*").alias("in_group")
    )
    language_counts = group_counts.groupBy("language").agg(
        F.sum("in_group").alias("in_language")
    )
    scope = (
        when(col("in_group") >= min_group_size, col("group"))
        .when(col("in_language") >= min_group_size, col("language"))
        .otherwise(_GLOBAL_SCOPE)
    )
    return group_counts.join(language_counts, "language").select(
        "group", scope.alias("scope")
    )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    token_exprs = {
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return docs.withColumns(token_exprs).select(
        PASSTHROUGH_COL,
        to_json(struct("lang", "source")).alias("group"),
        to_json(array("lang")).alias("language"),
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often lambdas reference it."""
    return transform(array(value), func)[0]


def _windows(
    items: Column, combine: Callable[[Column, Column], Column], width: int
) -> Column:
    """Combine the items of each sliding window by recursive doubling. `width` must be a power of two."""
    if width == 1:
        return items
    half = width // 2

    def merge_halves(halves: Column) -> Column:
        n_windows = size(halves) - half
        return zip_with(
            F.slice(halves, 1, n_windows), F.slice(halves, half + 1, n_windows), combine
        )

    return _evaluate_once(_windows(items, combine, half), merge_halves)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. N-gram strings are built only if hashes repeat."""
    ngram_hashes = _windows(
        transform(words, lambda word: xxhash64(word)),
        lambda left, right: xxhash64(left, right),
        REPEAT_NGRAM_SIZE,
    )
    ngrams = _windows(
        words, lambda left, right: concat_ws(" ", left, right), REPEAT_NGRAM_SIZE
    )
    indexed_ngrams = transform(
        ngrams, lambda text, pos: struct(text.alias("text"), pos.alias("at"))
    )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered(starts: Column) -> Column:
        ngram_size = lit(REPEAT_NGRAM_SIZE)
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), ngram_size)
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    return (
        when(size(words) <= REPEAT_NGRAM_SIZE, 0)
        .when(size(array_distinct(ngram_hashes)) > size(words) - REPEAT_NGRAM_SIZE, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(indexed_ngrams), find_repeat_starts),
                count_covered,
            )
        )
    )
