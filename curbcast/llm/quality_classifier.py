"""Document quality scoring with boosted trees, using only text statistics as features."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast

from curbcast.llm.arrays import lengths_to_parent_indices, segment_sums, unpack_binary
from curbcast.llm.batches import to_list_array, to_matrix, map_texts
from curbcast.llm.boosted_trees import (
    BoostingParams,
    TreeEnsemble,
    fit_boosted_trees,
    sigmoid,
)
from curbcast.llm.frames import (
    ID_ONLY,
    bounded_sample,
    pack_passthrough,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.words import Words, count_shingles

# Each byte class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "outcries": b"!?",
    "symbols": b"#*$%&|<>=@^_~+/\\",
    "brackets": b"()[]{}\"'",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_size",
    "short_words",
    "long_words",
    "words_per_line",
    "distinct_words",
    "word_concentration",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text, in FEATURE_NAMES order. Empty texts get all zeros."""
    data, offsets = unpack_binary(texts)
    sizes, n_texts = np.diff(offsets), len(texts)
    histograms = np.bincount(
        lengths_to_parent_indices(sizes) * 256 + data, minlength=n_texts * 256
    )
    byte_fractions = histograms.reshape(n_texts, 256) / np.maximum(sizes, 1)[:, None]
    features = {
        name: byte_fractions[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }

    def repetition_ratio(
        hashes: np.ndarray, counts: np.ndarray, ngram_size: int
    ) -> np.ndarray:
        text_indices, _, frequencies = count_shingles(hashes, counts, ngram_size)
        return np.bincount(text_indices, frequencies - 1, n_texts) / np.maximum(
            counts, 1
        )

    words = Words(texts)
    lines = Words(texts, lambda data: data != ord("\n"))
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    text_indices, _, frequencies = count_shingles(hashes, words.counts, 1)
    features |= {
        "log_words": np.log1p(words.counts),
        "word_size": segment_sums(words.sizes, words.bounds) / n_words,
        "short_words": segment_sums(words.sizes <= 3, words.bounds) / n_words,
        "long_words": segment_sums(words.sizes > 15, words.bounds) / n_words,
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "distinct_words": np.bincount(text_indices, minlength=n_texts) / n_words,
        "word_concentration": np.bincount(text_indices, frequencies**2, n_texts)
        / n_words**2,
        "repeated_pairs": repetition_ratio(hashes, words.counts, 2),
        "repeated_phrases": repetition_ratio(hashes, words.counts, 6),
        "repeated_lines": repetition_ratio(lines.hashes(), lines.counts, 1),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a classifier for `labels.quality` (0 or 1) on at most `max_examples` labelled documents.

    Documents are sampled by a hash of doc_id, so the model is independent of partitioning.
    Labels with a null id or value are ignored, and multiple labels for one id are averaged.
    Duplicate documents count once. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = bounded_sample(valid_labels, max_examples, "doc_id")
    texts = docs.select("doc_id", sanitized_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = map_texts(
        texts,
        lambda batch: [to_list_array(extract_text_features(batch))],
        "x array<double>",
    )
    examples = (
        features_df.distinct().orderBy("doc_id", "x").limit(max_examples).toArrow()
    )
    features = to_matrix(examples["x"], len(FEATURE_NAMES))
    return fit_boosted_trees(features, examples["label"].to_numpy(), params)


def score_quality(
    docs: DataFrame,
    model: TreeEnsemble,
    threshold: float = 0.7,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Return each row's `score` (probability of label 1) and `predicted` (1 if score >= `threshold`).

    Identical texts get the same score, and null and empty texts are scored too. Needs no shuffle.
    """

    def score_batch(texts: pa.Array) -> list:
        scores = sigmoid(model.margins(extract_text_features(texts)))
        return [scores, (scores >= threshold).astype(np.int32)]

    rows = docs.select(pack_passthrough(keep), sanitized_text())
    return select_with_passthrough(
        map_texts(rows, score_batch, "score double, predicted int"),
        "score",
        "predicted",
    )
