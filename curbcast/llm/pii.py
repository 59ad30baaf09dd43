"""Detect and redact personally identifiable information (PII).

Strict formats validated by a checksum or range are always redacted. Looser patterns generate
overlapping candidates, which boosted trees score on format and context. Candidates are accepted
using per-kind thresholds calibrated on held-out examples. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, regexp_extract, when

from curbcast.llm.arrays import lengths_to_offsets
from curbcast.llm.batches import map_texts
from curbcast.llm.boosted_trees import (
    BoostingParams,
    TreeEnsemble,
    fit_boosted_trees,
    sigmoid,
)
from curbcast.llm.frames import (
    ID_ONLY,
    PASSTHROUGH_COL,
    bounded_sample,
    pack_passthrough,
    unpack_passthrough,
    sanitized_text,
    select_with_passthrough,
)
from curbcast.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    extract_span_features,
    find_strict_spans,
)
from curbcast.llm.pii_examples import generate_synthetic_examples

_RESULT_SCHEMA = """spans array<struct<kind: string, start: int, end: int, strict: boolean>>,
    redacted string"""
_BOOSTING_PARAMS = BoostingParams(trees=60, depth=6, learning_rate=0.3)
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with Platt scaling and a threshold per PII kind."""

    forest: TreeEnsemble
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, candidates: Sequence[tuple[str, Span]]) -> Iterable[float]:
        """Yield the calibrated probability that each (line, span) candidate is an exact PII match."""
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            features = _build_feature_matrix(
                candidates[start : start + _CANDIDATE_BATCH_SIZE]
            )
            yield from sigmoid(
                self.slope * self.forest.margins(features) + self.intercept
            )


def fit_span_model(
    examples: Iterable[tuple[str, Sequence[Span]]], target_precision: float = 0.98
) -> SpanModel:
    """Fit a model on a bounded set of labelled lines, holding out a quarter for calibration.

    Each kind's threshold is the lowest probability, starting at 0.5, at which its held-out
    candidates reach `target_precision`.
    """
    candidates, labels, is_holdout = [], [], []
    for i, (line, true_spans) in enumerate(examples):
        for span in find_candidate_spans(line):
            candidates.append((line, span))
            labels.append(span in true_spans)
            is_holdout.append(i % 4 == 0)
    if not candidates:
        raise ValueError("The examples hold no candidate span to learn from")
    features, labels, is_holdout = (
        _build_feature_matrix(candidates),
        np.array(labels, float),
        np.array(is_holdout),
    )
    ensemble = fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], _BOOSTING_PARAMS
    )

    kinds = np.array([span.kind for _, span in candidates])[is_holdout]
    margins, labels = ensemble.margins(features[is_holdout]), labels[is_holdout]
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)

    def select_threshold(kind: str) -> float:
        for threshold in np.linspace(0.5, 0.99, 50):
            accepted_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if accepted_labels.sum() >= target_precision * len(accepted_labels):
                break
        return float(threshold)

    return SpanModel(
        ensemble, slope, intercept, {kind: select_threshold(kind) for kind in PII_KINDS}
    )


def fit_span_model_from_corpus(
    docs: DataFrame, num_examples: int = 8000, max_documents: int = 500
) -> SpanModel:
    """Fit a model without labels by injecting synthetic PII into prose from up to `max_documents`."""
    sample = bounded_sample(
        docs.select("doc_id", sanitized_text()), max_documents, "doc_id", "text"
    )
    snippets = sample.select(regexp_extract("text", r"[\p{L} ,.]{40,400}", 0)).collect()
    return fit_span_model(
        generate_synthetic_examples(sorted(row[0] for row in snippets), num_examples)
    )


def detect_pii(
    docs: DataFrame, model: SpanModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Return each row's `spans`, sorted by start and then PII_KINDS order, and its `redacted` text.

    Offsets are in code points. `strict` spans of different kinds may overlap. Predicted spans never
    overlap each other or lie entirely within strict spans, and ties go to the earlier, then longer
    span. Each span is replaced with `[KIND]`, and overlapping spans share the first placeholder.
    `redacted` is null when no PII is found, including for null and empty texts.
    """
    return select_with_passthrough(
        _scan_documents(docs, model, keep), "spans", "redacted"
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in `text` and update `n_chars` if present, preserving all rows and columns."""
    redacted_row = col(PASSTHROUGH_COL).withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", n_chars)
    row = when(isnull("redacted"), col(PASSTHROUGH_COL)).otherwise(redacted_row)
    return unpack_passthrough(
        _scan_documents(docs, model, docs.columns).select(row.alias(PASSTHROUGH_COL))
    )


def _scan_documents(
    docs: DataFrame, model: SpanModel, keep: Sequence[str]
) -> DataFrame:
    def scan_batch(texts: pa.Array) -> list:
        spans = _find_spans(texts, model)
        redacted = [
            _redact(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ]
        return [spans, redacted]

    return map_texts(
        docs.select(pack_passthrough(keep), sanitized_text()),
        scan_batch,
        _RESULT_SCHEMA,
    )


def _find_spans(texts: pa.Array, model: SpanModel) -> list[list[tuple]]:
    """Find each text's spans, prefiltering lines in Arrow and scanning each distinct line once."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_offsets = (
        line_offsets[:-1] - line_offsets[lines_by_text.offsets.to_numpy()][text_indices]
    )
    match_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).to_numpy()
    candidate_lines = lines.take(match_indices).to_pylist()

    spans_by_line = _detect_line_spans(set(candidate_lines), model)
    spans_by_text = [[] for _ in range(len(texts))]
    for line, text_idx, offset in zip(
        candidate_lines,
        text_indices[match_indices].tolist(),
        line_offsets[match_indices].tolist(),
    ):
        for kind, start, end, is_strict in spans_by_line[line]:
            spans_by_text[text_idx].append(
                (kind, start + offset, end + offset, is_strict)
            )
    return spans_by_text


def _detect_line_spans(lines: set[str], model: SpanModel) -> dict[str, list[tuple]]:
    candidates = [(line, span) for line in lines for span in find_candidate_spans(line)]
    accepted = defaultdict(list)
    for (line, span), probability in zip(candidates, model.probabilities(candidates)):
        if probability >= model.thresholds[span.kind]:
            accepted[line].append((-probability, span.start, -span.end, span))
    return {
        line: _resolve_overlaps(line, [entry[-1] for entry in sorted(accepted[line])])
        for line in lines
    }


def _resolve_overlaps(line: str, ranked_spans: Sequence[Span]) -> list[tuple]:
    """Return all strict spans, plus greedily chosen disjoint candidates they don't fully cover."""
    strict_mask = np.zeros(len(line), bool)
    predicted_mask = np.zeros(len(line), bool)
    spans = []
    for kind, start, end in find_strict_spans(line):
        strict_mask[start:end] = True
        spans.append((kind, start, end, True))
    for kind, start, end in ranked_spans:
        if not strict_mask[start:end].all() and not predicted_mask[start:end].any():
            predicted_mask[start:end] = True
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _redact(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _build_feature_matrix(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    return np.array(
        [extract_span_features(line, span) for line, span in candidates], float
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins, lightly regularised towards slope 1, intercept 0."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs + np.eye(
            2
        )
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (labels - probabilities) + prior - coefficients
        )
    return float(coefficients[0]), float(coefficients[1])
