"""Histogram gradient-boosted trees for binary classification, stored in three flat arrays.

The model is trained on a bounded sample and is small enough to ship to every scoring task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, learning rate and regularization."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    l2_penalty: float = 1.0
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, in heap order: node i has children 2i and 2i + 1.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1. Each level is vectorized over all samples and trees."""
        num_trees, num_leaves = self.leaves.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.ones((len(samples), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + (values > self.thresholds[tree_idx, node_idx])
        return self.prior + self.leaves[tree_idx, node_idx - num_leaves].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting with logistic loss. With no samples, every margin is 0."""
    num_leaves = 2**params.depth
    ensemble = TreeEnsemble(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_leaves), np.int64),
        thresholds=np.full((params.trees, num_leaves), np.inf),
        leaves=np.zeros((params.trees, num_leaves)),
    )
    if not len(samples):
        return ensemble
    bin_edges = np.array([_compute_bin_edges(values) for values in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
    margins = np.full(len(samples), ensemble.prior)
    sample_idx = np.arange(len(samples))

    for tree_idx in range(params.trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        node_idx = np.zeros(len(samples), np.int64)
        for level in range(params.depth):
            num_nodes = 2**level
            split_feature, split_bin = _find_best_splits(
                binned, node_idx, num_nodes, residuals, hessians, params
            )
            ensemble.features[tree_idx, num_nodes : 2 * num_nodes] = split_feature
            ensemble.thresholds[tree_idx, num_nodes : 2 * num_nodes] = bin_edges[
                split_feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[split_feature[node_idx], sample_idx] > split_bin[node_idx]
            )
        newton_steps = np.bincount(node_idx, residuals, num_leaves) / (
            np.bincount(node_idx, hessians, num_leaves) + params.l2_penalty
        )
        ensemble.leaves[tree_idx] = params.learning_rate * newton_steps
        margins += ensemble.leaves[tree_idx, node_idx]
    return ensemble


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_idx = binned + node_idx * _NUM_BINS

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, num_nodes * _NUM_BINS) for idx in histogram_idx
        ]
        left = (
            np.reshape(histograms, (-1, num_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.stack([left, left[..., -1:] - left])

    scores = (
        sum_left_right(residuals) ** 2 / (sum_left_right(hessians) + params.l2_penalty)
    ).sum(axis=0)
    is_valid_split = sum_left_right(None).min(axis=0) >= params.min_leaf_rows
    gains = ((scores - scores[..., -1:]) * is_valid_split).reshape(num_nodes, -1)
    split_feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return split_feature, np.where(gains.max(axis=1) > 1e-9, split_bin, _NUM_BINS - 1)
