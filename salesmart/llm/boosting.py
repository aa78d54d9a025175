"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    feature_share: float = 0.4
    l2: float = 1.0
    min_leaf_weight: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its feature value exceeds the node's threshold. A node that does not split
    has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Traversal is level-wise, vectorized over rows and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps. With no training samples, the model predicts 0.5."""
    num_internal_nodes = 2**config.depth - 1
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    if len(labels) == 0:
        return model

    edges = np.array([_bin_edges(values, config.bins) for values in samples.T])
    bin_dtype = np.min_scalar_type(config.bins)
    binned = np.array(
        [
            np.searchsorted(upper, values).astype(bin_dtype)
            for upper, values in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(labels), model.bias)
    rng = np.random.default_rng(config.seed)
    for tree_id in range(config.trees):
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(len(edges) * config.feature_share))
        ]
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        split_features, split_bins, leaf_ids = _grow_tree(
            binned[sampled_features], gradients, hessians, config
        )
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        model.features[tree_id] = sampled_features[split_features]
        model.thresholds[tree_id] = edges[sampled_features[split_features], split_bins]
        model.leaves[tree_id] = (
            -config.learning_rate * grad_sum / (hess_sum + config.l2)
        )
        margins += model.leaves[tree_id, leaf_ids]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next distinct value. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    indices = np.searchsorted(
        distinct,
        np.quantile(values, np.arange(1, num_bins + 1) / num_bins, method="lower"),
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree and return its split features, split bins (highest bin on the left) and each sample's leaf."""
    sample_ids = np.arange(binned.shape[1])
    node_ids = np.zeros_like(sample_ids)
    split_features, split_bins = [], []
    for level in range(config.depth):
        hist_indices = node_ids * config.bins + binned
        left_grad, left_hess = (
            _cumulative_histograms(hist_indices, weights, 2**level, config.bins)
            for weights in (gradients, hessians)
        )
        split_feature, split_bin = _find_best_splits(left_grad, left_hess, config)
        node_ids = 2 * node_ids + (
            binned[split_feature[node_ids], sample_ids] > split_bin[node_ids]
        )
        split_features.append(split_feature)
        split_bins.append(split_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids


def _cumulative_histograms(
    hist_indices: np.ndarray, weights: np.ndarray, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Build cumulative histograms, indexed by node, feature and bin."""
    histograms = [
        np.bincount(indices, weights, num_nodes * num_bins).reshape(num_nodes, num_bins)
        for indices in hist_indices
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def _find_best_splits(
    left_grad: np.ndarray, left_hess: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + config.l2) + right_grad**2 / (
        right_hess + config.l2
    )
    is_valid_split = np.minimum(left_hess, right_hess) >= config.min_leaf_weight
    gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(
        len(left_grad), -1
    )
    split_feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return split_feature, np.where(gains.max(axis=1) > 0, split_bin, config.bins - 1)
