"""Gradient-boosted oblivious trees for binary classification.

All nodes at a level share the same split, so a tree is scored with a few vectorized comparisons.
That is cheap enough to run inside the task that parses a page, without emitting a row per DOM node.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32
L2_REGULARIZATION = 2.0
# Each tree samples rows with probability proportional to their error, reaching 1 at SURE_ERROR.
SURE_ERROR, LEAST_CHANCE = 0.6, 0.03


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's split feature and threshold per level, and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        trees: int = 120,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on logistic loss. ``feature_matrix`` has one row per feature."""
        if not len(labels):
            raise ValueError("there are no labelled rows to learn from")
        edges = np.array([_bin_edges(values) for values in feature_matrix])
        bins = np.array(
            [
                np.searchsorted(*pair)
                for pair in zip(edges, feature_matrix, strict=True)
            ],
            "u1",
        )
        model = cls(
            np.zeros((trees, depth), np.intp),
            np.zeros((trees, depth), feature_matrix.dtype),
            np.zeros((trees, 2**depth), np.float32),
        )
        scores = np.zeros(len(labels))
        rng = np.random.default_rng(0)
        for tree in range(trees):
            probs = 1 / (1 + np.exp(-scores))
            sampling_probs = np.clip(abs(labels - probs) / SURE_ERROR, LEAST_CHANCE, 1)
            is_sampled = rng.random(len(labels)) < sampling_probs
            neg_grads = ((labels - probs) / sampling_probs)[is_sampled]
            hessians = (probs * (1 - probs) / sampling_probs)[is_sampled]
            sampled_bins, leaf_ids = bins[:, is_sampled], np.zeros(
                is_sampled.sum(), np.intp
            )
            for level in range(depth):
                feature, edge = _best_split(
                    sampled_bins, leaf_ids, 2**level, neg_grads, hessians
                )
                model.features[tree, level] = feature
                model.thresholds[tree, level] = edges[feature, edge]
                leaf_ids = 2 * leaf_ids + (sampled_bins[feature] > edge)
            neg_grad, hess = (
                np.bincount(leaf_ids, w, 2**depth) for w in (neg_grads, hessians)
            )
            model.leaves[tree] = learning_rate * neg_grad / (hess + L2_REGULARIZATION)
            scores += model._values(tree, feature_matrix)
        return model

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample (column) of ``feature_matrix``."""
        return sum(
            self._values(tree, feature_matrix) for tree in range(len(self.leaves))
        )

    def _values(self, tree: int, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(feature_matrix.shape[1], np.uint16)
        for feature, threshold in zip(
            self.features[tree], self.thresholds[tree], strict=True
        ):
            leaf_ids = 2 * leaf_ids + (feature_matrix[feature] > threshold)
        return self.leaves[tree].take(leaf_ids)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, ignoring how often the minimum and maximum values occur."""
    interior = values[(values > values.min()) & (values < values.max())]
    candidates = np.append(interior, values.min())
    return np.quantile(candidates, np.linspace(0, 1, BINS - 1), method="lower")


def _best_split(
    bins: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    neg_grads: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and bin edge with the highest total split gain across all leaves."""
    histograms = np.empty((2, len(bins), num_leaves * BINS))
    for feature, feature_bins in enumerate(bins):
        indices = leaf_ids * BINS + feature_bins
        histograms[:, feature] = [
            np.bincount(indices, w, num_leaves * BINS) for w in (neg_grads, hessians)
        ]
    left = histograms.reshape(2, len(bins), num_leaves, BINS).cumsum(axis=3)
    gains = sum(
        neg_grad**2 / (hess + L2_REGULARIZATION)
        for neg_grad, hess in (left, left[..., -1:] - left)
    )
    gains = gains.sum(axis=1)[:, :-1]
    return np.unravel_index(gains.argmax(), gains.shape)
