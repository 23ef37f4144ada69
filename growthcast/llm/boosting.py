"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each tree is a complete binary tree in level order: node i has children 2i + 1 and 2i + 2. Nodes
that don't split have an infinite threshold. This lets inference run over all rows and trees at
once, with one vectorized step per level.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from growthcast.llm.classifier import sigmoid


class Forest(NamedTuple):
    bias: float
    features: np.ndarray  # shape (trees, internal nodes)
    thresholds: np.ndarray  # same shape; values above the threshold go right
    leaves: np.ndarray  # shape (trees, leaves), in log odds

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of the feature matrix."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                values[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBooster:
    """Newton boosting on log loss, with splits chosen from per-node gradient histograms."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    min_leaf_rows: int = 5
    penalty: float = 1.0

    def fit(self, values: np.ndarray, labels: np.ndarray) -> Forest:
        """Train on a feature matrix and 0/1 labels. Empty input gives a model that predicts 0.5."""
        n_internal = 2**self.depth - 1
        forest = Forest(
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
            np.zeros((self.trees, n_internal), np.intp),
            np.full((self.trees, n_internal), np.inf),
            np.zeros((self.trees, n_internal + 1)),
        )
        if not len(labels):
            return forest
        edges = np.array([self._edges(column) for column in values.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, values.T)])
        margins = np.full(len(labels), forest.bias)
        rows = np.arange(len(labels))
        for tree in range(self.trees):
            probs = sigmoid(margins)
            neg_grads, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(
                len(labels), np.intp
            )  # node index within the current level
            for width in 2 ** np.arange(self.depth):
                features, split_bins = self._best_splits(
                    binned, nodes, width, neg_grads, hessians
                )
                forest.features[tree, width - 1 : 2 * width - 1] = features
                forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
            neg_grad, hess = (
                np.bincount(nodes, w, n_internal + 1) for w in (neg_grads, hessians)
            )
            forest.leaves[tree] = self.learning_rate * neg_grad / (hess + self.penalty)
            margins += forest.leaves[tree, nodes]
        return forest

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway from each quantile to the next value. The last is inf."""
        levels = np.arange(1, self.bins + 1) / self.bins
        quantiles = np.quantile(column, levels, method="lower")
        sorted_values = np.append(np.sort(column), np.inf)
        return (
            quantiles
            + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
        ) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        width: int,
        neg_grads: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last left-child bin for each node in a level."""
        cells = binned + nodes * self.bins

        def child_sums(weights: np.ndarray | None) -> np.ndarray:
            """Sum the weights left and right of each split. Shape: (2, features, nodes, bins)."""
            histograms = np.array(
                [np.bincount(row, weights, width * self.bins) for row in cells]
            )
            left = histograms.reshape(-1, width, self.bins).cumsum(axis=2)
            return np.stack([left, left[..., -1:] - left])

        obj = (child_sums(neg_grads) ** 2 / (child_sums(hessians) + self.penalty)).sum(
            axis=0
        )
        gains = np.where(
            child_sums(None).min(axis=0) >= self.min_leaf_rows, obj - obj[..., -1:], 0
        )
        gains = gains.swapaxes(0, 1).reshape(width, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 1e-9, split_bins, self.bins - 1)
