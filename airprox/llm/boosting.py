"""Gradient-boosted trees for binary classification on binned integer features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64
L2_REGULARIZATION = 2.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees, one per row. Node `n` has children `2n` and, for values above its threshold, `2n + 1`."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on logistic loss. Features range from 0 to `NUM_BINS - 1`, so every split is tried."""
        num_leaves = 1 << depth
        num_features = rows.shape[1]
        model = cls(
            np.zeros((trees, num_leaves), int),
            np.zeros((trees, num_leaves), int),
            np.zeros((trees, num_leaves)),
        )
        bins = rows + np.arange(num_features) * NUM_BINS
        margin = np.zeros(len(rows))
        for feature, threshold, leaves in zip(
            model.feature, model.threshold, model.leaves
        ):
            probs = sigmoid(margin)
            node = np.ones(len(rows), int)
            grad, hess = labels - probs, probs * (1 - probs)
            for num_nodes in (1 << level for level in range(depth)):
                histogram_indices = (
                    bins + (node[:, None] - num_nodes) * num_features * NUM_BINS
                ).ravel()
                cum_grad, cum_hess = (
                    np.bincount(
                        histogram_indices,
                        np.repeat(values, num_features),
                        num_nodes * num_features * NUM_BINS,
                    )
                    .reshape(num_nodes, num_features, NUM_BINS)
                    .cumsum(axis=2)
                    for values in (grad, hess)
                )
                gain = _leaf_gain(cum_grad, cum_hess) + _leaf_gain(
                    cum_grad[..., -1:] - cum_grad, cum_hess[..., -1:] - cum_hess
                )
                best_split = gain.reshape(num_nodes, -1).argmax(axis=1)
                (
                    feature[num_nodes : 2 * num_nodes],
                    threshold[num_nodes : 2 * num_nodes],
                ) = np.divmod(best_split, NUM_BINS)
                node = 2 * node + (
                    rows[np.arange(len(rows)), feature[node]] > threshold[node]
                )
            leaf = node - num_leaves
            leaves[:] = (
                learning_rate
                * np.bincount(leaf, grad, num_leaves)
                / (np.bincount(leaf, hess, num_leaves) + L2_REGULARIZATION)
            )
            margin += leaves[leaf]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        num_trees, num_leaves = self.leaves.shape
        tree = np.arange(num_trees)[:, None]
        row = np.arange(len(rows))
        node = np.ones((num_trees, len(rows)), int)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
        return self.leaves[tree, node - num_leaves].sum(axis=0)


def _leaf_gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad**2 / (hess + L2_REGULARIZATION)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the sigmoid slope and intercept that calibrate held-out margins to probabilities (Platt, 1999)."""
    num_positives = labels.sum()
    target = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hess = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hess, design.T @ (target - probs))
    return coefficients
