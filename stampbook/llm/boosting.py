"""Gradient-boosted trees for a bounded training set with small integer features.

The trees are oblivious: all nodes at a level use the same split. A task can therefore score a
whole batch with a few array operations, in the same pass that extracts the examples.
"""

from dataclasses import dataclass, replace

import numpy as np

# Feature values are integers in [0, FEATURE_LEVELS).
FEATURE_LEVELS = 32

_LEAF_L2_PENALTY = 1.0
_CALIBRATION_STEPS = 25


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Level `d` of tree `t` splits feature `features[t, d]` at `cuts[t, d]`.

    The split tests whether the feature is strictly greater than the threshold.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, examples: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(examples))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            margins += leaves[
                (examples[:, features] > thresholds) @ (1 << np.arange(len(thresholds)))
            ]
        return margins

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(examples) + self.offset)

    def calibrated(self, examples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated with Platt scaling on held-out examples."""
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.stack([self.margins(examples), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            probs = _sigmoid(coefficients @ inputs)
            hessian = (inputs * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs @ (targets - probs))
        return replace(self, slope=coefficients[0], offset=coefficients[1])


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble that minimises the logistic loss, adding one tree per Newton step."""
    columns = np.ascontiguousarray(examples.T, np.intp)
    features, thresholds = np.zeros((2, trees, depth), np.intp)
    leaves = np.zeros((trees, 1 << depth))
    margins = np.zeros(len(labels))
    for tree in range(trees):
        probs = _sigmoid(margins)
        derivatives = labels - probs, probs * (1 - probs)
        node_ids = np.zeros(len(labels), np.intp)
        for level in range(depth):
            gains = [
                _compute_split_gains(column, node_ids, 1 << level, derivatives)
                for column in columns
            ]
            feature, threshold = divmod(np.argmax(gains), FEATURE_LEVELS)
            features[tree, level], thresholds[tree, level] = feature, threshold
            node_ids += (columns[feature] > threshold) * (1 << level)
        gradient, hessian = (
            np.bincount(node_ids, values, 1 << depth) for values in derivatives
        )
        leaves[tree] = learning_rate * gradient / (hessian + _LEAF_L2_PENALTY)
        margins += leaves[tree, node_ids]
    return BoostedTrees(features, thresholds, leaves)


def _compute_split_gains(
    column: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, ...],
) -> np.ndarray:
    """Return the split gain of each candidate threshold of `column`, summed over all nodes."""
    bin_ids = node_ids * FEATURE_LEVELS + column
    shape = (2, num_nodes, FEATURE_LEVELS)
    histograms = [
        np.bincount(bin_ids, values, num_nodes * FEATURE_LEVELS)
        for values in derivatives
    ]
    left_sums = np.reshape(histograms, shape).cumsum(axis=2)
    child_sums = left_sums, left_sums[..., -1:] - left_sums
    return sum(
        gradient**2 / (hessian + _LEAF_L2_PENALTY) for gradient, hessian in child_sums
    ).sum(0)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
