"""Gradient-boosted trees for binary labels, with monotonic constraints, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_SHRINKAGE = 0.3
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3
_MIN_LEAF_ROWS = 2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A leaf's child indices point to itself."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    trees: int,
    depth: int,
) -> Forest:
    """Fit an ensemble by minimising logistic loss with one Newton step per tree.

    ``constraints`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    sorted_rows = np.argsort(features.T, axis=1, kind="stable")
    nodes: list[tuple] = []

    def build_subtree(
        rows: np.ndarray, remaining_depth: int, low: float, high: float
    ) -> int:
        """Add a subtree with values in [low, high]; ``rows`` holds indices presorted per feature."""
        node = len(nodes)
        value, _ = _compute_leaf_value(
            grad[rows[0]].sum(), hess[rows[0]].sum(), low, high
        )
        nodes.append((0, 0.0, node, node, value))
        feature_values = np.take_along_axis(features.T, rows, axis=1)
        split = remaining_depth and _find_best_split(
            feature_values, grad[rows], hess[rows], constraints, low, high
        )
        if not split:
            margins[rows[0]] += value
            return node
        feature, threshold, midpoint = split
        left_mask = features[rows, feature] <= threshold
        # To enforce monotonicity, no leaf on the lower side may exceed any leaf on the upper side.
        halves = [(low, midpoint), (midpoint, high)]
        bounds = (
            halves[:: constraints[feature]]
            if constraints[feature]
            else [(low, high)] * 2
        )
        left = build_subtree(
            rows[left_mask].reshape(len(rows), -1), remaining_depth - 1, *bounds[0]
        )
        right = build_subtree(
            rows[~left_mask].reshape(len(rows), -1), remaining_depth - 1, *bounds[1]
        )
        nodes[node] = (feature, threshold, left, right, value)
        return node

    roots = []
    for _ in range(trees):
        predicted = sigmoid(margins)
        grad, hess = predicted - labels, predicted * (1 - predicted)
        roots.append(build_subtree(sorted_rows, depth, -np.inf, np.inf))
    return Forest(bias, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _compute_leaf_value(grad, hess, low: float, high: float):
    """Return a leaf's Newton step after shrinkage and clipping, and the resulting loss reduction."""
    regularized_hess = (hess + _L2_PENALTY) / _SHRINKAGE
    value = np.clip(-grad / regularized_hess, low, high)
    return value, -value * (grad + 0.5 * regularized_hess * value)


def _find_best_split(
    feature_values: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, float, float] | None:
    """Return (feature, threshold, mean child value) for the best valid split, or None."""
    if feature_values.shape[1] < 2 * _MIN_LEAF_ROWS:
        return None
    grad = grad.cumsum(axis=1)
    hess = hess.cumsum(axis=1)
    left, left_gain = _compute_leaf_value(grad, hess, low, high)
    right, right_gain = _compute_leaf_value(
        grad[:, -1:] - grad, hess[:, -1:] - hess, low, high
    )
    is_valid = (feature_values < np.roll(feature_values, -1, axis=1)) & (
        constraints[:, None] * (right - left) >= 0
    )
    is_valid[:, : _MIN_LEAF_ROWS - 1] = is_valid[:, -_MIN_LEAF_ROWS:] = False
    gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
    feature, index = best = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best] < _MIN_GAIN:
        return None
    return (
        int(feature),
        feature_values[feature, index : index + 2].mean(),
        (left[best] + right[best]) / 2,
    )
