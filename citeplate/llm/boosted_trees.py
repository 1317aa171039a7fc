"""Gradient-boosted trees for binary classification, with monotonic constraints.

Splits are chosen from histograms using the second-order gain of Chen and Guestrin, "XGBoost: a scalable
tree boosting system" (KDD 2016). A split on a constrained feature must order its child values according to the
constraint. Their midpoint then bounds the values in each subtree, so the whole tree is monotonic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from citeplate.llm.odds import prior_log_odds, probability

N_BINS = 64


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for training an ensemble."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    regularization: float = 1.0
    min_leaf_examples: int = 3
    feature_share: float = 0.6
    """Fraction of features sampled per tree, so that predictions don't rely on a single feature."""


@dataclass(frozen=True)
class Ensemble:
    """Trees stored as flat node arrays. Leaves point to themselves, so every traversal can run for ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    """Each node's left child (value <= threshold) and right child (value > threshold)."""
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds with a level-by-level traversal, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            is_greater = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, is_greater.astype(np.intp)]
        return self.bias + self.value[nodes].sum(axis=1)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> Ensemble:
    """Train an ensemble. Each feature's monotonic constraint is 1 (non-decreasing), -1 (non-increasing) or 0 (none)."""
    builder = _TreeBuilder(features, np.asarray(constraints), config)
    rng = np.random.default_rng(0)
    bias = prior_log_odds(labels)
    log_odds = np.full(len(labels), bias)
    roots = []
    for _ in range(config.n_trees):
        feature_subset = rng.permutation(len(constraints))[
            : max(1, round(config.feature_share * len(constraints)))
        ]
        probabilities = probability(log_odds)
        root, updates = builder.grow(
            labels - probabilities, probabilities * (1 - probabilities), feature_subset
        )
        roots.append(root)
        log_odds += updates
    feature, threshold, children, value = map(np.array, zip(*builder.nodes))
    return Ensemble(
        feature, threshold, children, value, np.array(roots), config.depth, bias
    )


@dataclass(frozen=True)
class _Split:
    gain: float
    feature: int
    last_bin: int
    midpoint: float


class _TreeBuilder:
    """Builds trees from binned features, appending each node as ``feature, threshold, children, value``."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, config: BoostingConfig
    ):
        self._borders = [_compute_bin_edges(column) for column in features.T]
        self._bins = [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(self._borders, features.T)
        ]
        self._features = features
        self._directions = constraints
        self._boosting = config
        self.nodes = []

    def grow(
        self, residuals: np.ndarray, weights: np.ndarray, feature_subset: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Add a tree and return its root index and the log-odds update for each example."""
        updates = np.zeros(len(residuals))

        def add_node(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node = len(self.nodes)
            node_residuals = residuals[rows]
            node_weights = weights[rows]
            value, score = self._best_value(
                node_residuals.sum(), node_weights.sum(), low, high
            )
            updates[rows] = leaf_value = self._boosting.learning_rate * value
            self.nodes.append((0, np.inf, (node, node), leaf_value))
            if depth == self._boosting.depth:
                return node
            splits = [
                self._best_split(feature, rows, node_residuals, node_weights, low, high)
                for feature in feature_subset
            ]
            split = max(splits, key=lambda candidate: candidate.gain)
            if split.gain > score + 1e-6:
                constraint = self._directions[split.feature]
                intervals = [(low, split.midpoint), (split.midpoint, high)]
                child_bounds = (
                    intervals[::constraint] if constraint else [(low, high)] * 2
                )
                is_left = self._bins[split.feature][rows] <= split.last_bin
                child_rows = rows[is_left], rows[~is_left]
                left_values, right_values = (
                    self._features[indices, split.feature] for indices in child_rows
                )
                children = tuple(
                    add_node(indices, depth + 1, *bounds)
                    for indices, bounds in zip(child_rows, child_bounds)
                )
                self.nodes[node] = (
                    split.feature,
                    (left_values.max() + right_values.min()) / 2,
                    children,
                    0.0,
                )
            return node

        return add_node(np.arange(len(residuals)), 0, -np.inf, np.inf), updates

    def _best_split(
        self,
        feature: int,
        rows: np.ndarray,
        residuals: np.ndarray,
        weights: np.ndarray,
        low: float,
        high: float,
    ) -> _Split:
        bins = self._bins[feature][rows]
        residual, weight, count = (
            np.bincount(bins, values, N_BINS).cumsum()
            for values in (residuals, weights, None)
        )
        left_values, left_scores = self._best_value(residual, weight, low, high)
        right_values, right_scores = self._best_value(
            residual[-1] - residual, weight[-1] - weight, low, high
        )
        is_valid = np.minimum(count, count[-1] - count) >= max(
            self._boosting.min_leaf_examples, 1
        )
        is_valid &= self._directions[feature] * (right_values - left_values) >= 0
        gains = np.where(is_valid, left_scores + right_scores, -np.inf)
        best_bin = int(gains.argmax())
        return _Split(
            gains[best_bin],
            feature,
            best_bin,
            (left_values[best_bin] + right_values[best_bin]) / 2,
        )

    def _best_value(self, residual_sum, weight_sum, low: float, high: float):
        """Return the optimal leaf value within the bounds and the resulting loss reduction."""
        hessian = weight_sum + self._boosting.regularization
        value = np.clip(residual_sum / hessian, low, high)
        return value, value * (residual_sum - 0.5 * hessian * value)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced, so that gaps in the tails also get an edge."""
    if not len(values):
        return values
    levels = np.arange(1, N_BINS // 2) / (N_BINS // 2)
    return np.union1d(
        np.quantile(values, levels), values.min() + levels * np.ptp(values)
    )
