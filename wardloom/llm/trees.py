"""Decision tree ensembles small enough to serialize with a task: isolation forests and gradient-boosted classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardloom.llm.arrays import sigmoid


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth, stored one per row with nodes in heap order.

    ``cuts`` holds the split thresholds. An infinite threshold means the node does not split.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> TreeEnsemble:
        internal_shape = (n_trees, 2**depth - 1)
        return cls(
            np.zeros(internal_shape, np.int16),
            np.full(internal_shape, np.inf),
            np.zeros((n_trees, 2**depth)),
        )

    def total(self, points: np.ndarray) -> np.ndarray:
        """Return the sum of each point's leaf values across all trees."""
        n_trees, n_internal = self.cuts.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(points))[:, None]
        nodes = np.zeros((len(points), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (points[rows, self.features[trees, nodes]] > self.cuts[trees, nodes])
            )
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, subsample: int, rng: np.random.Generator
) -> TreeEnsemble:
    """Fit randomly split trees, each on its own subsample (Liu, Ting and Zhou, "Isolation forest", 2008).

    The ensemble's ``total`` is a point's normalized mean path length, so its anomaly score is ``2 ** -total``.
    """
    subsample = min(subsample, len(points))
    depth = max(subsample - 1, 0).bit_length()
    forest = TreeEnsemble.unsplit(n_trees, depth)
    if subsample < 2:
        forest.leaves[:] = 1 / n_trees
        return forest
    for tree in range(n_trees):
        stack = [(0, 0, rng.choice(points, subsample, replace=False))]
        while stack:
            level, position, node_points = stack.pop()
            low = node_points.min(axis=0, initial=np.inf)
            high = node_points.max(axis=0, initial=-np.inf)
            splittable_features = np.flatnonzero(low < high)
            if level == depth or not len(splittable_features):
                path_length = level + _average_path_length(len(node_points))
                forest.leaves[tree, position << (depth - level)] = (
                    path_length / _average_path_length(subsample) / n_trees
                )
                continue
            feature = splittable_features[rng.integers(len(splittable_features))]
            node = 2**level - 1 + position
            forest.features[tree, node], forest.cuts[tree, node] = feature, rng.uniform(
                low[feature], high[feature]
            )
            is_right = node_points[:, feature] > forest.cuts[tree, node]
            stack += [
                (level + 1, 2 * position, node_points[~is_right]),
                (level + 1, 2 * position + 1, node_points[is_right]),
            ]
    return forest


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / i for i in range(2, n_points + 1))


def fit_boosted_trees(
    points: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    bins: int = 64,
) -> TreeEnsemble:
    """Fit gradient-boosted trees with logistic loss, choosing histogram splits by second-order gain.

    The ensemble's ``total`` is the log-odds.
    """
    ensemble = TreeEnsemble.unsplit(n_trees, depth)
    if not len(points):
        return ensemble
    rows = np.arange(len(points))
    n_features = points.shape[1]
    edges = np.array([_bin_edges(values, bins) for values in points.T])
    binned = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, points.T)
        ]
    )
    flat_bins = binned + bins * np.arange(n_features)
    log_odds = np.zeros(len(points))
    for tree in range(n_trees):
        probability = sigmoid(log_odds)
        residual, hessian = labels - probability, probability * (1 - probability)
        position = np.zeros(len(points), np.int64)
        for level in range(depth):
            hist_indices = (flat_bins + (position * n_features * bins)[:, None]).ravel()
            left_residual, left_hessian = (
                np.bincount(
                    hist_indices,
                    np.repeat(values, n_features),
                    2**level * n_features * bins,
                )
                .reshape(-1, n_features, bins)
                .cumsum(2)
                for values in (residual, hessian)
            )
            right_residual = left_residual[..., -1:] - left_residual
            right_hessian = left_hessian[..., -1:] - left_hessian
            gain = left_residual**2 / (left_hessian + 1) + right_residual**2 / (
                right_hessian + 1
            )
            feature, split_bin = np.divmod(
                gain.reshape(2**level, -1).argmax(axis=1), bins
            )
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            ensemble.features[tree, nodes], ensemble.cuts[tree, nodes] = (
                feature,
                edges[feature, split_bin],
            )
            position = 2 * position + (
                binned[rows, feature[position]] > split_bin[position]
            )
        leaf_residual, leaf_hessian = (
            np.bincount(position, values, 2**depth) for values in (residual, hessian)
        )
        ensemble.leaves[tree] = learning_rate * leaf_residual / (leaf_hessian + 1)
        log_odds += ensemble.leaves[tree, position]
    return ensemble


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return ``bins`` upper bin edges, padded with infinity: the distinct values if few enough, otherwise quantiles."""
    edges = np.unique(values)
    if len(edges) >= bins:
        edges = np.unique(
            np.quantile(values, np.linspace(0, 1, bins - 1), method="lower")
        )
    return np.pad(edges.astype(float), (0, bins - len(edges)), constant_values=np.inf)


def find_best_threshold(scores: np.ndarray, gains: np.ndarray) -> float:
    """Return the threshold in [0, 1] that maximizes the total ``gains`` of the scores above it.

    The threshold is the midpoint of the adjacent scores. If no threshold has a positive gain, returns 1, which no
    score exceeds.
    """
    unique_neg_scores, inverse = np.unique(-scores, return_inverse=True)
    cutoff_index = int(np.argmax(np.append(0, np.cumsum(np.bincount(inverse, gains)))))
    return (
        float(
            -np.append(unique_neg_scores, 0)[cutoff_index - 1 : cutoff_index + 1].mean()
        )
        if cutoff_index
        else 1.0
    )
