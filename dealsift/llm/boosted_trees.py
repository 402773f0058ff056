"""Gradient-boosted trees for binary classification, stored as flat arrays for batch scoring on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Each tree uses a seeded `feature_share` sample of the features to avoid relying on any one."""

    trees: int = 120
    depth: int = 5
    learning_rate: float = 0.25
    ridge: float = 2.0
    feature_share: float = 0.35
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n branches to 2n + 1 if its feature exceeds its threshold, else 2n."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample in a matrix of shape (num_features, num_samples)."""
        num_samples = feature_matrix.shape[1]
        sample_ids = np.arange(num_samples)
        scores = np.zeros(num_samples)
        for feature_offsets, thresholds, leaves in zip(
            self.features * num_samples, self.thresholds, self.leaves
        ):
            nodes = np.ones(num_samples, np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    feature_matrix.take(feature_offsets[nodes] + sample_ids)
                    > thresholds[nodes]
                )
            scores += leaves[nodes - len(leaves)]
        return scores


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the weighted logistic loss, finding splits with quantile histograms."""
    bin_edges = np.array([_compute_bin_edges(values) for values in feature_matrix])
    binned = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, feature_matrix)
        ],
        np.uint8,
    )
    shape = (settings.trees, 1 << settings.depth)
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
    )
    rng = np.random.default_rng(settings.seed)
    scores = np.zeros(len(labels))
    sample_ids = np.arange(len(labels))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        subset = rng.permutation(len(feature_matrix))[
            : max(1, round(settings.feature_share * len(feature_matrix)))
        ]
        probs = np.exp(-np.logaddexp(0, -scores))
        neg_gradients = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for width in (1 << level for level in range(settings.depth)):
            best, bins = _find_best_splits(
                binned[subset], nodes, width, neg_gradients, hessians, settings.ridge
            )
            features[width : 2 * width], thresholds[width : 2 * width] = (
                subset[best],
                bin_edges[subset[best], bins],
            )
            nodes = 2 * nodes + (binned[subset[best][nodes], sample_ids] > bins[nodes])
        leaves[:] = np.bincount(nodes, neg_gradients, len(leaves)) / (
            np.bincount(nodes, hessians, len(leaves)) + settings.ridge
        )
        leaves *= settings.learning_rate
        scores += leaves[nodes]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `_BINS` ascending thresholds midway between distinct values. The last is infinite, meaning no split."""
    distinct_values = np.unique(values)
    midpoints = (distinct_values[1:] + distinct_values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _BINS - 1).round().astype(int)
        ]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as its feature and the last bin of its left child."""
    histograms = np.empty((2, width, len(binned), _BINS))
    for feature, bins in enumerate(binned):
        flat_indices = nodes * _BINS + bins
        for histogram, values in zip(histograms, (neg_gradients, hessians)):
            histogram[:, feature] = np.bincount(
                flat_indices, values, width * _BINS
            ).reshape(width, _BINS)
    left_sums = histograms.cumsum(axis=-1)
    gains = sum(
        child[0] ** 2 / (child[1] + ridge)
        for child in (left_sums, left_sums[..., -1:] - left_sums)
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), _BINS)
