"""Gradient-boosted binary classifier with isotonic calibration, trained on an in-memory sample.

The fitted model is a few small arrays, so inference runs in the same pass as feature extraction.
"""

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, LEARNING_RATE = 60, 3, 0.2
NUM_BINS = 64
LEAF_L2_PENALTY = 1.0
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node n has children 2n and 2n + 1; the root is 1.

    A sample goes right if its value for `features[tree, node]` exceeds `thresholds[tree, node]`.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        tree_idx = np.arange(len(self.leaves))[:, None]
        sample_idx = np.arange(len(samples))
        nodes = np.ones((len(self.leaves), len(samples)), np.intp)
        for _ in range(DEPTH):
            values = samples[sample_idx, self.features[tree_idx, nodes]]
            nodes = 2 * nodes + (values > self.thresholds[tree_idx, nodes])
        return self.base + self.leaves[tree_idx, nodes - 2**DEPTH].sum(axis=0)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with an isotonic curve (`knots`, `rates`) mapping log-odds to probabilities."""

    trees: BoostedTrees
    knots: np.ndarray
    rates: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.log_odds(samples), self.knots, self.rates)


def fit_trees(samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    base_score = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    log_odds = np.full(len(labels), base_score)
    sample_idx = np.arange(len(labels))
    features, split_bins = np.zeros((2, TREES, 2**DEPTH), np.intp)
    leaves = np.zeros((TREES, 2**DEPTH))
    for tree in range(TREES):
        predicted = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.ones(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(DEPTH):
            level = tree, slice(num_nodes, 2 * num_nodes)
            splits = _find_best_splits(
                bins, nodes - num_nodes, num_nodes, residuals, hessians
            )
            features[level], split_bins[level] = splits
            goes_right = (
                bins[sample_idx, features[tree, nodes]] > split_bins[tree, nodes]
            )
            nodes = 2 * nodes + goes_right
        leaf_idx = nodes - 2**DEPTH
        residual_sums, hessian_sums = (
            np.bincount(leaf_idx, values, 2**DEPTH) for values in (residuals, hessians)
        )
        leaves[tree] = LEARNING_RATE * residual_sums / (hessian_sums + LEAF_L2_PENALTY)
        log_odds += leaves[tree, leaf_idx]
    return BoostedTrees(base_score, features, bin_edges[features, split_bins], leaves)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    Each pool yields one knot at its mean score, so that interpolation preserves the score order.
    """
    values, groups, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools = []
    for pool in np.column_stack([counts, np.bincount(groups, labels), values * counts]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positives, score_sums = np.array(pools or [(1.0, 0.0, 0.0)]).T
    return score_sums / sizes, positives / sizes


def fit_calibrated_trees(samples: np.ndarray, labels: np.ndarray) -> CalibratedTrees:
    """Fit trees on all samples and calibrate them on out-of-fold predictions.

    If only one class is present, it is predicted with certainty. With no samples, the probability
    is 0.
    """
    out_of_fold_scores = np.zeros(len(labels))
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        holdout = folds == fold
        out_of_fold_scores[holdout] = fit_trees(
            samples[~holdout], labels[~holdout]
        ).log_odds(samples[holdout])
    return CalibratedTrees(
        fit_trees(samples, labels), *fit_isotonic(out_of_fold_scores, labels)
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return `NUM_BINS` sorted edges at midpoints between distinct values. The last is infinity."""
    values = np.unique(column)
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, NUM_BINS).round().astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    num_features = bins.shape[1]
    flat_idx = (
        (nodes[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
    ).ravel()

    def compute_split_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_idx,
            np.repeat(values, num_features),
            num_nodes * num_features * NUM_BINS,
        )
        left_sums = histogram.reshape(num_nodes, num_features, NUM_BINS).cumsum(axis=2)
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    gains = (
        compute_split_sums(residuals) ** 2
        / (compute_split_sums(hessians) + LEAF_L2_PENALTY)
    ).sum(0)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)
