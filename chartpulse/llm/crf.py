"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are concatenated into flat arrays and delimited by `offsets`. The forward and backward
passes are prefix products of 2 x 2 matrices, computed by recursive doubling, so a sequence of a
million items takes twenty vectorised steps.
"""

from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF whose `weights` map an item's features to its log-odds for label 1.

    `transitions[a, b]` is the score for a transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1. Sequences must be non-empty."""
        return self.pair_marginals(features, offsets)[:, 1].sum(axis=0)

    def pair_marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pairwise marginals, where `[a, b, i]` is P(label[i - 1] = a, label[i] = b)."""
        odds = np.exp(np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        potentials = np.repeat(np.exp(self.transitions)[:, :, None], len(odds), axis=2)
        # A matrix with identical rows ignores the previous label, keeping sequences independent.
        potentials[:, :, offsets[:-1]] = 1.0
        potentials[:, 1] *= odds
        max_length = int(np.diff(offsets).max())
        forward, backward = np.ones((2, 2, len(odds)))
        forward[:, 1:] = _compute_prefix_products(potentials, max_length).sum(axis=0)[
            :, :-1
        ]
        reversed_potentials = potentials.transpose(1, 0, 2)[:, :, ::-1]
        backward[:, :-1] = _compute_prefix_products(
            reversed_potentials, max_length
        ).sum(axis=0)[:, ::-1][:, 1:]
        joint = forward[:, None] * potentials * backward[None]
        return joint / joint.sum(axis=(0, 1))


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
    iterations: int = 60,
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional log-likelihood by resilient propagation (Rprop)."""
    has_previous = np.ones(len(labels), bool)
    has_previous[offsets[:-1]] = False
    observed_transitions = np.bincount(
        (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    params = np.zeros(features.shape[1] + 4)
    step_sizes = np.full(len(params), 0.1)
    last_direction = np.zeros(len(params))
    for _ in range(iterations):
        pair_probs = build_model(params).pair_marginals(features, offsets)
        weight_grad = (labels - pair_probs[:, 1].sum(axis=0)) @ features
        transition_grad = observed_transitions - (pair_probs @ has_previous).ravel()
        direction = np.sign(
            np.concatenate([weight_grad, transition_grad]) - l2_penalty * params
        )
        agreement = direction * last_direction
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        last_direction = direction * (agreement >= 0)
        params = params + step_sizes * last_direction
    return build_model(params)


def _compute_prefix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Compute running products over a window of at least `min_window`, normalised to sum to 1."""
    products = matrices / matrices.sum(axis=(0, 1))
    span = 1
    while span < min_window:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products
