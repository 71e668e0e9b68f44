"""Linear-chain conditional random field (CRF) with binary labels (good/bad), vectorised across chains.

The score of a label sequence is the sum of the unary potentials of its good lines, plus a coupling term for each
adjacent pair with the same label. A line's potential is linear in the features of the current, previous and next line.

Labels are only available per document, so line labels are latent. Training maximises the likelihood that a line
sampled in proportion to its length has its document's label, which matches how documents are scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallydock.llm.arrays import sizes_to_offsets, sum_segments

# Prior means: a line is likely to be good and likely to have the same label as its neighbours.
_PRIOR_BIAS, _PRIOR_COUPLING = 2.0, 1.0

# Gaussian prior precision. Neighbour weights are regularised more strongly so that a line's own features dominate.
_OWN_PENALTY, _NEIGHBOUR_PENALTY = 0.05, 2.0

# Assumed fraction of mislabelled documents, which makes the fit robust to a few outliers.
_LABEL_NOISE = 0.002

_MOST_STEPS, _LEAST_GAIN, _NUDGE = 60, 1e-4, 1e-4


class Chains(NamedTuple):
    """A batch of documents: per-line ``features`` and ``lengths``, and per-document line ``counts``."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def inputs(self) -> np.ndarray:
        """Build the design matrix: an intercept, then current, previous and next line features (zero-padded)."""
        offsets = sizes_to_offsets(self.counts[self.counts > 0])
        prev_features = np.roll(self.features, 1, axis=0)
        next_features = np.roll(self.features, -1, axis=0)
        prev_features[offsets[:-1]], next_features[offsets[1:] - 1] = 0, 0
        return np.column_stack(
            [np.ones(len(self.features)), self.features, prev_features, next_features]
        )

    def shares(self) -> np.ndarray:
        """Return each line's length as a fraction of its document's length."""
        return self.lengths / np.repeat(self.totals(self.lengths), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return sum_segments(values, sizes_to_offsets(self.counts))


class ChainModel(NamedTuple):
    """CRF parameters: the unary feature ``weights`` and the pairwise ``coupling`` between adjacent lines."""

    weights: np.ndarray
    coupling: float

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each line is good, given its whole document."""
        return forward_backward(
            chains.inputs() @ self.weights, self.coupling, chains.counts
        )[0]

    @classmethod
    def fitted(cls, chains: Chains, labels: np.ndarray) -> ChainModel:
        """Fit a model to document labels, from 0 (bad) to 1 (good), using Fisher scoring with step halving."""
        inputs = chains.inputs()
        line_weights = chains.shares()
        n_features = chains.features.shape[1]
        prior = np.concatenate(
            [[_PRIOR_BIAS], np.zeros(3 * n_features), [_PRIOR_COUPLING]]
        )
        penalty = np.repeat(
            [_OWN_PENALTY, _NEIGHBOUR_PENALTY], [1 + n_features, 2 * n_features + 1]
        )

        def compute_loss_and_probs(params: np.ndarray) -> tuple[float, np.ndarray]:
            p_good, _ = forward_backward(
                inputs @ params[:-1], params[-1], chains.counts
            )
            probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chains.totals(
                line_weights * p_good
            )
            log_likelihood = labels @ np.log(probs) + (1 - labels) @ np.log1p(-probs)
            return penalty @ (params - prior) ** 2 / 2 - log_likelihood, probs

        def compute_jacobian(params: np.ndarray) -> np.ndarray:
            """Compute the derivative of each document score with respect to each parameter.

            Each derivative is a covariance, so it can also be obtained from the change in the marginals when the
            potentials are perturbed by the line weights (Domke, 2010). Two extra passes give the full Jacobian.
            """
            potentials = inputs @ params[:-1]
            coupling = params[-1]
            plus, minus = (
                forward_backward(
                    potentials + eps * line_weights, coupling, chains.counts
                )
                for eps in (_NUDGE, -_NUDGE)
            )
            d_good, d_agree = (
                (np.array(plus) - np.array(minus))
                * (1 - 2 * _LABEL_NOISE)
                / (2 * _NUDGE)
            )
            return np.column_stack(
                [chains.totals(inputs * d_good[:, None]), chains.totals(d_agree)]
            )

        params, (loss, probs) = prior, compute_loss_and_probs(prior)
        for _ in range(_MOST_STEPS):
            jacobian = compute_jacobian(params)
            variance = probs * (1 - probs)
            gradient = jacobian.T @ ((probs - labels) / variance) + penalty * (
                params - prior
            )
            step = np.linalg.solve(
                jacobian.T @ (jacobian / variance[:, None]) + np.diag(penalty), gradient
            )
            while (trial := compute_loss_and_probs(params - step))[0] > loss:
                step /= 2
            params, improvement, (loss, probs) = params - step, loss - trial[0], trial
            if improvement <= _LEAST_GAIN * loss:
                break
        return cls(params[:-1], float(params[-1]))


def forward_backward(
    potentials: np.ndarray, coupling: float, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good, and of having the next line's label (0 for a last line).

    With binary labels, a message is a single log-odds value. Each step advances all chains that are long enough.
    """
    offsets = sizes_to_offsets(counts[counts > 0])
    longest_first = np.argsort(-np.diff(offsets))
    first_lines = offsets[:-1][longest_first]
    last_lines = offsets[1:][longest_first] - 1
    # The second half of these arrays holds the backward pass.
    unary = np.tile(potentials, 2)
    messages = np.zeros(2 * len(potentials))
    positions = np.column_stack([first_lines, last_lines + len(potentials)])
    direction = np.array([1, -1])
    for n_active in np.searchsorted(
        first_lines - last_lines, -np.arange(counts.max(initial=1) - 1)
    ):
        positions = positions[:n_active]
        log_odds = unary[positions] + messages[positions]
        positions = positions + direction
        messages[positions] = np.logaddexp(log_odds + coupling, 0) - np.logaddexp(
            log_odds, coupling
        )

    forward, backward = np.split(unary + messages, 2)
    p_agree = np.zeros(len(potentials))
    left, right = forward[:-1], backward[1:]
    p_agree[:-1] = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    p_agree[last_lines] = 0
    return _sigmoid(forward + backward - potentials), p_agree


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
