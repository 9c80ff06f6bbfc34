"""A two-state linear-chain conditional random field (CRF), vectorised over many sequences.

A label sequence scores `features @ weights` for each item labelled 1, plus `coupling` for each adjacent
pair with the same label. With two states, each forward or backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from lectern.llm.arrays import positions_in_sequences, start_offsets
from lectern.llm.fitting import minimise_lbfgs, sigmoid


def _forward(emissions: np.ndarray, lengths: np.ndarray, coupling: float) -> np.ndarray:
    """Return each item's log-odds given only itself and preceding items, for all sequences at once."""
    longest_first = np.argsort(-lengths)
    starts = start_offsets(lengths)[longest_first]
    log_odds = emissions.copy()
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    for step, n_active in enumerate(active_counts.tolist(), 1):
        indices = starts[:n_active] + step
        previous = log_odds[indices - 1]
        log_odds[indices] += np.logaddexp(0, previous + coupling) - np.logaddexp(
            coupling, previous
        )
    return log_odds


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    return (
        _forward(emissions, lengths, coupling),
        _forward(emissions[::-1], lengths[::-1], coupling)[::-1],
    )


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    coupling: float

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's probability of label 1, given `features @ weights` for concatenated sequences."""
        forward, backward = _forward_backward(emissions, lengths, self.coupling)
        return sigmoid(forward + backward - emissions)


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient at `parameters`, which holds the weights followed by the coupling."""
    emissions = features @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = _forward_backward(emissions, lengths, coupling)
    right_indices = np.flatnonzero(positions_in_sequences(lengths))
    left = forward[right_indices - 1]
    right = backward[right_indices]
    last_indices = (np.cumsum(lengths) - 1)[lengths > 0]
    log_partition = (
        np.logaddexp(coupling, left).sum()
        + np.logaddexp(0, forward[last_indices]).sum()
    )

    agreements = (labels[right_indices] == labels[right_indices - 1]).sum()
    expected_agreements = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    ).sum()
    weight_gradient = (sigmoid(forward + backward - emissions) - labels) @ features
    loss = log_partition - emissions @ labels - coupling * agreements
    return loss, np.append(weight_gradient, expected_agreements - agreements)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood. With no training data, every marginal is 0.5."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, features, labels, lengths)
        return (
            loss + l2_penalty / 2 * parameters @ parameters,
            gradient + l2_penalty * parameters,
        )

    solution = minimise_lbfgs(
        objective, np.zeros(features.shape[1] + 1), tolerance=1e-5
    )
    return LinearChainCRF(solution[:-1], float(solution[-1]))
