"""A linear-chain conditional random field with binary labels, 0 and 1 (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array, with their ``lengths`` passed separately. With binary labels, each message
is a scalar: the log odds of label 1.
"""

from dataclasses import dataclass

import numpy as np

from assayline.llm.fitting import minimize, sigmoid
from assayline.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class LinearChainCrf:
    """Emission weights for the previous, current and next position's features, and label transition weights."""

    emissions: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its entire sequence."""
        return sigmoid(sum(self.messages(features, lengths)))

    def messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unary score, forward message and backward message at each position, as log odds."""
        prev_scores, unary, next_scores = self.emissions @ features.T
        non_initial = _non_initial_positions(lengths)
        unary[non_initial] += prev_scores[non_initial - 1]
        unary[non_initial - 1] += next_scores[non_initial]
        backward = _forward_messages(unary[::-1], lengths[::-1], self.transitions.T)[
            ::-1
        ]
        return unary, _forward_messages(unary, lengths, self.transitions), backward


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> LinearChainCrf:
    """Fit a CRF by penalised maximum likelihood. All weights are zero if there are no sequences."""
    num_weights = 3 * features.shape[1] + 4
    return _unpack_weights(
        minimize(
            lambda weights: crf_loss(
                _unpack_weights(weights), features, labels, lengths
            ),
            num_weights,
            penalty,
        )
    )


def crf_loss(
    model: LinearChainCrf, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood of the labels and its gradient (emissions first, then transitions)."""
    unary, forward, backward = model.messages(features, lengths)
    non_initial = _non_initial_positions(lengths)
    transitions = model.transitions.ravel()
    left = (unary + forward)[non_initial - 1]
    right = (unary + backward)[non_initial]
    final_log_norms = np.logaddexp(
        0, (unary + forward)[lengths_to_offsets(lengths)[1:] - 1]
    )
    log_partition = (
        np.logaddexp(transitions[0], left + transitions[2]).sum()
        + final_log_norms.sum()
    )

    pairwise = (
        np.stack([np.zeros(len(non_initial)), right, left, left + right])
        + transitions[:, None]
    )
    pairwise = np.exp(pairwise - pairwise.max(axis=0))
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    errors = np.zeros((3, len(labels)))
    errors[1] = sigmoid(unary + forward + backward) - labels
    errors[0, non_initial - 1], errors[2, non_initial] = (
        errors[1, non_initial],
        errors[1, non_initial - 1],
    )
    gradient = np.concatenate(
        [
            (errors @ features).ravel(),
            (pairwise / pairwise.sum(axis=0)).sum(axis=1) - transition_counts,
        ]
    )
    return log_partition - unary @ labels - transitions @ transition_counts, gradient


def _unpack_weights(weights: np.ndarray) -> LinearChainCrf:
    return LinearChainCrf(weights[:-4].reshape(3, -1), weights[-4:].reshape(2, 2))


def _non_initial_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the positions that have a predecessor in their sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.delete(np.arange(offsets[-1]), offsets[:-1])


def _forward_messages(
    unary: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position, vectorizing each step across all sequences."""
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    messages = np.zeros(len(unary))
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    for step, count in enumerate(active_counts):
        positions = starts[:count] + step
        log_odds = unary[positions] + messages[positions]
        zero_scores, one_scores = np.logaddexp(
            transitions[0, :, None], transitions[1, :, None] + log_odds
        )
        messages[positions + 1] = one_scores - zero_scores
    return messages
