"""A binary linear-chain conditional random field (CRF) over hashed token features.

All texts in a batch are concatenated into one sequence, with transitions reset at text boundaries.
Message passing uses a vectorized pairwise scan, which avoids a Python loop over tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 20

_START_STATE = 2
_MAX_LOG_ODDS = 30

# The untrained model assumes that tag 1 is rare.
_INITIAL_LOG_ODDS = -3


class TokenSequence(NamedTuple):
    """Feature ids indexed by ``[template, token]``, and a mask of each text's first token."""

    features: np.ndarray
    is_start: np.ndarray


class Crf(NamedTuple):
    """``weights`` score tag 1. The third row of ``transitions[prev, tag]`` is the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequence: TokenSequence) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole text."""
        return self.pair_marginals(sequence)[:, 1].sum(axis=0)

    def pair_marginals(self, sequence: TokenSequence) -> np.ndarray:
        """Compute pairwise marginals, indexed by ``[prev, tag, token]``, with forward-backward."""
        log_odds = self.weights[sequence.features].sum(axis=0, dtype=np.float64)
        exp_trans = np.exp(self.transitions)[:, :, None]
        potentials = np.where(
            sequence.is_start, exp_trans[_START_STATE], exp_trans[:_START_STATE]
        )
        potentials[:, 1] *= np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        forward = _forward_messages(potentials)
        backward = _forward_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
        potentials *= forward[:, None] * backward
        return potentials / potentials.sum(axis=(0, 1))


def fit_crf(
    batches: Sequence[tuple[TokenSequence, np.ndarray]],
    n_steps: int,
    learning_rate: float = 0.5,
) -> Crf:
    """Fit a CRF by maximum likelihood with AdaGrad, cycling through the batches one per step."""
    model = Crf(
        np.zeros(2**FEATURE_BITS, np.float32), np.tile([0.0, _INITIAL_LOG_ODDS], (3, 1))
    )
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones((3, 2))
    uniques = [
        np.unique(seq.features.ravel(), return_inverse=True) for seq, _ in batches
    ]
    for step in range(n_steps if batches else 0):
        (seq, tags), (active, inverse) = (
            batches[step % len(batches)],
            uniques[step % len(batches)],
        )
        residuals = -model.pair_marginals(seq)
        residuals[np.roll(tags, 1), tags, np.arange(len(tags))] += 1

        gradient = np.bincount(
            inverse, np.tile(residuals[:, 1].sum(axis=0), len(seq.features))
        )
        weight_sq_grads[active] += gradient**2
        model.weights[active] += (
            learning_rate * gradient / np.sqrt(weight_sq_grads[active])
        )

        start_grad = residuals[:, :, seq.is_start].sum(axis=2)
        gradient = np.vstack(
            [residuals.sum(axis=2) - start_grad, start_grad.sum(axis=0)]
        )
        transition_sq_grads += gradient**2
        model.transitions[:] += learning_rate * gradient / np.sqrt(transition_sq_grads)
    return model


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute messages: ``[:, t]`` is a row of ones times ``potentials[:, :, :t]``, up to scale.

    Multiplying adjacent matrices and recursing gives the messages at even positions. Each odd
    position then takes one more multiplication.
    """
    n_steps = potentials.shape[2]
    messages = np.ones((2, n_steps))
    if n_steps > 1:
        n_pairs = n_steps // 2
        even = potentials[:, :, 0::2]
        odd = potentials[:, :, 1::2]
        left = even[:, :, :n_pairs]
        products = even.copy()
        products[:, :, :n_pairs] = left[:, :1] * odd[0] + left[:, 1:] * odd[1]
        products /= products.sum(axis=(0, 1))
        messages[:, 0::2] = even_messages = _forward_messages(products)
        odd_messages = (
            even_messages[0, :n_pairs] * left[0] + even_messages[1, :n_pairs] * left[1]
        )
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages
