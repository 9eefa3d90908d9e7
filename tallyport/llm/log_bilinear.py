"""A log-bilinear language model (Mnih and Teh, 2012) with a two-level hierarchical softmax.

The predicted vector is the position-weighted sum of the context embeddings. The model predicts a
token's class and then its index within that class, each with probability proportional to
``prior * exp(predicted . embedding)``. Training uses noise-contrastive estimation (NCE) with noise
sampled from the prior, so it needs no normalization; scoring normalizes both levels exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from tallyport.llm.buffers import lengths_to_offsets

# Growing the minibatch size between these bounds stabilizes training like learning rate decay.
_INITIAL_STEP_EXAMPLES = 1024
_MAX_STEP_EXAMPLES = 8192

# Up to this many duplicates are merged into one weighted example and share their noise samples.
_MAX_EXAMPLE_WEIGHT = 8

_NOISE_QUANTILES = 2**14
_MAX_SCORE = 30


class LogBilinear:
    """Model architecture for ``len(priors)`` tokens, in up to ``width`` classes of size ``width``.

    Parameters are stacked in one matrix: output embeddings, input embeddings, position weights.
    Softmax group 0 selects the class and group ``1 + c`` selects within class c; each has ``width``
    outputs. A predicted vector always ends in 1, so an output's last component is its bias.

    Each example is packed into an integer whose digits are the target token followed by its
    context. Sorting examples therefore makes duplicates adjacent and groups them by class.
    """

    def __init__(self, priors: np.ndarray, width: int, dimensions: int, context: int):
        self.width = width
        self.dimensions = dimensions
        self.context = context
        self._digits = (width**2,) * (1 + context)
        priors_by_class = np.pad(priors, (0, width**2 - len(priors))).reshape(
            width, width
        )
        masses = np.vstack([priors_by_class.sum(axis=1), priors_by_class])
        self._priors = masses / np.maximum(masses.sum(axis=1, keepdims=True), 1e-300)

    def examples(
        self, tokens: np.ndarray, contexts: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Pack each token and its preceding context tokens, nearest first, into one integer."""
        return np.ravel_multi_index([tokens, *contexts], self._digits)

    def initial_weights(self) -> np.ndarray:
        """Return initial weights that predict each token's prior regardless of context."""
        shape = (self._priors.size + self.width**2 + self.context, self.dimensions)
        weights = np.random.default_rng(0).normal(0, 0.1, shape).astype(np.float32)
        outputs, _, pos_weights = self._split(weights)
        outputs[:], pos_weights[:] = 0, 1
        return weights

    def train(
        self,
        weights: np.ndarray,
        batches: Iterable[np.ndarray],
        n_noise: int,
        learning_rate: float,
    ) -> int:
        """Update ``weights`` in place using NCE and AdaGrad. Return the number of examples seen."""
        quantiles = (np.arange(_NOISE_QUANTILES) + 0.5) / _NOISE_QUANTILES
        noise_table = np.array(
            [np.searchsorted(row.cumsum(), quantiles) for row in self._priors]
        )
        noise_table = noise_table.astype(np.int16)
        sq_grads, n_seen = np.ones_like(weights), 0.0
        for examples, counts in _iter_growing_minibatches(batches):
            rng = np.random.default_rng([int(n_seen), int(examples[-1])])
            noise_indices = rng.integers(
                _NOISE_QUANTILES, size=(2, n_noise, len(examples))
            )
            tokens, *contexts = np.unravel_index(examples, self._digits)
            targets = np.array(np.divmod(tokens, self.width))
            noise_indices[1] += (1 + targets[0]) * _NOISE_QUANTILES
            candidates = np.hstack([targets[:, None], noise_table.take(noise_indices)])
            gradient = self._gradient(weights, np.array(contexts), candidates, counts)
            sq_grads += gradient**2
            weights += np.float32(learning_rate) * gradient / np.sqrt(sq_grads)
            n_seen += float(counts.sum())
        return round(n_seen)

    def log_gains(self, weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """Return the natural log ratio of each token's normalized probability to its prior."""
        outputs, inputs, pos_weights = self._split(weights)
        priors = self._priors.astype(np.float32)
        unique_examples, inverse = np.unique(examples, return_inverse=True)
        gains = np.zeros(len(unique_examples))
        for start in range(0, len(unique_examples), _MAX_STEP_EXAMPLES):
            chunk = slice(start, start + _MAX_STEP_EXAMPLES)
            tokens, *contexts = np.unravel_index(unique_examples[chunk], self._digits)
            targets = np.divmod(tokens, self.width)
            predicted = _predict(inputs.take(contexts, axis=0), pos_weights)
            for level, group, rows in _iter_softmax_groups(targets[0]):
                scores = np.minimum(predicted[rows] @ outputs[group].T, _MAX_SCORE)
                target_scores = scores[np.arange(len(scores)), targets[level][rows]]
                gains[chunk][rows] += target_scores - np.log(
                    np.exp(scores, out=scores) @ priors[group]
                )
        return gains[inverse]

    def _split(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        outputs, inputs, pos_weights = np.split(
            weights, [self._priors.size, -self.context]
        )
        return outputs.reshape(-1, self.width, self.dimensions), inputs, pos_weights

    def _gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        candidates: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Compute the NCE gradient. ``candidates[level, 0]`` holds the targets; the rest is noise.

        The noise distribution is the prior, so a sample is real with odds ``exp(score) / n_noise``.
        """
        outputs, inputs, pos_weights = self._split(weights)
        embeddings = inputs.take(contexts, axis=0)
        groups = list(_iter_softmax_groups(candidates[0, 0]))
        predicted = _predict(embeddings, pos_weights)
        scores = np.empty((2, len(counts), self.width), np.float32)
        for level, group, rows in groups:
            np.matmul(predicted[rows], outputs[group].T, out=scores[level, rows])

        indices = candidates + np.arange(0, scores.size, self.width).reshape(2, 1, -1)
        odds = np.exp(np.minimum(scores.take(indices), _MAX_SCORE))
        residuals = -odds / (odds + (candidates.shape[1] - 1))
        residuals[:, 0] += 1
        score_grad = np.zeros_like(scores)
        np.add.at(score_grad.reshape(-1), indices.ravel(), (residuals * counts).ravel())

        gradient = np.zeros_like(weights)
        pred_grad = np.zeros_like(predicted)
        output_grad, input_grad, pos_grad = self._split(gradient)
        for level, group, rows in groups:
            output_grad[group] = score_grad[level, rows].T @ predicted[rows]
            pred_grad[rows] += score_grad[level, rows] @ outputs[group]
        pred_grad[:, -1] = 0
        pos_grad[:] = np.einsum("ctd,td->cd", embeddings, pred_grad)
        indices = contexts[:, :, None] * self.dimensions + np.arange(self.dimensions)
        np.add.at(
            input_grad.reshape(-1),
            indices.ravel(),
            (pos_weights[:, None] * pred_grad).ravel(),
        )
        return gradient


def _predict(embeddings: np.ndarray, pos_weights: np.ndarray) -> np.ndarray:
    predicted = np.einsum("ctd,cd->td", embeddings, pos_weights)
    predicted[:, -1] = 1
    return predicted


def _iter_softmax_groups(classes: np.ndarray) -> Iterator[tuple[int, int, slice]]:
    """Yield each softmax group's level, index and row slice. Examples must be sorted by class."""
    yield 0, 0, slice(None)
    for class_id, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
    ):
        if start < end:
            yield 1, 1 + class_id, slice(start, end)


def _iter_growing_minibatches(
    batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted examples and counts, split round-robin so minibatches have a similar mix."""
    minibatch_size = _INITIAL_STEP_EXAMPLES
    for batch in batches:
        unique_examples, counts = np.unique(batch, return_counts=True)
        n_copies = -(-counts // _MAX_EXAMPLE_WEIGHT)
        examples = np.repeat(unique_examples, n_copies)
        counts = np.repeat(counts / n_copies, n_copies).astype(np.float32)
        n_steps = -(-len(examples) // minibatch_size)
        for step in range(n_steps):
            yield examples[step::n_steps], counts[step::n_steps]
        minibatch_size = min(8 * minibatch_size, _MAX_STEP_EXAMPLES)
