"""Batched training and inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from airprox.llm.arrays import sizes_to_offsets, concat_ranges

LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences with sparse features.

    `token` indexes a vocabulary of size `kinds`. Vocabulary entry `owner[i]` has feature `feature[i]`.
    """

    lengths: np.ndarray
    token: np.ndarray
    kinds: int
    owner: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with emission scores `weights[label, feature]` and transition scores `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        num_labels: int,
        num_features: int,
        epochs: int,
    ) -> Crf:
        """Maximise the conditional likelihood of each batch's labels with AdaGrad."""
        model = cls(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in parameters]
        for sequences, labels in list(batches) * epochs:
            for param, accumulator, grad in zip(
                parameters, accumulators, model.gradients(sequences, labels)
            ):
                grad -= WEIGHT_DECAY * param
                accumulator += grad**2
                param += LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal label probabilities given its full sequence."""
        _, forward, backward = self._forward_backward(sequences)
        return _normalise_rows(forward * backward)

    def gradients(
        self, sequences: TokenSequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) for the weights and transitions."""
        num_labels, num_features = self.weights.shape
        emission, forward, backward = self._forward_backward(sequences)
        observed = np.eye(num_labels)[labels]
        residuals = (observed - _normalise_rows(forward * backward)).T
        vocab_residuals = (
            np.bincount(sequences.token, residual, sequences.kinds)
            for residual in residuals
        )
        weight_grads = [
            np.bincount(sequences.feature, residual[sequences.owner], num_features)
            for residual in vocab_residuals
        ]

        next_idx = np.flatnonzero(concat_ranges(0, sequences.lengths))
        prev_message = forward[next_idx - 1]
        next_message = (emission * backward)[next_idx]
        transition_factors = np.exp(self.transitions)
        expected = transition_factors * (
            (
                prev_message
                / ((prev_message @ transition_factors) * next_message).sum(
                    axis=1, keepdims=True
                )
            ).T
            @ next_message
        )
        return (
            np.array(weight_grads, np.float32),
            observed[next_idx - 1].T @ observed[next_idx] - expected,
        )

    def _forward_backward(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's emission factors and forward and backward messages, each up to a scale factor."""
        scores = np.stack(
            [
                np.bincount(sequences.owner, row[sequences.feature], sequences.kinds)
                for row in self.weights
            ],
            1,
        )
        emission = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
            sequences.token, axis=0
        )

        # Pack tokens in time-major order, longest sequence first, so that each time step is one contiguous slice.
        position = concat_ranges(0, sequences.lengths)
        step_offsets = sizes_to_offsets(np.bincount(position))
        packed_idx = step_offsets[position] + np.repeat(
            np.argsort(np.argsort(-sequences.lengths)), sequences.lengths
        )
        packed_emission = np.empty_like(emission)
        packed_emission[packed_idx] = emission
        offsets = step_offsets.tolist()
        transition_steps = range(len(step_offsets) - 2)

        def get_transition_slices(step: int) -> tuple[slice, slice]:
            prev_start, start, stop = offsets[step : step + 3]
            return slice(prev_start, prev_start + stop - start), slice(start, stop)

        transition_factors = np.exp(self.transitions)
        ones = np.ones((len(self.transitions), 1))
        forward = packed_emission.copy()
        backward = np.ones_like(packed_emission)
        for prev_slice, next_slice in map(get_transition_slices, transition_steps):
            message = (
                forward[prev_slice].dot(transition_factors)
                * packed_emission[next_slice]
            )
            forward[next_slice] = message / message.dot(ones)
        for prev_slice, next_slice in map(
            get_transition_slices, reversed(transition_steps)
        ):
            message = (backward[next_slice] * packed_emission[next_slice]).dot(
                transition_factors.T
            )
            backward[prev_slice] = message / message.dot(ones)
        return (
            emission,
            forward.take(packed_idx, axis=0),
            backward.take(packed_idx, axis=0),
        )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.dot(np.ones((rows.shape[1], 1)))
