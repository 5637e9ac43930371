"""A bidirectional LSTM in NumPy for sequence labelling over ragged arrays."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets, concat_ranges

_STEP_SIZE, _WEIGHT_DECAY = 0.015, 0.02


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _time_steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward element indices for each time step, longest sequences first."""
    lengths = np.diff(offsets)
    batch_sizes = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1]
    seq_idx = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    indices = np.stack([offsets[seq_idx] + step, offsets[seq_idx + 1] - 1 - step])
    return (
        indices[:, start:stop]
        for start, stop in pairwise(counts_to_offsets(batch_sizes).tolist())
    )


class _Step(NamedTuple):
    """Forward-pass state for one time step. Each array has a leading direction axis of size two."""

    read: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return np.moveaxis(gates.reshape(*gates.shape[:2], 4, -1), 2, 0)


class BiLstm(NamedTuple):
    """Weights of the dense input layer, both recurrent directions and the output layer.

    Features must include a constant column of ones, which acts as the bias for the dense layer and, in turn, the output.
    """

    dense: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    from_context: np.ndarray
    from_element: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, n_dense: int, n_hidden: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Initialise a model with small random weights and a forget gate bias of 1."""
        shapes = [
            (n_features, n_dense),
            (2, n_dense + n_hidden, 4 * n_hidden),
            (2, n_hidden, 1),
            (n_dense,),
        ]
        dense, recurrent, *output = (
            rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes
        )
        return cls(
            dense,
            recurrent,
            np.tile(np.repeat(np.float32([0, 1, 0, 0]), n_hidden), (2, 1, 1)),
            *output
        )

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Embed each element independently with the dense layer and a ReLU."""
        return np.maximum(features @ self.dense, 0)

    def _run(self, embedded: np.ndarray, offsets: np.ndarray) -> Iterator[_Step]:
        hidden = cell = np.zeros(
            (2, len(offsets), self.from_context.shape[1]), embedded.dtype
        )
        for indices in _time_steps(offsets):
            prev_cell = cell[:, : indices.shape[1]]
            inputs = np.concatenate(
                [embedded[indices], hidden[:, : indices.shape[1]]], axis=2
            )
            gates = _sigmoid(inputs @ self.recurrent + self.gate_bias)
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            cell_tanh = np.tanh(cell)
            hidden = output_gate * cell_tanh
            yield _Step(indices, inputs, gates, prev_cell, cell_tanh, hidden)

    def _output(
        self, embedded: np.ndarray, steps: Iterator[_Step] | list[_Step]
    ) -> np.ndarray:
        context = np.zeros((2, len(embedded)), embedded.dtype)
        for step in steps:
            context[[[0], [1]], step.read] = (step.hidden @ self.from_context)[..., 0]
        return embedded @ self.from_element + context.sum(axis=0)

    def log_odds(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the logit of each element's label, conditioned on its entire sequence."""
        return self._output(embedded, self._run(embedded, offsets))

    def slopes(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradients of the mean cross-entropy loss by back-propagation through time."""
        embedded = self.embed(features)
        steps = list(self._run(embedded, offsets))
        d_logits = (_sigmoid(self._output(embedded, steps)) - labels) / len(labels)
        grads = BiLstm(*map(np.zeros_like, self))
        d_embedded_by_direction = np.zeros((2, *embedded.shape), embedded.dtype)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(offsets), self.from_context.shape[1]), embedded.dtype
        )
        for step in reversed(steps):
            batch_size = step.read.shape[1]
            d_step_logits = d_logits[step.read][..., None]
            input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
            d_hidden = (
                d_hidden_next[:, :batch_size] + d_step_logits * self.from_context.mT
            )
            d_cell = d_cell_next[:, :batch_size] + d_hidden * output_gate * (
                1 - step.squashed**2
            )
            d_gates = [
                d_cell * (2 * candidate - 1),
                d_cell * step.cell_before,
                d_hidden * step.squashed,
            ]
            d_preactivation = (
                np.concatenate([*d_gates, 2 * d_cell * input_gate], axis=2)
                * step.gates
                * (1 - step.gates)
            )
            grads.from_context[:] += step.hidden.mT @ d_step_logits
            grads.recurrent[:] += step.inputs.mT @ d_preactivation
            grads.gate_bias[:] += d_preactivation.sum(axis=1, keepdims=True)
            d_inputs = d_preactivation @ self.recurrent.mT
            d_embedded_by_direction[[[0], [1]], step.read] = d_inputs[
                ..., : embedded.shape[1]
            ]
            d_hidden_next[:, :batch_size], d_cell_next[:, :batch_size] = (
                d_inputs[..., embedded.shape[1] :],
                d_cell * forget_gate,
            )
        d_embedded = d_embedded_by_direction.sum(axis=0) + np.outer(
            d_logits, self.from_element
        )
        return grads._replace(
            dense=features.T @ (d_embedded * (embedded > 0)),
            from_element=embedded.T @ d_logits,
        )

    def fit(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], n_steps: int
    ) -> None:
        """Train in place on ``(features, offsets, labels)`` batches using AdamW with learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            learning_rate = _STEP_SIZE * min(1, 2 * (1 - step / (n_steps + 1)))
            for weights, grad, m, v in zip(
                self,
                self.slopes(*next(batches)),
                first_moments,
                second_moments,
                strict=True,
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
