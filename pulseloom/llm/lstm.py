"""A bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are packed without padding. Time step ``t`` processes the ``t``-th element of every
sequence that is long enough, so one long sequence adds no cost for the rest of the batch.
"""

from itertools import pairwise

import numpy as np

from pulseloom.llm.adam import Adam, Weights
from pulseloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_DIRECTIONS = ("forward", "backward")


def init_weights(inputs: int, hidden: int, rng: np.random.Generator) -> Weights:
    weights = {"output": rng.normal(0, 0.1, 2 * hidden), "output_bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = rng.normal(0, 0.05, (inputs, 4 * hidden))
        weights[f"{direction}_recurrent"] = rng.normal(0, 0.05, (hidden, 4 * hidden))
        weights[f"{direction}_bias"] = np.zeros(4 * hidden)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _DirectionalPass:
    """A single-direction pass over a batch. Arrays are sorted by step, longest sequence first."""

    def __init__(
        self, weights: Weights, direction: str, inputs: np.ndarray, lengths: np.ndarray
    ):
        sequence_ids, time_steps = lengths_to_segment_ids(lengths), concat_ranges(
            np.zeros_like(lengths), lengths
        )
        if direction == "backward":
            time_steps = lengths[sequence_ids] - 1 - time_steps
        self._order = np.lexsort((sequence_ids, -lengths[sequence_ids], time_steps))
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(time_steps)))
        ]
        self._direction, self._inputs = direction, inputs[self._order]
        self._recurrent = weights[f"{direction}_recurrent"]

        hidden_size = len(self._recurrent)
        preactivations = (
            self._inputs @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
        )
        self._gates = preactivations.reshape(len(preactivations), 4, hidden_size)
        states = np.zeros((4, len(preactivations), hidden_size), preactivations.dtype)
        hidden_states, self._squashed, self._hidden_before, self._cell_before = states
        hidden = cell = np.zeros((len(lengths), hidden_size), preactivations.dtype)
        for rows in self._steps:
            gates = self._gates[rows]
            self._hidden_before[rows] = hidden = hidden[: len(gates)]
            self._cell_before[rows] = cell = cell[: len(gates)]
            gates += (hidden @ self._recurrent).reshape(gates.shape)
            gates[:, :3], gates[:, 3] = _sigmoid(gates[:, :3]), np.tanh(gates[:, 3])
            input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
            cell = forget_gate * cell + input_gate * candidate
            self._squashed[rows] = np.tanh(cell)
            hidden_states[rows] = hidden = output_gate * self._squashed[rows]
        self.outputs = hidden_states[np.argsort(self._order)]

    def gradients(self, d_outputs: np.ndarray) -> Weights:
        """Compute weight gradients using backpropagation through time."""
        d_outputs = d_outputs[self._order]
        d_gates = np.empty_like(self._gates)
        gate_derivatives = self._gates * (1 - self._gates)
        gate_derivatives[:, 3] = 1 - self._gates[:, 3] ** 2
        d_next = np.zeros((2, *d_outputs[self._steps[0]].shape), d_gates.dtype)
        for rows in reversed(self._steps):
            input_gate, forget_gate, output_gate, candidate = self._gates[
                rows
            ].swapaxes(0, 1)
            tanh_cell, (d_hidden_next, d_cell_next) = (
                self._squashed[rows],
                d_next[:, : len(input_gate)],
            )
            d_hidden = d_outputs[rows] + d_hidden_next
            d_cell = d_hidden * output_gate * (1 - tanh_cell**2) + d_cell_next
            d_input_gate = d_cell * candidate
            d_forget_gate = d_cell * self._cell_before[rows]
            gate_grads = [
                d_input_gate,
                d_forget_gate,
                d_hidden * tanh_cell,
                d_cell * input_gate,
            ]
            d_gates[rows] = np.stack(gate_grads, axis=1) * gate_derivatives[rows]
            d_hidden_next[:] = (
                d_gates[rows].reshape(len(input_gate), -1) @ self._recurrent.T
            )
            d_cell_next[:] = d_cell * forget_gate
        d_preactivations = d_gates.reshape(len(d_gates), -1)
        return {
            f"{self._direction}_input": self._inputs.T @ d_preactivations,
            f"{self._direction}_recurrent": self._hidden_before.T @ d_preactivations,
            f"{self._direction}_bias": d_preactivations.sum(axis=0),
        }


def predict_logits(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each element's log odds of label 1, conditioned on its whole sequence."""
    hidden_states = np.hstack(
        [
            _DirectionalPass(weights, direction, inputs, lengths).outputs
            for direction in _DIRECTIONS
        ]
    )
    return hidden_states @ weights["output"] + weights["output_bias"]


def gradients(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean log loss. Elements with NaN labels only provide context."""
    lstm_passes = [
        _DirectionalPass(weights, direction, inputs, lengths)
        for direction in _DIRECTIONS
    ]
    hidden_states = np.hstack([lstm_pass.outputs for lstm_pass in lstm_passes])
    d_logits = (
        _sigmoid(hidden_states @ weights["output"] + weights["output_bias"]) - labels
    )
    d_logits = np.nan_to_num(d_logits).astype(hidden_states.dtype) / len(labels)
    grads = {
        "output": hidden_states.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    for lstm_pass, output_weights in zip(
        lstm_passes, np.split(weights["output"], 2), strict=True
    ):
        grads |= lstm_pass.gradients(np.outer(d_logits, output_weights))
    return grads


def fit_lstm(
    inputs: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    *,
    hidden: int,
    steps: int,
    seed: int,
    batch_size: int = 24,
    learning_rate: float = 0.02,
    weight_decay: float = 1e-5,
) -> Weights:
    """Train on non-empty sequences, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(inputs.shape[1], hidden, rng)
    optimiser = Adam(weights)
    offsets = lengths_to_offsets(lengths)
    for step in range(steps):
        batch_indices = rng.integers(len(lengths), size=batch_size)
        rows = concat_ranges(offsets[batch_indices], lengths[batch_indices])
        grads = gradients(weights, inputs[rows], lengths[batch_indices], labels[rows])
        regularised_grads = {
            name: grad + weight_decay * weights[name] for name, grad in grads.items()
        }
        optimiser.step(regularised_grads, learning_rate * (1 - step / steps))
    return weights
