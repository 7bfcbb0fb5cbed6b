"""A bidirectional GRU that classifies every byte of a window."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Symbol used to right-pad a window. It closes the update gate, leaving the hidden state unchanged.
PADDING = 256

_NUM_SYMBOLS = 257
_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -1e4


class StepActivations(NamedTuple):
    """GRU cell activations for both directions at one time step."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """Bidirectional GRU weights. Both directions are computed together on an axis of length two.

    Input windows are symbol arrays of shape (position, window).
    """

    inputs: np.ndarray  # shape: (gate, direction * symbol, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    readout: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)

    @classmethod
    def random(cls, num_labels: int, units: int, rng: np.random.Generator) -> BiGru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.1, 3, 2 * _NUM_SYMBOLS, units)
        inputs[_UPDATE] -= 0.5
        inputs[_UPDATE, PADDING::_NUM_SYMBOLS] = _CLOSED_GATE_LOGIT
        scale = 0.5 / units**0.5
        recurrent = sample_normal(scale, 3, 2, units, units)
        readout = sample_normal(scale, 2, num_labels, units)
        return cls(inputs, recurrent, readout, np.zeros((num_labels, 1), np.float32))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window)."""
        return self._read_out(self._steps(windows))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> BiGru:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        steps = list(self._steps(windows))
        grad_logits = self._read_out(steps)
        text_mask = windows != PADDING
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= text_mask[:, None] / text_mask.sum()
        stacked_grad_logits = _stack_directions(grad_logits)
        grad_outputs = stacked_grad_logits.swapaxes(2, 3) @ self.readout

        grad_gates = np.empty((len(steps), *steps[0].gates.shape), grad_logits.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(steps[0].state)
        for t in reversed(range(len(steps))):
            prev_state, (update, reset, candidate), hidden_proj, _ = steps[t]
            grad_state += grad_outputs[t]
            grad_step = grad_gates[t]
            grad_step[_CANDIDATE] = grad_state * update * (1 - candidate**2)
            grad_step[_UPDATE] = (
                grad_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            grad_step[_RESET] = (
                grad_step[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_proj = grad_step.copy()
            grad_proj[_CANDIDATE] *= reset
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_proj
            grad_state = grad_state * (1 - update) + (
                grad_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        flat_indices = np.arange(self.inputs.size).reshape(self.inputs.shape)[
            :, _get_embedding_indices(windows)
        ]
        grad_inputs = np.bincount(
            flat_indices.ravel(), grad_gates.swapaxes(0, 1).ravel(), self.inputs.size
        )
        grad_readout = (
            stacked_grad_logits @ np.stack([step.state for step in steps])
        ).sum(0)
        grad_bias = grad_logits.sum((0, 2))[:, None]
        return BiGru(
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_readout,
            grad_bias,
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float = 0.02,
    ) -> None:
        """Run one Adam step with gradient clipping for each (windows, labels) batch."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            grads = self.gradients(*batch)
            norm = max(1.0, sum(np.sum(grad**2) for grad in grads) ** 0.5)
            for weights, grad, m, v in zip(
                self, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad / norm - m)
                v += 0.01 * ((grad / norm) ** 2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
                weights -= learning_rate * m / (1 - 0.9**step) / denom

    def _steps(self, windows: np.ndarray) -> Iterator[StepActivations]:
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for embedding_indices in _get_embedding_indices(windows):
            gates = self.inputs.take(embedding_indices, axis=1)
            hidden_proj = state @ self.recurrent
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster in NumPy.
            sigmoid_gates = gates[:_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            update, reset, candidate = gates
            candidate += reset * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = state + update * (candidate - state)
            yield StepActivations(prev_state, gates, hidden_proj[_CANDIDATE], state)

    def _read_out(self, steps: Iterable[StepActivations]) -> np.ndarray:
        logits = np.stack([self.readout @ step.state.swapaxes(1, 2) for step in steps])
        logits = logits[:, 0] + logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _get_embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input weight row index for each time step, direction and window."""
    return _stack_directions(windows) + np.array([[0], [_NUM_SYMBOLS]])
