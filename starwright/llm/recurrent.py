"""A bidirectional GRU that classifies every byte (Cho et al., 2014).

Text is processed in windows of ``WINDOW_SIZE`` bytes. Batches are time-major, with one row per time
step and one column per window, so each step is vectorised across windows.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

WINDOW_SIZE = 64
# This byte never occurs in UTF-8. It pads short windows and leaves the hidden state unchanged.
PADDING = 0xFF
_DIRECTIONS = (slice(None), slice(None, None, -1))
_RESET, _KEEP, _CANDIDATE = range(3)


def _forward_step(
    w_input: np.ndarray, w_hidden: np.ndarray, state: np.ndarray, x_t: np.ndarray
):
    """Run one GRU step. Return the new state, the gates and the candidate's hidden projection."""
    gates = w_input.take(x_t, axis=1)
    hidden_proj = state @ w_hidden
    sigmoid_gates = gates[:_CANDIDATE]
    candidate = gates[_CANDIDATE]
    sigmoid_gates += hidden_proj[:_CANDIDATE]
    np.tanh(
        sigmoid_gates, out=sigmoid_gates
    )  # a sigmoid once scaled to (0, 1); faster than exp
    sigmoid_gates += 1
    sigmoid_gates *= 0.5
    candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
    np.tanh(candidate, out=candidate)
    state = state - candidate
    state *= gates[_KEEP]
    state += candidate
    return state, gates, hidden_proj[_CANDIDATE]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


class Network(NamedTuple):
    """GRU weights. All but ``bias`` are indexed by direction first; the first two then by gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        w_input = rng.normal(0, 0.1, (2, 3, 256, hidden_size))
        w_input[:, _KEEP] += np.linspace(
            0, 1.5, hidden_size
        )  # vary the initial memory timescales
        w_input[:, _KEEP, PADDING] = 100
        w_hidden = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        w_output = rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size))
        weights = (w_input, w_hidden, w_output, np.zeros((num_labels, 1)))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _blank_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by time step, label and window, with zeros for padding."""
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for dir_idx, order in enumerate(_DIRECTIONS):
            state = self._blank_state(windows)
            for x_t, step_logits in zip(windows[order], logits[order]):
                state, _, _ = _forward_step(
                    self.inputs[dir_idx], self.recurrent[dir_idx], state, x_t
                )
                step_logits += self.outputs[dir_idx] @ state.T
        return _softmax(logits) * (windows != PADDING)[:, None]

    def _trace(self, dir_idx: int, windows: np.ndarray) -> list[np.ndarray]:
        """Return the ``_forward_step`` outputs for one direction, stacked in processing order."""
        state, trace = self._blank_state(windows), []
        for x_t in windows[_DIRECTIONS[dir_idx]]:
            trace.append(
                _forward_step(self.inputs[dir_idx], self.recurrent[dir_idx], state, x_t)
            )
            state = trace[-1][0]
        return [np.stack(activations) for activations in zip(*trace)]

    def _through_time(
        self, dir_idx: int, windows: np.ndarray, trace: list, d_logits: np.ndarray
    ):
        """Backpropagate ``d_logits`` through time to one direction's three weight arrays."""
        windows = windows[_DIRECTIONS[dir_idx]]
        d_logits = d_logits[_DIRECTIONS[dir_idx]]
        states, gates, hidden_proj = trace
        reset, update, candidate = gates.swapaxes(0, 1)
        prev_states = np.concatenate([[self._blank_state(windows)], states[:-1]])
        candidate_deriv = (1 - update) * (1 - candidate**2)
        reset_deriv = candidate_deriv * hidden_proj * 2 * reset * (1 - reset)
        update_deriv = (prev_states - candidate) * 2 * update * (1 - update)
        input_derivs = np.stack([reset_deriv, update_deriv, candidate_deriv])
        hidden_derivs = np.stack([reset_deriv, update_deriv, candidate_deriv * reset])

        d_states = d_logits.swapaxes(1, 2) @ self.outputs[dir_idx]
        w_hidden_transposed = np.ascontiguousarray(
            self.recurrent[dir_idx].swapaxes(1, 2)
        )
        for t in range(len(windows) - 1, 0, -1):
            d_prev_per_gate = (hidden_derivs[:, t] * d_states[t]) @ w_hidden_transposed
            d_states[t - 1] += d_states[t] * update[t] + d_prev_per_gate.sum(axis=0)

        one_hot = (windows[:, None] == np.arange(256)[:, None]).astype(d_states.dtype)
        return (
            (one_hot @ (input_derivs * d_states)).sum(axis=1),
            (prev_states.swapaxes(1, 2) @ (hidden_derivs * d_states)).sum(axis=1),
            (d_logits @ states).sum(axis=0),
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute the gradient of the mean per-byte cross-entropy, given each window's label."""
        traces = [self._trace(dir_idx, windows) for dir_idx in range(2)]
        logits = self.bias + sum(
            w_output @ trace[0][order].swapaxes(1, 2)
            for w_output, trace, order in zip(self.outputs, traces, _DIRECTIONS)
        )
        d_logits, is_text = _softmax(logits), windows != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= is_text[:, None] / is_text.sum()
        grads = [self._through_time(i, windows, traces[i], d_logits) for i in range(2)]
        return Network(*map(np.stack, zip(*grads)), d_logits.sum(axis=(0, 2))[:, None])

    def fit(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], lrs: Iterable[float]
    ) -> None:
        """Take one Adam step per (windows, labels) batch, using the learning rates in ``lrs``."""
        moments1, moments2 = (
            [np.zeros_like(weight) for weight in self] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(lrs, batches), 1):
            for weight, grad, m, v in zip(
                self, self.gradients(*batch), moments1, moments2
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-6
                weight -= lr * m / (1 - 0.9**step) / denom
