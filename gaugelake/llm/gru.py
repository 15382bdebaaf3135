"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Arrays are laid out as (step, direction, feature, window). Both directions are computed in the same vectorized
calls, and every gate is a contiguous block of rows.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Recurrent layer rows are ordered as update gate, reset gate, candidate state."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "query": sample_normal(2 * hidden_size),
        "readout": sample_normal(2 * hidden_size),
        "readout_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, ForwardCache]:
    """Return one logit per window and the cached activations. ``windows`` has shape (step, feature, window)."""
    num_steps = len(windows)
    batch_size = windows.shape[2]
    hidden_size = weights["recurrent"].shape[2]
    inputs = np.stack((windows, windows[::-1]), axis=1)
    gates = np.empty((num_steps, 2, 3 * hidden_size, batch_size), windows.dtype)
    hidden_projs = np.empty_like(gates)
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), windows.dtype)
    for step, (gate, hidden_proj) in enumerate(zip(gates, hidden_projs)):
        np.matmul(weights["input"], inputs[step], out=gate)
        np.matmul(weights["recurrent"], states[step], out=hidden_proj)
        gate += weights["bias"]
        update_reset = gate[:, : 2 * hidden_size]
        candidate = gate[:, 2 * hidden_size :]
        update_reset += hidden_proj[:, : 2 * hidden_size]
        sigmoid(update_reset, out=update_reset)
        candidate += update_reset[:, hidden_size:] * hidden_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        states[step + 1] = candidate + update_reset[:, :hidden_size] * (
            states[step] - candidate
        )

    outputs = np.concatenate((states[1:, 0], states[:0:-1, 1]), axis=1)
    scores = weights["query"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)
    logits = weights["readout"] @ pooled + weights["readout_bias"]
    return logits, ForwardCache(
        inputs, gates, hidden_projs, states, outputs, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute gradients for the weights and input windows using backpropagation through time."""
    hidden_size = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["readout"], d_logits)
    d_attention = np.einsum("fw,sfw->sw", d_pooled, cache.outputs)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + weights["query"][:, None] * d_scores[:, None]
    )
    d_states = np.stack(
        (d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]), axis=1
    )

    d_gates = np.empty_like(cache.gates)
    d_hidden_projs = np.empty_like(cache.gates)
    d_next_state = 0
    for step in reversed(range(len(d_states))):
        update, reset, candidate = np.split(cache.gates[step], 3, axis=1)
        d_update, d_reset, d_candidate = np.split(d_gates[step], 3, axis=1)
        d_state = d_states[step] + d_next_state
        d_candidate[:] = d_state * (1 - update) * (1 - candidate * candidate)
        d_update[:] = d_state * (cache.states[step] - candidate) * update * (1 - update)
        d_reset[:] = (
            d_candidate
            * cache.recalled[step, :, 2 * hidden_size :]
            * reset
            * (1 - reset)
        )
        d_hidden_projs[step] = d_gates[step]
        d_hidden_projs[step, :, 2 * hidden_size :] *= reset
        d_next_state = d_state * update + weights["recurrent"].mT @ d_hidden_projs[step]

    gradients = {
        "input": (d_gates @ cache.inputs.mT).sum(axis=0),
        "recurrent": (d_hidden_projs @ cache.states[:-1].mT).sum(axis=0),
        "bias": d_gates.sum(axis=(0, 3))[..., None],
        "query": np.einsum("sw,sfw->f", d_scores, cache.outputs),
        "readout": cache.pooled @ d_logits,
        "readout_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_gates
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    out = np.multiply(values, 0.5, out=out)
    np.tanh(out, out=out)
    out += 1
    out *= 0.5
    return out


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
