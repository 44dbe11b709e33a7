"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Inputs have shape (step, window, feature). Internally, windows are the last axis so that each gate
is a contiguous array, and both directions are computed together along a leading axis of size two.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. ``input`` and ``state`` stack update, reset and candidate rows."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Backward]:
    """Compute each window's logit, pooling over the steps where ``mask`` is true.

    Also returns a backward function that maps logit gradients to weight and input gradients. It
    can only be called if ``training`` is true.
    """
    num_steps, num_windows, _ = inputs.shape
    hidden_size = weights["state"].shape[2]
    states = np.empty((num_steps, 2 * hidden_size, num_windows), inputs.dtype)
    state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
    cache = []
    for step in range(num_steps):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs.swapaxes(1, 2)
        input_proj += weights["gate_bias"]
        state_proj = weights["state"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        recurrent_term = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term)
        if training:
            cache.append((step_inputs, state, update, reset, recurrent_term, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    attention_scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_attention_scores = d_step_logits * (step_logits - pooled)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attention_scores[:, None]
        gradients, d_inputs = _backpropagate_through_time(weights, cache, d_states)
        gradients["attention"] = np.einsum("shw,sw->h", states, d_attention_scores)
        gradients["output"] = np.einsum("shw,sw->h", states, d_step_logits)
        gradients["bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs

    return pooled + weights["bias"], backward


def _backpropagate_through_time(
    weights: Weights, cache: list[tuple], d_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    num_steps, _, num_windows = d_states.shape
    hidden_size = weights["state"].shape[2]
    input_size = weights["input"].shape[2]
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "state", "gate_bias")
    }
    d_inputs = np.zeros((num_steps, num_windows, input_size), d_states.dtype)
    d_state = np.zeros((2, hidden_size, num_windows), d_states.dtype)
    for step in reversed(range(num_steps)):
        step_inputs, prev_state, update, reset, recurrent_term, candidate = cache[step]
        d_state += [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)

        gradients["input"] += d_input_proj @ step_inputs
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        gradients["state"] += d_state_proj @ prev_state.swapaxes(1, 2)
        d_forward_inputs, d_reverse_inputs = (
            d_input_proj.swapaxes(1, 2) @ weights["input"]
        )
        d_inputs[step] += d_forward_inputs
        d_inputs[-1 - step] += d_reverse_inputs
        d_state = (
            d_state * (1 - update) + weights["state"].swapaxes(1, 2) @ d_state_proj
        )
    return gradients, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(
        self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self._weights = weights
        self._decays = betas
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        for name, gradient in gradients.items():
            self._means[name] += (1 - beta1) * (gradient - self._means[name])
            self._squares[name] += (1 - beta2) * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - beta1**self._steps)
            second_moment = self._squares[name] / (1 - beta2**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
