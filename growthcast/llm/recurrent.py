"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

Arrays are time-major with the batch of windows on the last axis, so each time step takes only a
few vectorised operations. Both directions are computed together, along an axis of length 2.
"""

from typing import NamedTuple

import numpy as np

from growthcast.llm.classifier import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. Gate rows are ordered as update gate, reset gate, candidate."""
    weights = {
        "input": rng.normal(0, input_dim**-0.5, (2, 3 * hidden_dim, input_dim)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_dim**-0.5, (2, 3 * hidden_dim, hidden_dim)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1)),
        "attention": np.zeros(2 * hidden_dim),
        "output": rng.normal(0, 0.1, 2 * hidden_dim),
        "output_bias": np.full(1, -2.0),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardCache(NamedTuple):
    """Outputs and intermediate activations of a forward pass."""

    logits: np.ndarray
    states: np.ndarray  # shape (seq_len, 2 * hidden_dim, batch_size), in input order
    attention: np.ndarray
    steps: list[tuple]  # per-step gate activations; empty unless `keep` is set


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, keep: bool = False
) -> ForwardCache:
    """Run a forward pass over `inputs` of shape (seq_len, input_dim, batch_size).

    Attention ignores positions where `mask` is false.
    """
    seq_len, _, batch_size = inputs.shape
    hidden_dim = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_dim, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2, hidden_dim, batch_size), inputs.dtype)
    steps = []
    for step in range(seq_len):
        x = inputs[[step, -1 - step]]
        x_proj = weights["input"] @ x + weights["gate_bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, :-hidden_dim] + h_proj[:, :-hidden_dim])
        update = gates[:, :hidden_dim]
        reset = gates[:, hidden_dim:]
        h_cand = h_proj[:, -hidden_dim:]
        candidate = np.tanh(x_proj[:, -hidden_dim:] + reset * h_cand)
        if keep:
            steps.append((x, state, update, reset, h_cand, candidate))
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state

    states = states.reshape(seq_len, 2 * hidden_dim, batch_size)
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardCache(logits, states, attention, steps)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the loss gradient `d_logits` and return the weight and input gradients."""
    seq_len, state_dim, batch_size = cache.states.shape
    step_logits = weights["output"] @ cache.states
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (step_logits + weights["output_bias"] - cache.logits)
    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    grads["attention"] = np.einsum("tub,tb->u", cache.states, d_scores)
    grads["output"] = np.einsum("tub,tb->u", cache.states, d_step_logits)
    grads["output_bias"] = d_logits.sum(keepdims=True)
    d_states = d_step_logits[:, None] * weights["output"][:, None]
    d_states += d_scores[:, None] * weights["attention"][:, None]
    d_states = d_states.reshape(seq_len, 2, state_dim // 2, batch_size)

    d_inputs = np.zeros(
        (seq_len, weights["input"].shape[2], batch_size), d_states.dtype
    )
    d_state = np.zeros_like(d_states[0])
    for step in reversed(range(seq_len)):
        x, prev_state, update, reset, h_cand, candidate = cache.steps[step]
        d_state += d_states[[step, -1 - step], [0, 1]]
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * h_cand * reset * (1 - reset)
        d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        grads["input"] += d_x_proj @ x.mT
        grads["recurrent"] += d_h_proj @ prev_state.mT
        grads["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
        d_x_forward, d_x_reverse = weights["input"].mT @ d_x_proj
        d_inputs[step] += d_x_forward
        d_inputs[-1 - step] += d_x_reverse
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj
    return grads, d_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            )
