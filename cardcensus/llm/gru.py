"""A bidirectional GRU with attention pooling that outputs one logit per sequence.

Arrays have shape (step, direction, feature, sequence), so that each step operates on long, contiguous rows.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Run the forward pass on ``inputs`` (step, feature, sequence) and return the logits and a backward function.

    The backward function takes the gradient of the loss with respect to the logits, and returns the
    gradients with respect to the weights and the inputs.
    """
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[2]), inputs.dtype)
    step_cache = []
    for step, step_input in enumerate(bidir_inputs):
        input_proj = weights["input"] @ step_input + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, :hidden_size]
        candidate = np.tanh(input_proj[:, :hidden_size] + reset * candidate_proj)
        states[step + 1] = states[step] + update * (candidate - states[step])
        step_cache.append((update, reset, candidate_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = weights["attention"] @ outputs
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_attention_scores = d_step_logits * (step_logits - pooled)[:, None]
        d_outputs = (
            weights["output"][:, None] * d_step_logits
            + weights["attention"][:, None] * d_attention_scores
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_input_proj, d_hidden_proj = _backprop_through_time(
            weights["recurrent"], states, step_cache, d_states
        )
        d_bidir_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
        gradients = {
            "input": (d_input_proj @ bidir_inputs.swapaxes(2, 3)).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (outputs * d_attention_scores).sum(axis=(0, 2)),
            "output": (outputs * d_step_logits).sum(axis=(0, 2)),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    states: np.ndarray,
    step_cache: list[tuple],
    d_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to the input and hidden-state projections at each step."""
    d_input_proj, d_hidden_proj, d_state = [], [], 0
    for step, (update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(step_cache))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - states[step]) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_candidate, d_update, d_reset], axis=1))
        d_hidden_proj.append(
            np.concatenate([d_candidate * reset, d_update, d_reset], axis=1)
        )
        d_state = (
            d_state * (1 - update)
            + recurrent_weights.swapaxes(1, 2) @ d_hidden_proj[-1]
        )
    return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])


class Adam:
    """Adam optimizer (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
