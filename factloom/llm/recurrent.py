"""A bidirectional GRU with attention pooling, with forward and backward passes implemented in NumPy.

Arrays have the time axis first and the batch axis last, so that each gate is one contiguous block. An axis of length
two holds the forward and backward directions, which are computed together.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for ``input_size`` features and ``hidden_size`` hidden units per direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, hidden_size**-0.5, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    # Start from equal weights so that attention initially favors the steps with the highest logits.
    weights["output"] = weights["attention"].copy()
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _rnn_forward(weights: Weights, inputs: np.ndarray, tape: list | None) -> np.ndarray:
    """Return each step's hidden states with both directions concatenated, saving activations to ``tape`` if given."""
    n_steps = len(inputs)
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    states = np.empty((n_steps, 2 * hidden_size, inputs.shape[2]), inputs.dtype)
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[[step, -1 - step]]
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        if tape is not None:
            tape.append((state, hidden_proj[:, :hidden_size], reset, update, candidate))
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _rnn_backward(
    weights: Weights, inputs: np.ndarray, tape: list, grad_states: np.ndarray
) -> tuple:
    hidden_size = weights["recurrent"].shape[2]
    grad_outputs = np.stack(
        [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
    )
    grad_input_proj = np.empty(
        (len(inputs), 2, 3 * hidden_size, inputs.shape[2]), inputs.dtype
    )
    grad_recurrent = np.zeros_like(weights["recurrent"])
    grad_state = 0
    for step, (prev_state, hidden_proj, reset, update, candidate) in reversed(
        list(enumerate(tape))
    ):
        grad_state = grad_state + grad_outputs[step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_input_proj[step] = np.concatenate(
            [grad_candidate, grad_reset, grad_update], axis=1
        )
        grad_hidden_proj = np.concatenate(
            [grad_candidate * reset, grad_reset, grad_update], axis=1
        )
        grad_recurrent += grad_hidden_proj @ prev_state.mT
        grad_state = grad_state * update + weights["recurrent"].mT @ grad_hidden_proj
    gradients = {
        "input": (grad_input_proj @ _stack_bidirectional(inputs).mT).sum(0),
        "recurrent": grad_recurrent,
        "gate_bias": grad_input_proj.sum(0).sum(2, keepdims=True),
    }
    grad_inputs = weights["input"].mT @ grad_input_proj
    return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight and the logit for each step."""
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(0))
    return attention / attention.sum(0), weights["output"] @ states


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per sequence. ``inputs`` has shape (steps, features, batch); ``mask`` is False for padding."""
    attention, step_logits = _attention_pool(
        weights, _rnn_forward(weights, inputs, None), mask
    )
    return (attention * step_logits).sum(0) + weights["bias"]


def logits_with_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return the logits and a function that backpropagates their gradients to the weights and inputs."""
    tape: list = []
    states = _rnn_forward(weights, inputs, tape)
    attention, step_logits = _attention_pool(weights, states, mask)
    pooled = (attention * step_logits).sum(0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = grad_logits * attention
        grad_scores = grad_step_logits * (step_logits - pooled)
        grad_states = np.stack(
            [weights["output"], weights["attention"]], axis=1
        ) @ np.stack([grad_step_logits, grad_scores], 1)
        gradients, grad_inputs = _rnn_backward(weights, inputs, tape, grad_states)
        gradients["output"] = np.einsum("shn,sn->h", states, grad_step_logits)
        gradients["attention"] = np.einsum("shn,sn->h", states, grad_scores)
        gradients["bias"] = grad_logits.sum(keepdims=True)
        return gradients, grad_inputs

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimizer that updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step using ``gradients``."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
