"""A bidirectional GRU (Cho et al., 2014) with attention pooling, implemented in NumPy.

Each forward pass returns its output together with a ``backward`` function for backpropagation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from airtally.llm.learning import Model, init_weights, sigmoid

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_gru(rng: np.random.Generator, n_inputs: int, n_hidden: int) -> Model:
    """Initialize the weights. Each direction's rows are ordered as update gate, reset gate, candidate state."""
    return {
        "from_input": init_weights(rng, n_inputs, 2, 3 * n_hidden, n_inputs),
        "from_state": init_weights(rng, n_hidden, 2, 3 * n_hidden, n_hidden),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": init_weights(rng, 2 * n_hidden, 2 * n_hidden),
        "output": init_weights(rng, 2 * n_hidden, 2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def bigru_forward(
    model: Model, inputs: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple]]:
    """Compute one logit per sequence from ``inputs`` of shape (steps, sequences, features).

    The returned backward function computes the gradients with respect to the weights and the inputs.
    """
    param_names = ("from_input", "from_state", "gate_bias")
    passes = [
        _gru_forward(inputs[order], *(model[name][direction] for name in param_names))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.concatenate(
        [hidden[order] for (hidden, _), order in zip(passes, _DIRECTIONS)], axis=1
    )

    attn_scores, values = (
        np.stack([model["attention"], model["output"]]) @ states
    ).transpose(1, 0, 2)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    pooled = (attn_weights * values).sum(axis=0)

    def backward(d_output: np.ndarray) -> tuple[Model, np.ndarray]:
        d_values = attn_weights * d_output.astype(attn_weights.dtype)
        d_projections = np.stack([d_values * (values - pooled), d_values], axis=1)
        d_attention, d_output_weights = (d_projections @ states.transpose(0, 2, 1)).sum(
            axis=0
        )
        d_states = np.split(
            np.column_stack([model["attention"], model["output"]]) @ d_projections,
            2,
            axis=1,
        )
        forward_grads, reverse_grads = (
            backward_fn(d[order])
            for (_, backward_fn), d, order in zip(passes, d_states, _DIRECTIONS)
        )
        gradients = {
            "attention": d_attention,
            "output": d_output_weights,
            "output_bias": d_output.sum(keepdims=True),
        }
        gradients |= {
            name: np.stack(pair)
            for name, *pair in zip(param_names, forward_grads[1:], reverse_grads[1:])
        }
        return gradients, forward_grads[0] + reverse_grads[0][::-1]

    return pooled + model["output_bias"], backward


def _gru_forward(
    inputs: np.ndarray,
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    bias: np.ndarray,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple]]:
    """Compute the hidden states of one direction, with shape (steps, features, sequences).

    The returned backward function computes one gradient per argument.
    """
    n_steps, n_sequences, _ = inputs.shape
    n_hidden = recurrent_weights.shape[1]
    states = np.zeros((n_steps + 1, n_hidden, n_sequences), inputs.dtype)
    cache = []
    for step in range(n_steps):
        input_proj = input_weights @ inputs[step].T + bias
        state_proj = recurrent_weights @ states[step]
        gates = sigmoid(input_proj[: 2 * n_hidden] + state_proj[: 2 * n_hidden])
        update, reset, recurrent_term = (
            gates[:n_hidden],
            gates[n_hidden:],
            state_proj[2 * n_hidden :],
        )
        candidate = np.tanh(input_proj[2 * n_hidden :] + reset * recurrent_term)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        cache.append((update, reset, recurrent_term, candidate))

    def backward(d_states: np.ndarray) -> tuple:
        d_input_proj = np.empty((n_steps, 3 * n_hidden, n_sequences), inputs.dtype)
        d_state_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            np.concatenate([d_update, d_reset, d_candidate], out=d_input_proj[step])
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], out=d_state_proj[step]
            )
            d_state = d_state * update + recurrent_weights.T @ d_state_proj[step]
        return (
            d_input_proj.transpose(0, 2, 1) @ input_weights,
            (d_input_proj @ inputs).sum(axis=0),
            (d_state_proj @ states[:-1].transpose(0, 2, 1)).sum(axis=0),
            d_input_proj.sum(axis=0).sum(axis=1, keepdims=True),
        )

    return states[1:], backward
