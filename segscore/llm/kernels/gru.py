"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a text.

Texts are split into fixed-length windows, so each time step processes one byte from about a thousand windows.
Gates and candidate states use the softsign activation x / (1 + |x|), which costs a quarter as much as tanh.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segscore.llm.kernels.ragged import flat_bytes, concat_ranges, parent_row_indices

WINDOW_BYTES = 64
PADDING = 256
INFERENCE_BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 64
LEARNING_RATE = 0.04


class DirectionWeights(NamedTuple):
    """Weights for one direction. Axis 0 of ``by_byte`` and ``by_state`` is (update gate, reset gate, candidate)."""

    by_byte: np.ndarray
    by_state: np.ndarray
    to_classes: np.ndarray


class StepActivations(NamedTuple):
    """Activations of one time step for a batch of windows."""

    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


Network = tuple[DirectionWeights, DirectionWeights]


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split lowercased ``texts`` into right-padded windows of ``WINDOW_BYTES``. Return them with their text indices."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    text_indices = parent_row_indices(n_windows)
    bytes_left = lengths[text_indices] - concat_ranges(0, n_windows) * WINDOW_BYTES
    windows = np.full((len(text_indices), WINDOW_BYTES), PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < bytes_left[:, None]] = data
    return windows, text_indices


def init_network(n_classes: int, n_hidden: int, rng: np.random.Generator) -> Network:
    """Initialize small random weights, with a negative update gate bias so that hidden states persist."""

    def init_direction() -> DirectionWeights:
        shapes = (
            (3, PADDING + 1, n_hidden),
            (3, n_hidden, n_hidden),
            (n_classes, n_hidden),
        )
        weights = DirectionWeights(
            *(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
        )
        weights.by_byte[0] -= 1
        # Pin the update gate to zero on padding, so the backward direction starts a short text from a zero state.
        weights.by_byte[0, PADDING] = -1e30
        return weights

    return init_direction(), init_direction()


def _softsign_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _forward_steps(
    weights: DirectionWeights, inputs: np.ndarray
) -> Iterator[StepActivations]:
    """Run the forward pass for one direction over ``inputs`` of shape (position, window)."""
    state = np.zeros(
        (inputs.shape[1], weights.by_state.shape[1]), weights.by_state.dtype
    )
    for step_input in inputs:
        input_proj = weights.by_byte.take(step_input, axis=1)
        hidden_proj = state @ weights.by_state
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _softsign_in_place(gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[1] * hidden_proj[2]
        _softsign_in_place(candidate)
        state = state + gates[0] * (candidate - state)
        yield StepActivations(state, gates[0], gates[1], candidate, hidden_proj[2])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (position, class, window), with zeros at padded positions."""
    inputs = np.ascontiguousarray(windows.T, np.intp)
    logits = np.zeros(
        (len(inputs), len(network[0].to_classes), len(windows)),
        network[0].to_classes.dtype,
    )
    for weights, stride in zip(network, (1, -1)):
        for position_logits, step in zip(
            logits[::stride], _forward_steps(weights, inputs[::stride])
        ):
            position_logits += weights.to_classes @ step.state.T
    return _softmax(logits) * (inputs != PADDING)[:, None]


def text_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Return each text's class probabilities averaged over its bytes, or zeros for a null or empty text."""
    windows, text_indices = byte_windows(texts)
    totals = np.zeros((len(texts), len(network[0].to_classes)))
    for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
        batch = slice(start, start + INFERENCE_BATCH_SIZE)
        np.add.at(
            totals,
            text_indices[batch],
            position_probabilities(network, windows[batch]).sum(axis=0).T,
        )
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def gradients(network: Network, windows: np.ndarray, classes: np.ndarray) -> Network:
    """Compute the gradient of the mean per-byte cross-entropy, labelling each byte with its window's class."""
    inputs = np.ascontiguousarray(windows.T, np.intp)
    directions = list(zip(network, (1, -1)))
    traces = [
        StepActivations(*map(np.stack, zip(*_forward_steps(weights, inputs[::stride]))))
        for weights, stride in directions
    ]
    logits = sum(
        weights.to_classes @ trace.state[::stride].mT
        for (weights, stride), trace in zip(directions, traces)
    )
    logit_grads = _softmax(logits)
    logit_grads[:, classes, np.arange(len(classes))] -= 1
    is_byte = inputs != PADDING
    logit_grads *= is_byte[:, None] / is_byte.sum()
    return tuple(
        _backprop_through_time(weights, inputs[::stride], trace, logit_grads[::stride])
        for (weights, stride), trace in zip(directions, traces)
    )


def _backprop_through_time(
    weights: DirectionWeights,
    inputs: np.ndarray,
    trace: StepActivations,
    logit_grads: np.ndarray,
) -> DirectionWeights:
    """Compute one direction's weight gradients from the gradient of the loss with respect to the logits."""
    prev_states = np.concatenate([np.zeros_like(trace.state[:1]), trace.state[:-1]])
    candidate_deriv = trace.update * (1 - np.abs(trace.candidate)) ** 2
    update_deriv = (
        (trace.candidate - prev_states) * (1 - np.abs(2 * trace.update - 1)) ** 2 / 2
    )
    reset_deriv = (
        candidate_deriv * trace.recalled * (1 - np.abs(2 * trace.reset - 1)) ** 2 / 2
    )
    input_proj_deriv = np.stack([update_deriv, reset_deriv, candidate_deriv])
    hidden_proj_deriv = np.stack(
        [update_deriv, reset_deriv, candidate_deriv * trace.reset]
    )

    state_grads = logit_grads.mT @ weights.to_classes
    for position in range(len(inputs) - 1, 0, -1):
        state_grad = state_grads[position]
        recurrent_grad = (
            (state_grad * hidden_proj_deriv[:, position]) @ weights.by_state.mT
        ).sum(axis=0)
        state_grads[position - 1] += (
            state_grad * (1 - trace.update[position]) + recurrent_grad
        )

    n_hidden = prev_states.shape[2]
    flat_indices = (inputs[:, :, None] * n_hidden + np.arange(n_hidden)).ravel()
    embedding_grads = [
        np.bincount(flat_indices, grad.ravel(), weights.by_byte[0].size)
        for grad in input_proj_deriv * state_grads
    ]
    return DirectionWeights(
        np.reshape(embedding_grads, weights.by_byte.shape),
        prev_states.reshape(-1, n_hidden).T
        @ (hidden_proj_deriv * state_grads).reshape(3, -1, n_hidden),
        (logit_grads @ trace.state).sum(axis=0),
    )


def train(
    texts: pa.Array, classes: np.ndarray, n_hidden: int, n_updates: int, seed: int
) -> Network:
    """Train with Adam on windows of non-empty ``texts``, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    windows, text_indices = byte_windows(texts)
    labels = classes[text_indices]
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(windows),
        (n_updates, TRAINING_BATCH_SIZE),
        p=sample_weights / sample_weights.sum(),
    )

    network = init_network(classes.max() + 1, n_hidden, rng)
    params = [*network[0], *network[1]]
    first_moments = [*map(np.zeros_like, params)]
    second_moments = [*map(np.zeros_like, params)]
    for step, batch in enumerate(batches, 1):
        # Randomly truncate half of the windows so the network learns to classify inputs of only a word or two.
        length_mask = np.arange(WINDOW_BYTES) < rng.integers(
            1, 2 * WINDOW_BYTES, (len(batch), 1)
        )
        fwd_grads, bwd_grads = gradients(
            network, np.where(length_mask, windows[batch], PADDING), labels[batch]
        )
        lr = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / n_updates))
        for param, grad, m, v in zip(
            params, [*fwd_grads, *bwd_grads], first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network
