"""A bidirectional GRU (Cho et al., 2014) that classifies each byte in a window.

Windows are arrays of shape (position, window). Both directions are computed together along a leading axis of size two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = PADDING + 1


class Weights(NamedTuple):
    """GRU parameters. The first axis of ``inputs`` and ``recurrent`` is (reset gate, update gate, candidate state)."""

    inputs: np.ndarray  # (3, direction * vocab, hidden)
    recurrent: np.ndarray  # (3, direction, hidden, hidden)
    outputs: np.ndarray  # (direction, class, hidden)
    bias: np.ndarray  # (class, 1)


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def initialize_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
    # Bias the update gate toward the previous state so gradients span many time steps from the start of training.
    inputs[1] += 1
    recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
    outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
        )
    )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into ``Weights.inputs`` for each time step and direction."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _forward_step(
    weights: Weights, input_ids: np.ndarray, state: np.ndarray
) -> _StepCache:
    input_proj = weights.inputs.take(input_ids, axis=1)
    recurrent_proj = state @ weights.recurrent
    gates, candidate = input_proj[:2], input_proj[2]
    gates += recurrent_proj[:2]
    # Compute the sigmoid via tanh, which is faster and cannot overflow.
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate += gates[0] * recurrent_proj[2]
    np.tanh(candidate, out=candidate)
    next_state = state - candidate
    next_state *= gates[1]
    next_state += candidate
    return _StepCache(state, gates, recurrent_proj[2], candidate, next_state)


def predict_position_probabilities(
    weights: Weights, windows: np.ndarray, step_caches: list[_StepCache] | None = None
) -> np.ndarray:
    """Return probabilities of shape (position, class, window), appending activations to ``step_caches`` if given."""
    seq_len, batch_size = windows.shape
    state = np.zeros((2, batch_size, weights.inputs.shape[-1]), weights.inputs.dtype)
    scores = np.tile(weights.bias, (seq_len, 1, batch_size))
    for t, input_ids in enumerate(_bidirectional_indices(windows)):
        step = _forward_step(weights, input_ids, state)
        state = step.after
        forward_logits, backward_logits = weights.outputs @ state.swapaxes(1, 2)
        scores[t] += forward_logits
        scores[seq_len - 1 - t] += backward_logits
        if step_caches is not None:
            step_caches.append(step)
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy over non-padding positions using backpropagation through time."""
    step_caches: list[_StepCache] = []
    grad_logits = predict_position_probabilities(weights, windows, step_caches)
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    valid_mask = windows != PADDING
    grad_logits *= valid_mask[:, None] / valid_mask.sum()
    grad_step_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
    grad_from_outputs = grad_step_logits.swapaxes(2, 3) @ weights.outputs

    grad_input_proj = np.empty(
        (len(step_caches), 3, *step_caches[0].after.shape), grad_logits.dtype
    )
    grad_recurrent_proj = np.empty_like(grad_input_proj)
    recurrent_transposed = np.ascontiguousarray(weights.recurrent.swapaxes(2, 3))
    grad_state = np.zeros_like(step_caches[0].after)
    for t in reversed(range(len(step_caches))):
        prev_state, (reset, update), recurrent_proj, candidate, _ = step_caches[t]
        grad_state += grad_from_outputs[t]
        grad_candidate = grad_state * (1 - update)
        grad_input_proj[t, 2] = grad_candidate * (1 - candidate * candidate)
        grad_recurrent_proj[t, 2] = grad_input_proj[t, 2] * reset
        grad_recurrent_proj[t, 1] = grad_candidate * update * (prev_state - candidate)
        grad_recurrent_proj[t, 0] = (
            grad_recurrent_proj[t, 2] * recurrent_proj * (1 - reset)
        )
        grad_state = grad_state * update + (
            grad_recurrent_proj[t] @ recurrent_transposed
        ).sum(axis=0)
    grad_input_proj[:, :2] = grad_recurrent_proj[:, :2]

    flat_indices = (
        np.arange(weights.inputs.size)
        .reshape(weights.inputs.shape)
        .take(_bidirectional_indices(windows), axis=1)
    )
    grad_input_weights = np.bincount(
        flat_indices.ravel(),
        grad_input_proj.swapaxes(0, 1).ravel(),
        weights.inputs.size,
    )
    return Weights(
        grad_input_weights.reshape(weights.inputs.shape).astype(grad_logits.dtype),
        (
            np.stack([step.before for step in step_caches]).swapaxes(2, 3)[:, None]
            @ grad_recurrent_proj
        ).sum(axis=0),
        (grad_step_logits @ np.stack([step.after for step in step_caches])).sum(axis=0),
        grad_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: Weights,
    batches: list[tuple[np.ndarray, np.ndarray]],
    learning_rate: float = 0.03,
) -> None:
    """Apply one in-place Adam update per (windows, labels) batch, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step, (windows, labels) in enumerate(batches):
        grads = compute_gradients(weights, windows, labels)
        clip_divisor = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        step_size = (
            learning_rate
            * (1 - step / len(batches))
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
