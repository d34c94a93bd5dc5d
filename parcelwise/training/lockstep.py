"""Vectorized Adam training of multiple network replicas, each on its own data. Runs inside Spark tasks.

With small batches, NumPy call overhead dominates each step. Stacking the replicas amortizes that overhead.
Each replica still performs the same updates as :func:`parcelwise.models.network.adam_pass`, and its result
is bitwise identical regardless of which other replicas are in the stack.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

from parcelwise.models.network import ADAM_BETA1, ADAM_BETA2, ADAM_EPSILON, layer_views

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rows per replica to upcast to float64 at a time.
_ROWS_PER_CHUNK = 512
# The moments of a dead unit decay to subnormal floats, which are very slow and too small to change the weights.
_NEGLIGIBLE_MOMENT = 1e-200
# The state is stored divided by these factors, so gradients can be added to the moments without scaling.
_ADAM_STATE_SCALES = np.array([[1], [1 - ADAM_BETA1], [1 - ADAM_BETA2]])


class _NetworkStack:
    """Stacked network replicas with preallocated buffers. Activations are indexed by (network, replica, row, unit).

    Biases are stored as the weights of an extra input fixed at 1. Steps allocate no memory, and no matmul
    has a transposed right operand, for which BLAS has no fast path on small matrices.
    """

    def __init__(
        self, states: np.ndarray, sizes: Sequence[int], n_copies: int, batch_size: int
    ):
        layer_indices = [
            np.column_stack(layer).T
            for layer in layer_views(np.arange(states.shape[-1]), sizes)
        ]
        self.order = np.concatenate(layer_indices, axis=None)
        stack_shape = (len(states), n_copies)
        self.state = np.empty((3, *stack_shape, len(self.order)))
        self.state[:] = (states[..., self.order] / _ADAM_STATE_SCALES).swapaxes(0, 1)[
            :, :, None
        ]
        self.parameters, self.mean, self.variance = self.state
        self.gradient = np.empty_like(self.parameters)

        def split_by_layer(flat: np.ndarray) -> list[np.ndarray]:
            parts = np.split(
                flat, np.cumsum([indices.size for indices in layer_indices]), axis=-1
            )
            return [
                part.reshape(*stack_shape, *indices.shape)
                for part, indices in zip(parts, layer_indices)
            ]

        def split_by_hidden_layer(flat: np.ndarray) -> list[np.ndarray]:
            return [
                part.reshape(*stack_shape, batch_size, -1)
                for part in np.split(flat, ends[:-1])
            ]

        ends = np.cumsum(
            [
                len(states) * n_copies * batch_size * (n_units + 1)
                for n_units in sizes[1:-1]
            ]
        )
        self.activations = np.ones(ends[-1])
        self.gates = np.empty(ends[-1])
        self.is_active = np.empty(ends[-1], bool)
        weights = split_by_layer(self.parameters)
        weight_grads = split_by_layer(self.gradient)
        hidden = split_by_hidden_layer(self.activations)
        gates = split_by_hidden_layer(self.gates)
        zeros, hidden_grads = (
            {layer.shape: np.zeros_like(layer) for layer in hidden} for _ in range(2)
        )
        self.rising = [
            (weight, layer, layer[..., :-1], zeros[layer.shape])
            for weight, layer in zip(weights, hidden)
        ]
        self.falling = [
            (
                layer.mT,
                weight_grad,
                weight.mT,
                weight.mT.copy(),
                hidden_grads[layer.shape],
                gate,
                gate[..., :-1],
            )
            for layer, weight_grad, weight, gate in zip(
                hidden, weight_grads[1:], weights[1:], gates
            )
        ][::-1]
        self.output_weight = weights[-1]
        self.input_slope = weight_grads[0]

    def state_of(self, replica: int) -> np.ndarray:
        scaled_state = self.state[:, :, replica].swapaxes(0, 1)
        states = np.empty(scaled_state.shape)
        states[..., self.order] = scaled_state * _ADAM_STATE_SCALES
        return states

    def forget_negligible_moments(self) -> None:
        moments = self.state[1:]
        moments[np.abs(moments) < _NEGLIGIBLE_MOMENT] = 0

    def forward(
        self, inputs: np.ndarray, masks: Sequence[np.ndarray], out: np.ndarray
    ) -> None:
        for index, (weight, hidden, units, zeros) in enumerate(self.rising):
            np.matmul(inputs, weight, units)
            inputs = np.maximum(hidden, zeros, out=hidden)
            if masks:
                units *= masks[index]
        np.matmul(inputs, self.output_weight, out)

    def backward(
        self, inputs: np.ndarray, upstream_grad: np.ndarray, keep: float
    ) -> None:
        self.gates[:] = np.greater(self.activations, 0.0, self.is_active).view(np.uint8)
        if keep < 1:
            self.gates /= keep
        for (
            hidden_t,
            weight_grad,
            weight_t,
            weight_t_buffer,
            hidden_grad,
            gate,
            unit_grad,
        ) in self.falling:
            np.matmul(hidden_t, upstream_grad, weight_grad)
            weight_t_buffer[...] = weight_t
            gate *= np.matmul(upstream_grad, weight_t_buffer, hidden_grad)
            upstream_grad = unit_grad
        np.matmul(inputs.mT, upstream_grad, self.input_slope)

    def descend(
        self, step_size: np.ndarray | float, epsilon: np.ndarray | float
    ) -> None:
        buffer = self.gradient
        self.mean *= ADAM_BETA1
        self.mean += buffer
        self.variance *= ADAM_BETA2
        self.variance += np.multiply(buffer, buffer, buffer)
        np.sqrt(self.variance, buffer)
        buffer += epsilon
        np.divide(self.mean, buffer, buffer)
        buffer *= step_size
        self.parameters -= buffer


def _dropout_masks(
    randoms: Sequence[np.random.Generator],
    n_rows: np.ndarray,
    sizes: Sequence[int],
    batch_size: int,
    keep: float,
) -> list[np.ndarray]:
    masks = [np.zeros((len(randoms), batch_size, n_units)) for n_units in sizes[1:-1]]
    for mask in masks:
        for replica_mask, rng, n in zip(mask, randoms, n_rows):
            replica_mask[:n] = (rng.random((n, replica_mask.shape[1])) < keep) / keep
    return masks


def _per_step(values: np.ndarray) -> Sequence[np.ndarray | float]:
    """Return per-replica values for each step, or one scalar per step (faster to apply) if all replicas match."""
    return (
        values[:, 0].tolist() if (values == values[:, :1]).all() else values[:, :, None]
    )


def run_adam_passes(
    state: np.ndarray,
    sizes: Sequence[int],
    tables: Sequence[np.ndarray],
    batch_size: int,
    passes_done: int,
    learning_rate: float,
    dropout: float,
    randoms: Sequence[np.random.Generator],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Train one replica of ``state`` on each of ``tables``, in sequential mini-batches of ``batch_size`` rows.

    The last column of each table is the target. Returns each replica's state and sum of squared errors, with
    each row's error measured just before its update. A leading axis on ``state`` holds multiple networks that
    all train on the same batches; each replica's state and error then have that axis too.
    """
    lengths = np.array([len(table) for table in tables])
    # Cap the batch size at the longest table to avoid oversized buffers.
    batch_size = min(batch_size, max(int(lengths.max()), 1))
    n_steps = -(-lengths // batch_size)
    replicas_by_last_step = {
        int(last_step): np.flatnonzero(n_steps == last_step) for last_step in n_steps
    }
    networks = state.reshape(-1, *state.shape[-2:])
    stack = _NetworkStack(networks, sizes, len(tables), batch_size)
    keep_prob = 1 - dropout
    states = [state] * len(tables)
    squared_errors = np.zeros((len(tables), len(networks)))
    steps_per_chunk = max(_ROWS_PER_CHUNK // batch_size, 1)
    rows = np.empty((len(tables), steps_per_chunk * batch_size, sizes[0] + 1))
    batches = rows.reshape(len(tables), steps_per_chunk, batch_size, -1).swapaxes(0, 1)
    errors = np.zeros((steps_per_chunk, len(networks), len(tables), batch_size, 1))
    upstream_grad = np.empty_like(errors[0])

    for start_step in range(0, n_steps.max(), steps_per_chunk):
        for replica_rows, table in zip(rows, tables):
            chunk = table[
                start_step * batch_size : (start_step + steps_per_chunk) * batch_size
            ]
            replica_rows[: len(chunk)], replica_rows[len(chunk) :] = chunk, 0
        targets = batches[:, None, :, :, -1:].copy()
        rows[:, :, -1] = 1
        steps = np.arange(start_step, start_step + steps_per_chunk)[:, None]
        # Padding rows get zero weight, and each replica's state is captured right after its last step.
        n_rows = np.clip(lengths - steps * batch_size, 0, batch_size)[
            :, None, :, None, None
        ]
        valid_mask = np.arange(batch_size)[:, None] < n_rows
        grad_scales = valid_mask * (2 / np.maximum(n_rows, 1))
        timesteps = passes_done * n_steps + steps + 1
        rms_correction = np.sqrt((1 - ADAM_BETA2) / (1 - ADAM_BETA2**timesteps))
        step_sizes = _per_step(
            learning_rate
            * (1 - ADAM_BETA1)
            / (1 - ADAM_BETA1**timesteps)
            / rms_correction
        )
        epsilons = _per_step(ADAM_EPSILON / rms_correction)

        stack.forget_negligible_moments()
        for offset in range(min(steps_per_chunk, n_steps.max() - start_step)):
            masks = (
                _dropout_masks(
                    randoms, n_rows[offset].ravel(), sizes, batch_size, keep_prob
                )
                if dropout
                else ()
            )
            inputs, error = batches[offset], errors[offset]
            stack.forward(inputs, masks, error)
            error -= targets[offset]
            stack.backward(
                inputs,
                np.multiply(error, grad_scales[offset], upstream_grad),
                keep_prob,
            )
            stack.descend(step_sizes[offset], epsilons[offset])
            for replica in replicas_by_last_step.get(start_step + offset + 1, ()):
                states[replica] = stack.state_of(replica).reshape(state.shape)
        replica_sq_errors = np.square(np.where(valid_mask, errors, 0)).swapaxes(0, 2)
        squared_errors += (
            np.ascontiguousarray(replica_sq_errors)
            .reshape(*squared_errors.shape, -1)
            .sum(axis=-1)
        )
    return states, squared_errors.reshape(len(tables), *state.shape[:-2])
