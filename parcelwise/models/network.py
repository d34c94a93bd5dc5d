"""Batched forward and backward passes for a small ReLU network, run inside Spark tasks.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard Adam decay rates and epsilon (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8
# Leaves headroom to standardise an input and apply weights without overflow.
MAX_INPUT_MAGNITUDE = 1e290


class Layer(NamedTuple):
    """A dense layer, where unit ``j`` computes ``weight[j] @ inputs + bias[j]``."""

    weight: np.ndarray
    bias: np.ndarray


class InputSpec(NamedTuple):
    """The indices of the raw feature ``columns`` that a network uses, and their standardisation parameters."""

    columns: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def of(self, raw: np.ndarray) -> np.ndarray:
        """Select and standardise the inputs. Rows that would overflow to NaN are scaled down proportionally."""
        selected = raw[:, self.columns]
        downscale_factor = np.maximum(
            np.abs(selected).max(axis=1, keepdims=True) / MAX_INPUT_MAGNITUDE, 1
        )
        return (selected / downscale_factor - self.mean) / self.scale

    def spread(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Scatter per-input values to their raw feature positions, filling unused features with 0."""
        expanded = np.zeros((len(values), n_features))
        expanded[:, self.columns] = values
        return expanded


def layer_views(parameters: np.ndarray, layer_sizes: Sequence[int]) -> list[Layer]:
    """Return layers shaped by ``layer_sizes`` as views into the flat ``parameters`` array."""
    layers, offset = [], 0
    for n_inputs, n_units in pairwise(layer_sizes):
        bias_offset = offset + n_inputs * n_units
        weight = parameters[offset:bias_offset].reshape(n_units, n_inputs)
        offset = bias_offset + n_units
        layers.append(Layer(weight, parameters[bias_offset:offset]))
    return layers


def to_matrix(list_array: pa.Array, n_columns: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix. Null elements become NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _forward(
    layers: Sequence[Layer],
    inputs: np.ndarray,
    dropout_masks: Sequence[np.ndarray] = (),
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run a forward pass and return the outputs and each layer's input. ``dropout_masks`` scale the hidden units."""
    activations = [inputs]
    for index, (weight, bias) in enumerate(layers[:-1]):
        hidden = np.maximum(activations[-1] @ weight.T + bias, 0)
        activations.append(hidden * dropout_masks[index] if dropout_masks else hidden)
    return activations[-1] @ layers[-1].weight[0] + layers[-1].bias[0], activations


def outputs(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Return the network's scalar output for each row of ``inputs``."""
    return _forward(layers, inputs)[0]


def outputs_and_gradients(
    layers: Sequence[Layer], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's output and exact input gradient. The ReLU derivative is 0 at or below 0."""
    predictions, activations = _forward(layers, inputs)
    gradient = np.broadcast_to(layers[-1].weight, activations[-1].shape)
    for layer, hidden in zip(reversed(layers[:-1]), reversed(activations)):
        gradient = (gradient * (hidden > 0)) @ layer.weight
    return predictions, gradient


def adam_pass(
    state: np.ndarray,
    layer_sizes: Sequence[int],
    batches: Iterable[np.ndarray],
    completed_steps: int,
    learning_rate: float,
    dropout: float,
    rng: np.random.Generator,
) -> float:
    """Take one Adam step on the mean squared error of each batch, whose last column is the target.

    The three rows of ``state`` hold the parameters and Adam's first and second moments, all updated in place.
    Returns the sum of squared errors, with each batch measured before its update.
    """
    parameters, first_moment, second_moment = state
    gradient = np.empty_like(parameters)
    layers = layer_views(parameters, layer_sizes)
    layer_grads = layer_views(gradient, layer_sizes)
    keep_prob = 1 - dropout
    squared_error = 0.0
    for step, batch in enumerate(batches, completed_steps + 1):
        dropout_masks = [
            (rng.random((len(batch), n)) < keep_prob) / keep_prob
            for n in layer_sizes[1:-1]
            if dropout
        ]
        predictions, activations = _forward(layers, batch[:, :-1], dropout_masks)
        error = predictions - batch[:, -1]
        squared_error += error @ error

        upstream_grad = error[:, None] * (2 / len(batch))
        for index in reversed(range(len(layers))):
            np.matmul(
                upstream_grad.T, activations[index], out=layer_grads[index].weight
            )
            upstream_grad.sum(axis=0, out=layer_grads[index].bias)
            if index:
                upstream_grad = (upstream_grad @ layers[index].weight) * (
                    (activations[index] > 0) / keep_prob
                )

        first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
        second_moment += (1 - ADAM_BETA2) * (gradient * gradient - second_moment)
        denominator = np.sqrt(second_moment / (1 - ADAM_BETA2**step)) + ADAM_EPSILON
        parameters -= (
            learning_rate / (1 - ADAM_BETA1**step) * first_moment / denominator
        )
    return float(squared_error)
