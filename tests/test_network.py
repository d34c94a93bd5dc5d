"""Tests that check the network's gradients against finite differences."""

from __future__ import annotations

import numpy as np
import pytest

from parcelwise.models.network import (
    ADAM_BETA1,
    Layer,
    adam_pass,
    layer_views,
    outputs,
    outputs_and_gradients,
)

LAYER_SIZES = (3, 5, 4, 1)
N_PARAMETERS = 49
STEP = 1e-6


def central_differences(function, point: np.ndarray) -> np.ndarray:
    perturbations = np.eye(point.shape[-1]) * STEP
    return np.array(
        [function(point + delta) - function(point - delta) for delta in perturbations]
    ).T / (2 * STEP)


def test_input_gradients():
    rng = np.random.default_rng(0)
    layers = layer_views(rng.normal(size=N_PARAMETERS), LAYER_SIZES)
    inputs = rng.normal(size=(20, 3))
    _, gradients = outputs_and_gradients(layers, inputs)
    numerical_gradients = central_differences(lambda x: outputs(layers, x), inputs)
    np.testing.assert_allclose(gradients, numerical_gradients, atol=1e-7)


def test_relu_gradient_is_zero_at_zero():
    layers = [
        Layer(np.array([[1.0], [2.0]]), np.array([-1.0, 0.0])),
        Layer(np.ones((1, 2)), np.zeros(1)),
    ]
    result, gradient = outputs_and_gradients(layers, np.array([[1.0]]))
    assert (result.tolist(), gradient.tolist()) == ([2], [[2]])


@pytest.mark.parametrize("dropout", [0.0, 0.4])
def test_first_adam_step_follows_loss_gradient(dropout):
    rng = np.random.default_rng(1)
    initial_parameters = rng.normal(size=N_PARAMETERS)
    batch = rng.normal(size=(16, 4))

    def run_adam_step(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        state = np.array([parameters, np.zeros(N_PARAMETERS), np.zeros(N_PARAMETERS)])
        total_loss = adam_pass(
            state, LAYER_SIZES, [batch], 0, 0.01, dropout, np.random.default_rng(2)
        )
        return total_loss / len(batch), state

    gradient = central_differences(
        lambda parameters: run_adam_step(parameters)[0], initial_parameters
    )
    parameters, first_moment, _ = run_adam_step(initial_parameters)[1]
    np.testing.assert_allclose(first_moment / (1 - ADAM_BETA1), gradient, atol=1e-6)
    np.testing.assert_allclose(
        parameters,
        initial_parameters - 0.01 * gradient / (np.abs(gradient) + 1e-8),
        atol=1e-6,
    )
