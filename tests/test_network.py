"""Test LSTM outputs and gradients against a reference implementation and finite differences."""

import numpy as np
import pytest

from tests import naive
from tickerflow.models import lstm


def random_rows(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(count, 3))


def run_sequence(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return lstm.NetworkStack(weights[None]).run(rows[:, None, None, :2]).ravel()


def finite_differences(loss, weights: np.ndarray) -> np.ndarray:
    steps = 1e-6 * np.eye(len(weights))
    return (
        np.array([loss(weights + step) - loss(weights - step) for step in steps]) / 2e-6
    )


def test_fixed_weights_produce_hand_computed_outputs():
    weights = np.zeros(1297)
    lstm.unpack_weights(weights).input_bias[32:48] = lstm.unpack_weights(
        weights
    ).output[:] = 1
    rows = random_rows(3)
    assert lstm.score_rows(weights, rows[:, :2]) == pytest.approx([2.907196] * 3)
    assert run_sequence(weights, rows) == pytest.approx([2.907196, 4.129894, 4.660828])


@pytest.mark.parametrize("hidden", [1, 8, 16, 32])
def test_outputs_match_reference_implementation(hidden):
    weights = lstm.initial_weights(hidden, 1)
    rows = random_rows(20)
    assert lstm.hidden_units(weights) == hidden
    assert lstm.score_rows(weights, rows[:, :2]) == pytest.approx(
        naive.outputs(weights, rows)
    )
    assert run_sequence(weights, rows) == pytest.approx(
        naive.outputs(weights, rows, carry=True)
    )


def test_run_without_recurrence_matches_row_by_row_outputs():
    stack = np.stack([lstm.initial_weights(4, seed) for seed in range(3)])
    rows = random_rows(50)
    stateless = np.column_stack([naive.outputs(weights, rows) for weights in stack])
    assert lstm.run_without_recurrence(stack, rows[:, :2]) == pytest.approx(stateless)
    lstm.unpack_weights(stack).recurrent[...] = 0
    cell_state = np.zeros((3, 4))
    segments = np.split(rows[:, :2], [0, 21])
    outputs = [
        lstm.run_without_recurrence(stack, segment, cell_state) for segment in segments
    ]
    stateful = np.column_stack(
        [naive.outputs(weights, rows, carry=True) for weights in stack]
    )
    assert np.concatenate(outputs) == pytest.approx(stateful)


def test_outputs_stay_finite_for_extreme_inputs():
    inputs = np.array([[np.inf, -np.inf], [1e308, 1e308]])
    assert np.isfinite(lstm.score_rows(lstm.initial_weights(16, 0), inputs)).all()


def test_backpropagation_through_time_matches_finite_differences():
    weights = lstm.initial_weights(3, 2)
    rows = random_rows(12).reshape(6, 1, 2, 3)
    gradient = lstm.NetworkStack(weights[None], batch=2).gradient(
        rows[..., :2], rows[..., 2], 1 / 6
    )

    def loss(perturbed):
        return sum(
            naive.error(perturbed, rows[:, 0, index], carry=True) ** 2
            for index in range(2)
        )

    assert gradient[0] == pytest.approx(finite_differences(loss, weights), abs=1e-8)


def test_reference_row_gradient_matches_finite_differences():
    weights = lstm.initial_weights(3, 2)
    rows = random_rows(1)
    expected = finite_differences(
        lambda perturbed: naive.error(perturbed, rows) ** 2, weights
    )
    assert naive.row_gradient(weights, rows[0])[1] == pytest.approx(expected, abs=1e-8)
