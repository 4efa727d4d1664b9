"""NumPy implementation of a single-layer LSTM with a linear output, for use inside Spark tasks.

The cell follows Hochreiter and Schmidhuber (1997) with the forget gate of Gers et al. (2000). For
H hidden units, a flat weight vector holds, in row-major order: W (4H x 2), U (4H x H), two gate
biases (4H each), the output weights (H) and the output bias. The 4H rows are the input, forget,
cell and output gates.
"""

import math
from typing import NamedTuple

import numpy as np

HIDDEN = 16
INPUTS = 2

_CACHE_BLOCK_ROWS = 16


class Layers(NamedTuple):
    """Weights and biases unpacked from one flat weight vector or a stack of them."""

    inputs: np.ndarray
    recurrent: np.ndarray
    input_bias: np.ndarray
    recurrent_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def weight_count(hidden: int) -> int:
    """Return the weight vector length for a network with ``hidden`` units."""
    return 4 * hidden * (INPUTS + hidden + 2) + hidden + 1


def hidden_units(weights: np.ndarray) -> int:
    """Infer the hidden size h by inverting ``weight_count``, which is 4h^2 + 17h + 1."""
    return max(math.isqrt(16 * weights.shape[-1] + 273) - 17, 0) // 8


def initial_weights(hidden: int, seed: int) -> np.ndarray:
    """Sample initial weights uniformly between -1 / sqrt(hidden) and 1 / sqrt(hidden)."""
    return np.random.default_rng(seed).uniform(-1, 1, weight_count(hidden)) / math.sqrt(
        hidden
    )


def unpack_weights(weights: np.ndarray) -> Layers:
    """Split flat weight vectors along the last axis into layer weights and biases."""
    hidden = hidden_units(weights)
    stack_shape = weights.shape[:-1]
    gate_rows = 4 * hidden
    offsets = np.cumsum(
        [gate_rows * INPUTS, gate_rows * hidden, gate_rows, gate_rows, hidden]
    )
    w_ih, w_hh, *vectors = np.split(weights, offsets, axis=-1)
    matrices = w_ih.reshape(*stack_shape, gate_rows, INPUTS), w_hh.reshape(
        *stack_shape, gate_rows, hidden
    )
    return Layers(*matrices, *vectors)


def clip_inputs(inputs: np.ndarray, dtype: type) -> np.ndarray:
    """Clip inputs to prevent overflow, at a limit far beyond where every gate saturates."""
    limit = math.sqrt(np.finfo(dtype).max)
    return np.clip(inputs, -limit, limit).astype(dtype, copy=False)


def score_rows(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute one network's output for each input row, starting every row from zero state."""
    params = unpack_weights(weights)
    inputs = clip_inputs(inputs, weights.dtype)
    projected = (
        inputs[:, :1] * params.inputs[:, 0] + inputs[:, 1:] * params.inputs[:, 1]
    )
    input_gate, _, candidate, output_gate = _split_gates(
        projected + (params.input_bias + params.recurrent_bias)
    )
    hidden = _sigmoid(output_gate) * np.tanh(_sigmoid(input_gate) * np.tanh(candidate))
    return (hidden * params.output).sum(axis=1) + params.output_bias


def run_without_recurrence(
    weights: np.ndarray, inputs: np.ndarray, cell: np.ndarray | None = None
) -> np.ndarray:
    """Compute outputs (row x network) for shared inputs when no gate depends on the hidden state.

    All gates can then be precomputed. This applies from zero state, or along a sequence if the
    recurrent weights are zero. For a sequence, pass its ``cell`` state, which is updated in place.
    """
    params = unpack_weights(weights)
    affine = np.concatenate(
        [params.inputs, (params.input_bias + params.recurrent_bias)[..., None]], axis=-1
    )
    gate_weights = [
        w.transpose(1, 0, 2).reshape(INPUTS + 1, -1) for w in _split_gates(affine.mT)
    ]
    augmented = np.column_stack([inputs, np.ones(len(inputs), inputs.dtype)])
    outputs = []
    for block in np.split(
        augmented, range(_CACHE_BLOCK_ROWS, len(augmented), _CACHE_BLOCK_ROWS)
    ):
        shape = (len(block), *params.output.shape)
        input_gate, forget_gate, candidate, output_gate = (
            (block @ w).reshape(shape) for w in gate_weights
        )
        cells = _sigmoid(input_gate) * np.tanh(candidate)
        if cell is not None:
            for step_cell, step_forget in zip(cells, _sigmoid(forget_gate)):
                step_cell += step_forget * cell
                cell[...] = step_cell
        outputs.append(np.vecdot(_sigmoid(output_gate) * np.tanh(cells), params.output))
    return np.concatenate(outputs) + params.output_bias.T


class NetworkStack:
    """A vectorized stack of networks, each processing its own ``batch`` sequences.

    Sequence arrays have the leading axes (time, network, batch). ``state`` holds the hidden and
    cell states and persists between calls.
    """

    def __init__(
        self, weights: np.ndarray, state: np.ndarray | None = None, batch: int = 1
    ):
        params = unpack_weights(weights)
        hidden = hidden_units(weights)
        bias = (params.input_bias + params.recurrent_bias)[..., None]
        # A sigmoid is a rescaled tanh, so one tanh call computes all four gates.
        self._scale = np.repeat([0.5, 0.5, 1, 0.5], hidden).astype(weights.dtype)
        self._shift = 1 - self._scale
        gate_weights = (
            np.concatenate([params.recurrent, params.inputs, bias], axis=-1).mT
            * self._scale
        )
        self._matrix = np.ascontiguousarray(gate_weights)
        self._net = params
        shape = (2, len(weights), batch, hidden)
        self.state = np.zeros(shape, weights.dtype) if state is None else state

    def run(self, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run a forward pass on the first ``inputs.shape[1]`` networks and return their outputs."""
        num_networks = inputs.shape[1]
        gate_weights = self._matrix[:num_networks]
        output_weights = self._net.output[:num_networks, None]
        hidden, cell = self.state[:, :num_networks].copy()
        ones = np.ones_like(hidden[..., :1])
        outputs = np.empty(inputs.shape[:3], hidden.dtype)
        for step, step_inputs in enumerate(inputs):
            augmented = np.concatenate([hidden, step_inputs, ones], axis=-1)
            gates = _split_gates(
                np.tanh(augmented @ gate_weights) * self._scale + self._shift
            )
            input_gate, forget_gate, candidate, output_gate = gates
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            outputs[step] = np.vecdot(hidden, output_weights)
            if cache is not None:
                cache.append((augmented, hidden, gates, prev_cell, tanh_cell))
        self.state[:, :num_networks] = hidden, cell
        return outputs + self._net.output_bias[:num_networks]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of ``sum(sample_weights * (output - target) ** 2)``.

        Runs a forward pass, which advances ``state``, then backpropagates through time.
        """
        cache = []
        d_outputs = 2 * sample_weights * (self.run(inputs, cache) - targets)
        output_weights = self._net.output[:, None]
        d_preactivations = []
        d_hidden = d_cell = 0
        for d_output, (_, hidden, gates, prev_cell, tanh_cell) in zip(
            d_outputs[::-1], cache[::-1]
        ):
            input_gate, forget_gate, candidate, output_gate = gates
            d_hidden = d_hidden + d_output[..., None] * output_weights
            d_cell = d_cell + d_hidden * (output_gate - hidden * tanh_cell)
            d_candidate = d_cell * input_gate
            d_cell = d_cell * forget_gate
            d_gates = [
                d_candidate * candidate * (1 - input_gate),
                d_cell * prev_cell * (1 - forget_gate),
                d_candidate * (1 - candidate * candidate),
                d_hidden * hidden * (1 - output_gate),
            ]
            d_preactivations.append(np.concatenate(d_gates, axis=-1))
            d_hidden = d_preactivations[-1] @ self._net.recurrent
        augmented, hidden = (
            np.concatenate([step[i] for step in cache], axis=1) for i in (0, 1)
        )
        d_gate_weights = np.concatenate(d_preactivations[::-1], axis=1).mT @ augmented
        d_w_hh, d_w_ih, d_bias = np.split(d_gate_weights, [-INPUTS - 1, -1], axis=-1)
        d_outputs = np.concatenate(d_outputs, axis=1)
        grads = [
            d_w_ih,
            d_w_hh,
            d_bias,
            d_bias,
            d_outputs[:, None] @ hidden,
            d_outputs.sum(axis=1),
        ]
        return np.concatenate(
            [grad.reshape(len(d_outputs), -1) for grad in grads], axis=1
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _split_gates(values: np.ndarray) -> list[np.ndarray]:
    size = values.shape[-1] // 4
    return [values[..., start : start + size] for start in range(0, 4 * size, size)]
