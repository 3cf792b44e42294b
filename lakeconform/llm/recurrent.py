"""Small bidirectional recurrent networks for sequence labelling, trained by backpropagation through time.

Arrays are laid out ``(time, direction, unit, sequence)``. One step of many sequences in both directions is then a
single matrix product, and each gate is a contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

type Weights = dict[str, np.ndarray]

# Sequences per batch: enough to amortise numpy call overhead, few enough to fit in the CPU cache.
INFERENCE_BATCH_SIZE = 1_000
# Symbol id for positions past the end of a text. All other ids are byte values.
PADDING_ID = 256


def extract_windows(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    padding: int = PADDING_ID,
) -> np.ndarray:
    """Return ``(time, sequence)`` windows of ``width`` values from ``starts``, with ``padding`` from ``ends`` on."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, values.take(positions, mode="clip").astype(np.intp), padding
    )


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign, ``x / (1 + |x|)``, a much cheaper alternative to ``tanh``."""
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)


def _softsign_gate(values: np.ndarray) -> np.ndarray:
    """Apply softsign, rescaled to the range (0, 1)."""
    result = _softsign(values)
    result *= 0.5
    result += 0.5
    return result


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))


def _softsign_gate_derivative(gates: np.ndarray) -> np.ndarray:
    return 2 * np.square(np.minimum(gates, 1 - gates))


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs


class GRU:
    """The gated recurrent unit of Cho et al. (2014). Weight rows: update gate, reset gate, candidate."""

    blocks = 3
    keeping_block = 0

    @staticmethod
    def step(
        weights: np.ndarray, inputs: np.ndarray, cell_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Run one forward step and return the next hidden state, the cell state and the cache for ``unstep``.

        ``inputs`` is the previous hidden state concatenated with the current input.
        """
        units = cell_state.shape[1]
        gates = _softsign_gate(weights[:, : 2 * units] @ inputs)
        reset_inputs = inputs.copy()
        reset_inputs[:, :units] *= gates[:, units:]
        candidate = _softsign(weights[:, 2 * units :] @ reset_inputs)
        hidden = inputs[:, :units] - candidate
        hidden *= gates[:, :units]
        hidden += candidate
        return hidden, cell_state, (inputs, gates, reset_inputs, candidate)

    @staticmethod
    def unstep(
        weights: np.ndarray,
        cache: tuple,
        d_hidden: np.ndarray,
        d_cell_state: np.ndarray,
    ) -> tuple:
        """Backpropagate one step and return the gradients of its concatenated inputs, cell state and weights."""
        inputs, gates, reset_inputs, candidate = cache
        units = d_hidden.shape[1]
        prev_hidden = inputs[:, :units]
        update = gates[:, :units]
        reset = gates[:, units:]
        d_candidate = d_hidden * (1 - update) * _softsign_derivative(candidate)
        d_inputs = weights[:, 2 * units :].mT @ d_candidate
        d_gates = np.concatenate(
            [d_hidden * (prev_hidden - candidate), d_inputs[:, :units] * prev_hidden], 1
        ) * _softsign_gate_derivative(gates)
        d_inputs[:, :units] = d_inputs[:, :units] * reset + d_hidden * update
        d_inputs += weights[:, : 2 * units].mT @ d_gates
        return (
            d_inputs,
            d_cell_state,
            np.concatenate([d_gates @ inputs.mT, d_candidate @ reset_inputs.mT], 1),
        )


class LSTM:
    """Long short-term memory cell with the ``GRU`` interface. Weight rows: input, forget and output gate, candidate."""

    blocks = 4
    keeping_block = 1

    @staticmethod
    def step(
        weights: np.ndarray, inputs: np.ndarray, cell_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        units = cell_state.shape[1]
        gates = _softsign_gate(weights[:, : 3 * units] @ inputs)
        candidate = _softsign(weights[:, 3 * units :] @ inputs)
        next_cell = gates[:, :units] * candidate
        next_cell += gates[:, units : 2 * units] * cell_state
        activation = _softsign(next_cell)
        return (
            gates[:, 2 * units :] * activation,
            next_cell,
            (inputs, gates, candidate, cell_state, activation),
        )

    @staticmethod
    def unstep(
        weights: np.ndarray,
        cache: tuple,
        d_hidden: np.ndarray,
        d_cell_state: np.ndarray,
    ) -> tuple:
        inputs, gates, candidate, cell_state, activation = cache
        units = d_hidden.shape[1]
        d_next_cell = d_cell_state + d_hidden * gates[
            :, 2 * units :
        ] * _softsign_derivative(activation)
        d_gates = np.concatenate(
            [d_next_cell * candidate, d_next_cell * cell_state, d_hidden * activation],
            1,
        )
        d_candidate = d_next_cell * gates[:, :units] * _softsign_derivative(candidate)
        d_preactivations = np.concatenate(
            [d_gates * _softsign_gate_derivative(gates), d_candidate], 1
        )
        return (
            weights.mT @ d_preactivations,
            d_next_cell * gates[:, units : 2 * units],
            d_preactivations @ inputs.mT,
        )


class Network:
    """An embedding, a bidirectional recurrent layer, and a linear output layer that produces label logits."""

    def __init__(
        self,
        cell: type,
        symbols: int,
        embedding: int,
        units: int,
        labels: int,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        self.cell = cell
        self.units = units
        input_size = units + embedding + 1
        recurrent = rng.normal(0, input_size**-0.5, (2, cell.blocks, units, input_size))
        # The last input is the bias term. Set it to 1 for the update/forget gate so the cell initially retains state.
        recurrent[..., -1] = 0
        recurrent[:, cell.keeping_block, :, -1] = 1
        weights = {
            "embedding": rng.normal(0, 0.5, (embedding, symbols)),
            "recurrent": recurrent.reshape(2, -1, input_size),
            "output": rng.normal(0, 0.1, (labels, 2 * units))
            .reshape(labels, 2, units)
            .swapaxes(0, 1),
            "bias": np.zeros((labels, 1)),
        }
        self.weights: Weights = {
            name: np.ascontiguousarray(value, np.float32)
            for name, value in weights.items()
        }

    def scores(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return ``(time, label, sequence)`` logits for ``(time, sequence)`` symbols.

        If ``tape`` is given, each step's activations are appended to it for ``gradients``.
        """
        weights, units = self.weights, self.units
        num_steps, batch_size = symbols.shape
        embedded = weights["embedding"].take(symbols, axis=1)
        inputs = np.ones((2, weights["recurrent"].shape[2], batch_size), embedded.dtype)
        hidden = cell_state = np.zeros((2, units, batch_size), embedded.dtype)
        logits = np.tile(weights["bias"], (num_steps, 1, batch_size))
        for step in range(num_steps):
            inputs[:, :units] = hidden
            inputs[0, units:-1] = embedded[:, step]
            inputs[1, units:-1] = embedded[:, -1 - step]
            hidden, cell_state, cache = self.cell.step(
                weights["recurrent"], inputs, cell_state
            )
            forward, backward = weights["output"] @ hidden
            logits[step] += forward
            logits[-1 - step] += backward
            if tape is not None:
                tape.append((hidden, cache))
                inputs = inputs.copy()
        return logits

    def gradients(
        self, symbols: np.ndarray, tape: list, d_logits: np.ndarray
    ) -> Weights:
        """Backpropagate ``d_logits`` through time and return the weight gradients."""
        weights, units = self.weights, self.units
        d_outputs = np.stack([d_logits, d_logits[::-1]], 1)
        d_hidden_states = weights["output"].mT @ d_outputs
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_embedded = np.zeros(
            (len(weights["embedding"]), *symbols.shape), d_logits.dtype
        )
        d_hidden = d_cell_state = np.zeros_like(d_hidden_states[0])
        for step in reversed(range(len(tape))):
            d_inputs, d_cell_state, d_weights = self.cell.unstep(
                weights["recurrent"],
                tape[step][1],
                d_hidden + d_hidden_states[step],
                d_cell_state,
            )
            d_hidden = d_inputs[:, :units]
            d_recurrent += d_weights
            d_embedded[:, step] += d_inputs[0, units:-1]
            d_embedded[:, -1 - step] += d_inputs[1, units:-1]
        vocab_size = weights["embedding"].shape[1]
        return {
            "embedding": np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), vocab_size)
                    for row in d_embedded
                ]
            ),
            "recurrent": d_recurrent,
            "output": (d_outputs @ np.stack([hidden for hidden, _ in tape]).mT).sum(0),
            "bias": d_logits.sum((0, 2))[:, None],
        }


def minimise(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam, with gradient norm clipping and linear learning rate decay to zero."""
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        grads = compute_gradients()
        clip_divisor = max(
            1.0, np.sqrt(sum(float((grad * grad).sum()) for grad in grads.values()))
        )
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moment[name] += 0.1 * (grad / clip_divisor - first_moment[name])
            second_moment[name] += 0.01 * (
                (grad / clip_divisor) ** 2 - second_moment[name]
            )
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
