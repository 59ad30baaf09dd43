"""A gated recurrent network over symbols with a class-factored softmax: the work inside a task.

P(symbol | past) = P(class | state) * P(symbol | class, state). Classes are ranges of symbols, so a
step costs about twice the square root of what a flat softmax would. Many sequences advance side by
side as lanes; activations have a column per lane.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from curbcast.llm.arrays import concat_ranges, runs

# The symbol that ends every sequence, and the input from which the next one starts afresh.
END_SYMBOL = 0

_SCORING_BATCH_SIZE = 8192
_ADAM_BETAS = 0.9, 0.99


class GRUWeights(NamedTuple):
    """Views of one flat vector. Gate rows are in the order update, reset, candidate."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_symbol: np.ndarray
    symbol_bias: np.ndarray


@dataclass(frozen=True)
class GRUNetwork:
    """The shape of the network. Class c has the symbols from `class_bounds[c]` up to the next."""

    class_bounds: np.ndarray
    width: int

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        symbols = self.class_bounds[-1]
        classes = len(self.class_bounds) - 1
        width = self.width
        gates = [(3 * width, width), (3 * width, width), (3 * width, 1)]
        output = [(classes, width), (classes, 1), (symbols, width), (symbols, 1)]
        return [(width, symbols), *gates, *output]

    def weights(self, flat: np.ndarray) -> GRUWeights:
        """Name the parts of a vector of weights or gradients."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return GRUWeights(*map(np.reshape, parts, self._shapes))

    def initial(self, frequencies: np.ndarray) -> np.ndarray:
        """Random gates, and an output layer that starts by predicting these symbol frequencies."""
        flat = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        weights = self.weights(flat)
        random = np.random.default_rng(0)
        for matrix in weights[:3]:
            matrix[:] = random.normal(0, self.width**-0.5, matrix.shape)
        # Units start with memories from one step to some dozens.
        weights.gate_bias[: self.width, 0] = np.linspace(-1, 3, self.width)
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(frequencies, self.class_bounds[:-1])
        )
        weights.symbol_bias[:, 0] = np.log(frequencies)
        return flat

    def log_likelihoods(
        self, flat: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """The natural log probability of each whole sequence, which ends in END.

        Lanes are sorted by length and drop out as they end. They advance in windows of bounded
        size, and each keeps its state from one window to the next.
        """
        weights = self.weights(flat)
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((self.width, len(lengths)), flat.dtype)
        totals = np.zeros(len(lengths))
        for first, steps in zip(*runs(np.cumsum(running) // _SCORING_BATCH_SIZE)):
            lanes = running[first : first + steps]
            sequence = longest_first[concat_ranges(0, lanes)]
            places = bounds[sequence] + np.repeat(
                np.arange(first, first + steps), lanes
            )
            # Before a sequence's first symbol stands another sequence's END, or the very last one.
            driven = _project_inputs(
                weights, weights.embeddings.take(symbols[places - 1], axis=1)
            )
            states = np.empty((self.width, len(places)), flat.dtype)
            at = 0
            for count in lanes.tolist():
                state = _gru_step(
                    weights, driven[:, at : at + count], state[:, :count]
                )[0]
                states[:, at : at + count] = state
                at += count
            scores = self._predict(weights, states, symbols[places])
            totals += np.bincount(sequence, scores, len(totals))
        return totals

    def train(
        self,
        flat: np.ndarray,
        symbols: np.ndarray,
        rate: float,
        window: int,
        max_lanes: int,
    ) -> np.ndarray:
        """The weights after one pass of Adam over the symbols, with an update per window."""
        lanes = max(1, min(max_lanes, len(symbols) // (64 * window)))
        steps = -(-len(symbols) // lanes)
        # The last lane is filled up from the start of the data.
        places = np.arange(lanes * steps).reshape(lanes, steps).T
        flat, state = flat.copy(), np.zeros((self.width, lanes), flat.dtype)
        mean = np.zeros_like(flat)
        square = np.zeros_like(flat)
        for update, first in enumerate(range(0, steps, window), 1):
            here = places[first : first + window]
            inputs = symbols.take(here - 1, mode="wrap")
            targets = symbols.take(here, mode="wrap")
            gradient, state = self.gradient(flat, inputs, targets, state)
            gradient /= targets.size
            mean += (1 - _ADAM_BETAS[0]) * (gradient - mean)
            square += (1 - _ADAM_BETAS[1]) * (gradient**2 - square)
            spread = np.sqrt(square / (1 - _ADAM_BETAS[1] ** update)) + 1e-5
            flat -= rate * (1 - first / steps) * mean / spread
        return flat

    def gradient(
        self,
        flat: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's negative log-likelihood, and the state after the window.

        Inputs and targets have a row per step. Backpropagation stops at the incoming state.
        """
        gradient, width = np.zeros_like(flat), self.width
        weights = self.weights(flat)
        slopes = self.weights(gradient)
        tape, states = [], []
        for symbols in inputs:
            embedded = weights.embeddings.take(symbols, axis=1)
            goes_on = (symbols != END_SYMBOL).astype(flat.dtype)
            before = state * goes_on
            state, *inner = _gru_step(
                weights, _project_inputs(weights, embedded), before
            )
            tape.append((embedded, goes_on, before, *inner))
            states.append(state)
        d_states = self._predict(weights, np.hstack(states), targets.ravel(), slopes)

        d_state, d_embedded = 0, []
        d_gates = np.empty((3 * width, inputs.shape[1]), flat.dtype)
        for d_output in np.hsplit(d_states, len(inputs))[::-1]:
            embedded, goes_on, before, gates, recalled, candidate = tape.pop()
            d_state = d_state + d_output
            d_kept = d_state * gates[:width]
            d_gates[2 * width :] = (d_state - d_kept) * (1 - candidate * candidate)
            np.multiply(d_state, before - candidate, out=d_gates[:width])
            np.multiply(d_gates[2 * width :], recalled, out=d_gates[width : 2 * width])
            d_gates[: 2 * width] *= gates * (1 - gates)
            slopes.from_input[:] += d_gates @ embedded.T
            slopes.gate_bias[:, 0] += _row_sums(d_gates)
            d_embedded.append(weights.from_input.T @ d_gates)
            d_gates[2 * width :] *= gates[width:]
            slopes.from_state[:] += d_gates @ before.T
            d_state = (d_kept + weights.from_state.T @ d_gates) * goes_on
        symbols = inputs.ravel().astype(np.intp)
        for row, values in zip(slopes.embeddings, np.hstack(d_embedded[::-1])):
            row[:] = np.bincount(symbols, values, len(row))
        return gradient, state

    def _predict(
        self,
        weights: GRUWeights,
        states: np.ndarray,
        targets: np.ndarray,
        slopes: GRUWeights | None = None,
    ) -> np.ndarray:
        """The targets' log probabilities or, given `slopes` to fill, the states' gradient."""
        sizes = np.diff(self.class_bounds)
        classes = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes).take(targets)
        order = np.argsort(classes, kind="stable")
        rows = np.ascontiguousarray(states.T).take(order, axis=0)
        classes, targets = classes[order], targets[order]

        into = slopes and (slopes.to_class, slopes.class_bias)
        result = _softmax_layer(
            weights.to_class, weights.class_bias, rows, classes, into
        )
        for first, count in zip(*runs(classes)):
            own = slice(first, first + count)
            number = classes[first]
            members = slice(*self.class_bounds[number : number + 2])
            if members.stop - members.start > 1:
                layer = weights.to_symbol[members], weights.symbol_bias[members]
                into = slopes and (
                    slopes.to_symbol[members],
                    slopes.symbol_bias[members],
                )
                result[own] += _softmax_layer(
                    *layer, rows[own], targets[own] - members.start, into
                )
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return result.take(back, axis=0).T


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _project_inputs(weights: GRUWeights, embedded: np.ndarray) -> np.ndarray:
    driven = weights.from_input @ embedded
    driven += weights.gate_bias
    return driven


def _gru_step(
    weights: GRUWeights, driven: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The next state, and what backpropagation needs: both gates, the recall and the candidate."""
    width = len(state)
    recurrent = weights.from_state @ state
    gates = recurrent[: 2 * width]
    recalled = recurrent[2 * width :]
    gates += driven[: 2 * width]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate = np.tanh(driven[2 * width :] + gates[width:] * recalled)
    return candidate + gates[:width] * (state - candidate), gates, recalled, candidate


def _softmax_layer(
    matrix: np.ndarray,
    bias: np.ndarray,
    rows: np.ndarray,
    targets: np.ndarray,
    slopes: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """One softmax layer, with the same two kinds of result as `Network._predict`."""
    odds = matrix @ rows.T
    chosen = targets.astype(np.intp) * len(rows) + np.arange(len(rows))
    odds += bias
    odds -= odds.max(axis=0)
    if not slopes:
        return odds.take(chosen) - np.log(np.exp(odds, out=odds).sum(axis=0))
    np.exp(odds, out=odds)
    odds *= 1 / odds.sum(axis=0)
    odds.ravel()[chosen] -= 1
    slopes[0][:] = odds @ rows
    slopes[1][:, 0] = _row_sums(odds)
    return odds.T @ matrix
