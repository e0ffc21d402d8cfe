"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax, for use inside one task.

The network reads and predicts symbols, which are numbered so that each class is a range of them. Many documents
run side by side in lanes, and each lane is read in windows with its state carried from one to the next.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from vigilake.llm.batches import concat_ranges, run_starts

# Closes every document. As an input it resets the state, so no document sees the one before it in its lane.
END_TOKEN_ID = 0
PAD_TOKEN_ID = np.iinfo(np.uint16).max

_MAX_BATCH_SIZE = 256
_MIN_UPDATES = 48


class Weights(NamedTuple):
    """Views of one flat vector. The three gates are, in order, update, reset and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_symbol: np.ndarray
    symbol_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """What a window's forward pass leaves for the backward pass, by step and lane."""

    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    """Class `c` holds the symbols from `class_bounds[c]` up to `class_bounds[c + 1]`."""

    class_bounds: np.ndarray
    width: int
    window: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls,
        masses: np.ndarray,
        class_bounds: np.ndarray,
        width: int,
        window: int,
        seed: int,
    ) -> "Network":
        """A network that predicts each symbol in proportion to its mass, whatever came before."""
        size = sum(map(math.prod, _parameter_shapes(class_bounds, width)))
        network = cls(class_bounds, width, window, np.zeros(size, np.float32))
        weights = network.views(network.parameters)
        random = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[...] = random.normal(0, width**-0.5, matrix.shape)
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(masses, class_bounds[:-1]) / masses.sum()
        )
        weights.symbol_bias[:, 0] = np.log(masses / masses.sum())
        return network

    def views(self, vector: np.ndarray) -> Weights:
        """A vector of parameters, or of their gradients, by name."""
        shapes = _parameter_shapes(self.class_bounds, self.width)
        parts = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log probability of each document. `symbols` holds them all, each closed by `END`."""
        lanes = int(np.clip(len(symbols) // lengths.max(), 1, _MAX_BATCH_SIZE))
        lane, offset = _pack_sequences(lengths, lanes)
        places = concat_ranges(offset, lengths) * lanes + np.repeat(lane, lengths)
        stream = np.full(((offset + lengths).max() + 1, lanes), PAD_TOKEN_ID, np.uint16)
        stream[1:].reshape(-1)[places] = symbols

        weights = self.views(self.parameters)
        state = np.zeros((lanes, self.width), np.float32)
        scores = []
        for inputs, targets in self._windows(stream):
            states = _forward(weights, inputs, state).states
            scores.append(self._predict(weights, states, targets)[0])
            state = states[-1]
        return np.add.reduceat(
            np.concatenate(scores)[places],
            np.cumsum(lengths) - lengths,
            dtype=np.float64,
        )

    def learn(self, symbols: np.ndarray, optimiser: "Adam") -> None:
        """Go once over a run of documents, with one update for each window: truncated backpropagation through time."""
        lanes = int(
            np.clip(len(symbols) // (self.window * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        steps = -(-len(symbols) // lanes)
        targets = np.pad(
            symbols, (0, lanes * steps - len(symbols)), constant_values=PAD_TOKEN_ID
        ).reshape(lanes, steps)
        stream = np.vstack(
            [np.append(END_TOKEN_ID, targets[:-1, -1]).astype(np.uint16), targets.T]
        )
        state = np.zeros((lanes, self.width), np.float32)
        for inputs, targets in self._windows(stream):
            _, gradient, state = self.loss_and_gradient(inputs, targets, state)
            optimiser.update(self.parameters, gradient / targets.size)

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """One window's negative log-likelihood, its gradient, and the state to carry on with."""
        gradient = np.zeros_like(self.parameters)
        weights = self.views(self.parameters)
        slopes = self.views(gradient)
        trace = _forward(weights, inputs, state)
        scores, by_state = self._predict(weights, trace.states, targets, slopes)
        _backward(weights, inputs, trace, by_state.reshape(trace.states.shape), slopes)
        return -scores.sum(dtype=np.float64), gradient, trace.states[-1]

    def _windows(self, stream: np.ndarray):
        for start in range(0, len(stream) - 1, self.window):
            part = np.ascontiguousarray(stream[start : start + self.window + 1])
            yield np.where(part[:-1] == PAD_TOKEN_ID, END_TOKEN_ID, part[:-1]), part[1:]

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        slopes: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """log P(class | state) + log P(symbol | class, state) of each target; with `slopes`, also its gradients."""
        order = np.argsort(targets.ravel(), kind="stable")
        targets, states = targets.ravel()[order], states.reshape(-1, self.width).take(
            order, axis=0
        )
        cuts = np.searchsorted(targets, self.class_bounds)
        scores = np.zeros(len(order), states.dtype)
        by_state = np.zeros_like(states) if slopes else None

        def softmax(
            matrix: str, bias: str, options: slice, rows: slice, chosen: np.ndarray
        ) -> None:
            logits = getattr(weights, matrix)[options] @ states[rows].T
            logits += getattr(weights, bias)[options]
            logits -= logits.max(axis=0)
            picks = chosen * len(chosen) + np.arange(len(chosen))
            scores[rows] += logits.ravel()[picks]
            totals = np.exp(logits, out=logits).sum(axis=0)
            scores[rows] -= np.log(totals)
            if slopes:
                errors = np.multiply(logits, 1 / totals, out=logits)
                errors.ravel()[picks] -= 1
                getattr(slopes, matrix)[options] = errors @ states[rows]
                getattr(slopes, bias)[options, 0] = errors.sum(axis=1)
                by_state[rows] += errors.T @ getattr(weights, matrix)[options]

        classes = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        softmax("to_class", "class_bias", slice(None), slice(cuts[-1]), classes)
        for (first, last), (start, end) in zip(
            pairwise(self.class_bounds), pairwise(cuts)
        ):
            if last - first > 1 and end > start:
                softmax(
                    "to_symbol",
                    "symbol_bias",
                    slice(first, last),
                    slice(start, end),
                    targets[start:end] - first,
                )

        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return scores[back], by_state.take(back, axis=0) if slopes else None


@dataclass
class Adam:
    """The optimiser of Kingma and Ba (2015). Its steps are bounded, so gradients need no clipping."""

    rate: float
    steps: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def update(self, parameters: np.ndarray, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient * gradient
        unbiased_rate = (
            self.rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        )
        parameters -= unbiased_rate * self.mean / (np.sqrt(self.square) + 1e-6)


def _parameter_shapes(class_bounds: np.ndarray, width: int) -> list[tuple[int, ...]]:
    classes = len(class_bounds) - 1
    symbols = int(class_bounds[-1])
    gates = [(3, width, width), (3, width, width), (3, 1, width)]
    return [
        (symbols, width),
        *gates,
        (classes, width),
        (classes, 1),
        (symbols, width),
        (symbols, 1),
    ]


def _pack_sequences(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """The lane and offset of each document: longest first, each into the lane that is emptiest."""
    lane = np.empty_like(lengths)
    offset = np.empty_like(lengths)
    filled = [(0, number) for number in range(lanes)]
    for document in np.argsort(-lengths, kind="stable").tolist():
        offset[document], lane[document] = used, number = filled[0]
        heapq.heapreplace(filled, (used + int(lengths[document]), number))
    return lane, offset


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    by_symbol = weights.embedding @ weights.from_input + weights.gate_bias
    rows = inputs[:, None, :] + len(weights.embedding) * np.arange(3)[:, None]
    gates = by_symbol.reshape(-1, state.shape[1]).take(rows, axis=0)
    recurrent, (before, states) = np.empty_like(gates), np.empty(
        (2, len(inputs), *state.shape), gates.dtype
    )
    for step, begins in enumerate(inputs == END_TOKEN_ID):
        earlier = before[step]
        switches = gates[step, :2]
        candidate = gates[step, 2]
        earlier[...] = state
        earlier[begins] = 0
        from_state = np.matmul(earlier, weights.from_state, out=recurrent[step])
        switches += from_state[:2]
        _sigmoid(switches)
        candidate += switches[1] * from_state[2]
        np.tanh(candidate, out=candidate)
        state = np.subtract(earlier, candidate, out=states[step])
        state *= switches[0]
        state += candidate
    return _ForwardCache(before, recurrent, gates, states)


def _sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _backward(
    weights: Weights,
    inputs: np.ndarray,
    trace: _ForwardCache,
    by_state: np.ndarray,
    slopes: Weights,
) -> None:
    """Take the loss's gradient by each state back to the window's first step. The trace's arrays are reused."""
    to_earlier, to_input = (
        matrix.transpose(0, 2, 1).copy()
        for matrix in (weights.from_state, weights.from_input)
    )
    embedded = weights.embedding.take(inputs, axis=0)
    by_input = trace.before
    carried = 0
    for step in reversed(range(len(inputs))):
        (update, reset, candidate), earlier, by_gate = (
            trace.gates[step],
            trace.before[step],
            trace.recurrent[step],
        )
        total = by_state[step] + carried
        kept = total * update
        renewed = total - kept
        by_candidate = renewed * (1 - candidate * candidate)
        np.multiply(renewed * update, earlier - candidate, out=by_gate[0])
        through_reset = by_candidate * reset
        np.multiply(through_reset * (1 - reset), by_gate[2], out=by_gate[1])

        by_gate[2] = through_reset
        slopes.from_state[...] += earlier.T @ by_gate
        carried = kept + (by_gate @ to_earlier).sum(axis=0)
        carried[inputs[step] == END_TOKEN_ID] = 0

        by_gate[2] = by_candidate
        slopes.from_input[...] += embedded[step].T @ by_gate
        (by_gate @ to_input).sum(axis=0, out=by_input[step])

    slopes.gate_bias[:, 0] = trace.recurrent.sum(axis=0).sum(axis=1)
    order = np.argsort(inputs.ravel(), kind="stable")
    firsts = run_starts(inputs.ravel()[order])
    by_input = by_input.reshape(inputs.size, -1).take(order, axis=0)
    slopes.embedding[inputs.ravel()[order[firsts]]] = np.add.reduceat(by_input, firsts)
