"""The network that each task trains or applies: a gated recurrent unit (GRU) with a class-factored softmax output.

Symbol `s` is member `s % class_size` of class `s // class_size`, and its probability is P(class) * P(member | class)
(Goodman, 2001). A prediction therefore costs two small softmaxes instead of one over the full vocabulary.

A task concatenates its documents and splits them into parallel sequences (lanes), processed one window of time steps
at a time. The hidden state carries over between windows and is reset at document boundaries. Backpropagation through
time is truncated at the start of each window.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SCORING_LANES = 512


class Architecture(NamedTuple):
    """Layer sizes and input window dimensions."""

    n_classes: int = 32
    class_size: int = 32
    embedding_size: int = 16
    state_size: int = 16
    window_steps: int = 16
    n_lanes: int = 256

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.class_size

    @property
    def weight_shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings; gate input weights, recurrent weights and bias; class and member output layers."""
        gate_dim = 3 * self.state_size
        output_dim = self.state_size + 1
        return [
            (self.n_symbols, self.embedding_size),
            (gate_dim, self.embedding_size),
            (gate_dim, self.state_size),
            (gate_dim, 1),
            (self.n_classes, output_dim),
            (self.n_classes, self.class_size, output_dim),
        ]


class _Softmax:
    """Column-wise softmax over base-2 logits, with one target row per column. Modifies `logits` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        logits -= logits.max(axis=0)
        self.odds = np.exp2(logits, out=logits)
        self.totals = self.odds.sum(axis=0)
        self.true_cells = targets * np.intp(len(targets)) + np.arange(len(targets))

    def of_truths(self) -> np.ndarray:
        return self.odds.take(self.true_cells) / self.totals

    def errors(self) -> np.ndarray:
        """Return probabilities minus one-hot targets: the loss gradient with respect to the natural-log logits."""
        self.odds.ravel()[self.true_cells] -= self.totals
        self.odds *= 1 / self.totals
        return self.odds


class _ForwardCache(NamedTuple):
    """Activations from one window's forward pass, cached for backpropagation.

    Gates and states have shape (step, unit, lane). `cells` holds the flat indices of the (step, lane) positions that
    have a target, and `outputs` has one column for each.
    """

    inputs: np.ndarray
    states_before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray
    class_parts: list[tuple[int, slice]]
    classes: _Softmax
    members: _Softmax


class Network:
    """A GRU whose parameters are named views of one flat weight array. `end_symbol` terminates every document."""

    def __init__(
        self, architecture: Architecture, end_symbol: int, weights: np.ndarray
    ):
        self.architecture = architecture
        self.end_symbol = end_symbol
        self.weights = weights
        shapes = architecture.weight_shapes
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_member,
        ) = (part.reshape(shape) for part, shape in zip(parts, shapes))

    @classmethod
    def untrained(
        cls,
        architecture: Architecture,
        end_symbol: int,
        frequencies: np.ndarray,
        seed: int,
    ) -> "Network":
        """Initialise a network with small random weights and output biases that match the symbol frequencies."""
        n_weights = sum(map(math.prod, architecture.weight_shapes))
        weights = (
            np.random.default_rng(seed).normal(0, 0.1, n_weights).astype(np.float32)
        )
        network = cls(architecture, end_symbol, weights)
        by_class = frequencies.reshape(architecture.n_classes, -1)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        # Initialise update gates from 0.5 to about 0.95, so some units retain long-range context from the start.
        network.bias[: architecture.state_size, 0] = np.linspace(
            0, 3, architecture.state_size
        )
        return network

    def with_weights(self, weights: np.ndarray) -> "Network":
        return Network(self.architecture, self.end_symbol, weights)

    def log_likelihoods(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document, given the documents' start offsets in `symbols`."""
        # Lanes hold whole documents, so lane and window boundaries affect only speed here, not results.
        lane_starts = starts[
            np.flatnonzero(np.diff(starts * _SCORING_LANES // len(symbols), prepend=-1))
        ]
        log_probs = np.zeros(len(symbols), self.weights.dtype)
        for positions, cache in self._read(symbols, lane_starts, _SCORING_LANES):
            log_probs[positions] = np.log(cache.classes.of_truths()) + np.log(
                cache.members.of_truths()
            )
        return np.add.reduceat(log_probs, starts, dtype=float)

    def trained_on(
        self, symbols: np.ndarray, initial_lr: float, final_lr: float
    ) -> "Network":
        """Return a copy trained with Adam for one epoch over `symbols`, with one update per window."""
        network = self.with_weights(self.weights.copy())
        steps = self.architecture.window_steps
        n_windows = math.ceil(len(symbols) / (self.architecture.n_lanes * steps))
        lr_schedule = np.linspace(initial_lr, final_lr, n_windows).tolist()
        exp_avg = np.zeros_like(self.weights)
        exp_avg_sq = np.full_like(self.weights, 1e-20)
        for t, gradient in enumerate(
            network.gradients(symbols, np.arange(0, len(symbols), n_windows * steps)), 1
        ):
            # This epsilon keeps the moving averages of unused weights from decaying into slow subnormal floats.
            gradient += 1e-12
            exp_avg += 0.2 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            step_size = lr_schedule[t - 1] * math.sqrt(1 - 0.99**t) / (1 - 0.8**t)
            network.weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-3)
        return network

    def gradients(
        self, symbols: np.ndarray, lane_starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the gradient of each window's summed negative log-likelihood, evaluated at the current weights.

        The yielded buffer is overwritten on each iteration.
        """
        gradient = self.with_weights(np.empty_like(self.weights))
        for _, cache in self._read(symbols, lane_starts):
            self._back_through_time(
                cache, self._back_through_softmax(cache, gradient), gradient
            )
            yield gradient.weights

    def _read(
        self, symbols: np.ndarray, lane_starts: np.ndarray, target_lanes: int = 1
    ) -> Iterator[tuple[np.ndarray, _ForwardCache]]:
        """Run the forward pass, yielding each window's target positions in `symbols` (sorted by class) and cache.

        Once fewer than `target_lanes` lanes remain active, the window length grows proportionally.
        """
        lengths = np.diff(lane_starts, append=len(symbols))
        longest_first = np.argsort(-lengths, kind="stable")
        lane_starts = lane_starts[longest_first]
        lengths = lengths[longest_first]
        state = np.zeros(
            (self.architecture.state_size, len(lengths)), self.weights.dtype
        )
        end = 0
        while n_lanes := (lengths > end).sum():
            start = end
            end = min(
                end + self.architecture.window_steps * max(1, target_lanes // n_lanes),
                lengths[0],
            )
            steps = np.arange(start, end)[:, None]
            positions = np.minimum(lane_starts[:n_lanes] + steps, len(symbols) - 1)
            # The last symbol is `end_symbol`, so index -1 gives the first document the same initial input as the rest.
            inputs = symbols[positions - 1]
            states, *activations = self._recur(inputs, state[:, :n_lanes])
            state = states[-1]

            indices = np.flatnonzero(steps < lengths[:n_lanes])
            indices = indices.take(
                np.argsort(symbols.take(positions.take(indices)), kind="stable")
            )
            positions = positions.take(indices)
            outputs = np.ones((len(state) + 1, len(indices)), state.dtype)
            targets = symbols.take(positions)
            states.transpose(1, 0, 2).reshape(len(state), -1).take(
                indices, axis=1, out=outputs[:-1], mode="clip"
            )
            yield positions, _ForwardCache(
                inputs, *activations, indices, outputs, *self._predict(outputs, targets)
            )

    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        size = len(state)
        state_mask = (inputs != self.end_symbol).astype(state.dtype)
        # The update and reset gates are sigmoids, computed as (1 + tanh(x / 2)) / 2, so halve their weights up front.
        scale = np.repeat(np.array([[0.5], [0.5], [1]], state.dtype), size, axis=0)
        input_proj = (self.embeddings @ self.from_input.T + self.bias.T) * scale.T
        weights = scale * self.from_state
        gates = np.ascontiguousarray(input_proj.take(inputs, axis=0).transpose(0, 2, 1))
        recurrent = np.empty_like(gates)
        states, prev_states = np.empty((2, len(gates), *state.shape), state.dtype)
        for step, (gate, state_proj) in enumerate(zip(gates, recurrent)):
            prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
            np.dot(weights, prev_state, out=state_proj)
            sigmoids = gate[: 2 * size]
            update = gate[:size]
            reset = gate[size : 2 * size]
            candidate = gate[2 * size :]
            sigmoids += state_proj[: 2 * size]
            np.tanh(sigmoids, out=sigmoids)
            sigmoids *= 0.5
            sigmoids += 0.5
            candidate += np.multiply(
                reset, state_proj[2 * size :], out=state_proj[2 * size :]
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= update
            state += candidate
        return states, prev_states, recurrent[:, 2 * size :], gates

    def _predict(
        self, outputs: np.ndarray, targets: np.ndarray
    ) -> tuple[list[tuple[int, slice]], _Softmax, _Softmax]:
        """Return the slice of `outputs` for each target class, the class softmax and the within-class softmax."""
        n_classes, class_size = self.to_member.shape[:2]
        bounds = np.searchsorted(
            targets, np.arange(n_classes + 1) * class_size
        ).tolist()
        slices = [
            (i, slice(*span))
            for i, span in enumerate(zip(bounds, bounds[1:]))
            if span[0] < span[1]
        ]
        # Scale the logits to base 2 to use exp2, which is twice as fast as exp.
        scaled = outputs * math.log2(math.e)
        member_logits = np.empty((class_size, len(targets)), outputs.dtype)
        for class_id, cols in slices:
            np.matmul(
                self.to_member[class_id], scaled[:, cols], out=member_logits[:, cols]
            )
        labels = targets // class_size
        return (
            slices,
            _Softmax(self.to_class @ scaled, labels),
            _Softmax(member_logits, targets - labels * class_size),
        )

    def _back_through_softmax(
        self, cache: _ForwardCache, gradient: "Network"
    ) -> np.ndarray:
        """Write the output layer gradients into `gradient` and return the hidden state gradients."""
        d_class_logits = cache.classes.errors()
        d_member_logits = cache.members.errors()
        outputs_t = np.ascontiguousarray(cache.outputs.T)
        d_outputs = np.empty_like(cache.outputs[:-1])
        member_weights_t = np.ascontiguousarray(
            self.to_member[:, :, :-1].transpose(0, 2, 1)
        )
        gradient.to_member[:] = 0
        for class_id, cols in cache.class_parts:
            np.matmul(
                d_member_logits[:, cols],
                outputs_t[cols],
                out=gradient.to_member[class_id],
            )
            np.matmul(
                member_weights_t[class_id],
                d_member_logits[:, cols],
                out=d_outputs[:, cols],
            )
        np.matmul(d_class_logits, outputs_t, out=gradient.to_class)
        d_outputs += self.to_class[:, :-1].T @ d_class_logits

        # Padding positions past the end of a lane get their gradient from the zero column appended here.
        gather_indices = np.full(cache.inputs.size, len(cache.cells))
        gather_indices[cache.cells] = np.arange(len(cache.cells))
        d_states = np.column_stack([d_outputs, 0 * d_outputs[:, 0]]).take(
            gather_indices, axis=1, mode="clip"
        )
        return np.ascontiguousarray(
            d_states.reshape(-1, *cache.inputs.shape).transpose(1, 0, 2)
        )

    def _back_through_time(
        self, cache: _ForwardCache, d_states: np.ndarray, gradient: "Network"
    ) -> None:
        n_steps, size, n_lanes = d_states.shape
        d_gates, d_recurrent = np.empty((2, *cache.gates.shape), d_states.dtype)
        state_mask = (cache.inputs != self.end_symbol).astype(d_states.dtype)
        d_prev_state = 0
        recurrent_weights_t = np.ascontiguousarray(self.from_state.T)
        for step in reversed(range(n_steps)):
            update, reset, candidate = cache.gates[step].reshape(3, size, n_lanes)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, size, n_lanes)
            d_state = d_states[step]
            d_state += d_prev_state
            d_direct = d_state * update
            d_state -= d_direct
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_state * update, cache.states_before[step] - candidate, out=d_update
            )
            d_recurrent_candidate = np.multiply(
                d_candidate, reset, out=d_recurrent[step, 2 * size :]
            )
            np.multiply(
                d_candidate - d_recurrent_candidate, cache.recalled[step], out=d_reset
            )
            d_recurrent[step, : 2 * size] = d_gates[step, : 2 * size]
            d_prev_state = np.dot(recurrent_weights_t, d_recurrent[step])
            d_prev_state += d_direct
            d_prev_state *= state_mask[step]

        gradient.from_state[:] = (
            d_recurrent @ cache.states_before.transpose(0, 2, 1)
        ).sum(axis=0)
        gradient.from_input[:] = (
            d_gates @ self.embeddings.take(cache.inputs, axis=0)
        ).sum(axis=0)
        gradient.bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        inputs = cache.inputs.ravel().astype(np.intp)
        d_embedded = np.ascontiguousarray(self.from_input.T) @ d_gates
        for dim, d_embedding in enumerate(gradient.embeddings.T):
            d_embedding[:] = np.bincount(
                inputs, d_embedded[:, dim].astype(float).ravel(), len(d_embedding)
            )
