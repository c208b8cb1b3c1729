"""A NumPy gated recurrent unit (GRU) network over tokens, with a class-factored softmax.

Token ids are assigned by descending frequency and split into classes, smallest first. A token's
probability is P(class) * P(token | class), so prediction cost scales roughly with the square root
of the vocabulary size. Per-time-step arrays have one column per sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# End-of-sequence token. As an input, it starts the next sequence and resets the hidden state.
END = 0
_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 32
_SCORING_WINDOW = 8192


class _StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class GRUNetwork:
    """A GRU whose parameters are views into one flat ``weights`` vector, for easy averaging."""

    def __init__(
        self, vocab_size: int, hidden_size: int, weights: np.ndarray | None = None
    ):
        num_classes = math.ceil(math.sqrt(vocab_size / 2))
        shapes = [
            (vocab_size, hidden_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, 1),
            (num_classes, hidden_size + 1),
            (vocab_size, hidden_size + 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.symbols = vocab_size
        self.hidden = hidden_size
        self.weights = (
            np.zeros(ends[-1], np.float32) if weights is None else weights.astype("f4")
        )
        params = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends), shapes)
        ]
        self.embedding, self.from_input, self.from_state, self.gate_bias = params[:4]
        # The last column of each output layer is its bias.
        self.class_output, self.symbol_output = params[4:]
        self.class_bounds = np.minimum(2 * np.arange(num_classes + 1) ** 2, vocab_size)
        self.class_of = np.repeat(
            np.arange(num_classes, dtype=np.int16), np.diff(self.class_bounds)
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.symbols, self.hidden, self.weights)

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, hidden_size: int, seed: int = 0
    ) -> GRUNetwork:
        """Create an untrained network that predicts each token in proportion to its frequency."""
        network = cls(len(frequencies), hidden_size)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.1, network.embedding.shape)
        network.from_input[:] = rng.normal(
            0, hidden_size**-0.5, network.from_input.shape
        )
        network.from_state[:] = rng.normal(
            0, hidden_size**-0.5 / 2, network.from_state.shape
        )
        # Spread the update gate biases so units start with a mix of long and short memory.
        network.gate_bias[:hidden_size, 0] = np.linspace(-3, 2, hidden_size)
        network.class_output[:, -1] = np.log(np.bincount(network.class_of, frequencies))
        network.symbol_output[:, -1] = np.log(frequencies)
        return network

    def with_weights(self, weights: np.ndarray) -> GRUNetwork:
        return type(self)(self.symbols, self.hidden, weights)

    def log_likelihoods(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each ``END``-terminated sequence in ``token_ids``.

        Sequences are batched by length. Outputs are evaluated one window at a time, and the hidden
        state carries across windows until the sequence ends.
        """
        starts = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths, kind="stable")
        log_probs = np.empty(len(token_ids), np.float32)
        for offset in range(0, len(lengths), _MAX_BATCH_SIZE):
            batch = longest_first[offset : offset + _MAX_BATCH_SIZE]
            for positions, states in self._windows(
                token_ids, starts[batch], lengths[batch]
            ):
                log_probs[positions] = self._predict(states, token_ids[positions])[0]
        return np.add.reduceat(log_probs, starts, dtype=np.float64)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean loss gradient and the final hidden state for a (time, batch) window.

        Backpropagation is truncated at the start of the window.
        """
        dim = self.hidden
        grads = self.with_weights(np.zeros_like(self.weights))
        embedded = self.embedding.take(inputs, axis=0)
        state_masks = (inputs != END).astype(np.float32)
        steps = []
        for vectors, mask in zip(embedded, state_masks):
            steps.append(self._advance(vectors, state * mask))
            state = steps[-1].after
        states = np.concatenate([step.after for step in steps], axis=1)
        output_grads = self._predict(states, targets.ravel(), grads)[1].reshape(
            *inputs.shape, -1
        )

        state_grad = np.zeros_like(state)
        preact_grad = np.empty((3 * dim, state.shape[1]), np.float32)
        embedding_grads = np.empty((dim, *inputs.shape), np.float32)
        for t, step in reversed(list(enumerate(steps))):
            update_gate = step.gates[:dim]
            reset_gate = step.gates[dim:]
            state_grad += output_grads[t, :, :dim].T
            candidate_grad = state_grad * update_gate
            np.multiply(
                candidate_grad, 1 - step.candidate**2, out=preact_grad[2 * dim :]
            )
            np.multiply(state_grad, step.candidate - step.before, out=preact_grad[:dim])
            np.multiply(
                preact_grad[2 * dim :], step.recalled, out=preact_grad[dim : 2 * dim]
            )
            preact_grad[: 2 * dim] *= step.gates * (1 - step.gates)
            grads.from_input += preact_grad @ embedded[t]
            grads.gate_bias += preact_grad.sum(axis=1, keepdims=True)
            embedding_grads[:, t] = self.from_input.T @ preact_grad
            preact_grad[2 * dim :] *= reset_gate
            grads.from_state += preact_grad @ step.before.T
            state_grad = (
                state_grad - candidate_grad + self.from_state.T @ preact_grad
            ) * state_masks[t]
        for unit, unit_grads in enumerate(embedding_grads):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), unit_grads.ravel(), self.symbols
            )
        return grads.weights / targets.size, state

    def _windows(
        self, token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield windows of token positions and the hidden states that predict them.

        ``lengths`` must be sorted in descending order.
        """
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        inputs = np.full(len(starts), END)
        state = np.zeros((self.hidden, len(starts)), np.float32)
        positions, states, num_buffered = [], [], 0
        for t, size in enumerate(batch_sizes):
            state = self._advance(
                self.embedding.take(inputs[:size], 0), state[:, :size]
            ).after
            positions.append(starts[:size] + t)
            states.append(state)
            inputs = token_ids.take(positions[-1])
            num_buffered += size
            if num_buffered >= _SCORING_WINDOW or t == len(batch_sizes) - 1:
                yield np.concatenate(positions), np.concatenate(states, axis=1)
                positions, states, num_buffered = [], [], 0

    def _advance(self, embedded: np.ndarray, state: np.ndarray) -> _StepCache:
        dim = self.hidden
        input_proj = self.from_input @ embedded.T
        state_proj = self.from_state @ state
        input_proj += self.gate_bias
        gates = state_proj[: 2 * dim]
        candidate_proj = state_proj[2 * dim :]
        # Compute the sigmoid in place, using tanh to avoid overflow.
        gates += input_proj[: 2 * dim]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(gates[dim:] * candidate_proj + input_proj[2 * dim :])
        return _StepCache(
            state,
            gates,
            candidate_proj,
            candidate,
            state + gates[:dim] * (candidate - state),
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: GRUNetwork | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, if ``grads`` is given, the state gradients.

        Output layer gradients are accumulated into ``grads`` in place.
        """
        classes = self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        classes, targets = classes[order], targets[order]
        features = np.ones((len(targets), self.hidden + 1), np.float32)
        features[:, :-1] = states.T
        features = features.take(order, axis=0)
        log_probs, feature_grads = np.zeros(len(targets), np.float32), None
        if grads:
            feature_grads = np.zeros_like(features)

        def apply_softmax(
            layer: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            weights = getattr(self, layer)[outputs]
            scores = weights @ features[rows].T
            scores -= scores.max(axis=0)
            label_indices = labels.astype(np.intp) * len(labels) + np.arange(
                len(labels)
            )
            log_probs[rows] += scores.ravel()[label_indices]
            totals = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] -= np.log(totals)
            if grads:
                scores /= totals
                scores.ravel()[label_indices] -= 1
                getattr(grads, layer)[outputs] += scores @ features[rows]
                feature_grads[rows] += scores.T @ weights

        apply_softmax("class_output", slice(None), slice(None), classes)
        row_bounds = np.searchsorted(
            classes, np.arange(len(self.class_bounds))
        ).tolist()
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds), pairwise(row_bounds)
        ):
            if start < end:
                rows = slice(start, end)
                apply_softmax(
                    "symbol_output", slice(low, high), rows, targets[rows] - low
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            feature_grads.take(inverse_order, axis=0) if grads else None
        )


class Trainer:
    """Trains a copy of a network by truncated backpropagation through time, with Adam."""

    def __init__(self, network: GRUNetwork, window: int, learning_rate: float):
        self.network = network.with_weights(network.weights)
        self._window = window
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)
        self._updates = 0

    def learn(self, token_ids: np.ndarray) -> None:
        """Run one training pass over ``token_ids``, split into a batch of contiguous segments.

        Each segment keeps its hidden state between windows.
        """
        batch_size = min(
            max(len(token_ids) // (self._window * _MIN_UPDATES), 1), _MAX_BATCH_SIZE
        )
        num_windows = math.ceil(len(token_ids) / (batch_size * self._window))
        shape = batch_size, num_windows, self._window
        # Pad the end of the batch by wrapping around to the first tokens.
        inputs, targets = (
            np.resize(ids, shape).transpose(1, 2, 0).astype(np.intp, "C")
            for ids in (np.roll(token_ids, 1), token_ids)
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for window_inputs, window_targets in zip(inputs, targets):
            gradient, state = self.network.gradient(
                window_inputs, window_targets, state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.99**self._updates)
            / (1 - 0.9**self._updates)
        )
        self.network.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)
