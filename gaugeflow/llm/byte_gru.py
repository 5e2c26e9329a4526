"""A bidirectional GRU that predicts class probabilities for each byte.

The input is a matrix of token IDs with one row per time step and one column per window, so each
recurrent step processes hundreds of windows at once. Short windows are padded with ``PADDING_ID``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

PADDING_ID = 256
VOCAB_SIZE = 257

# Time step order for the forward and backward directions.
DIRECTIONS = (slice(None), slice(None, None, -1))

# Token IDs and one class label per window.
Batch = tuple[np.ndarray, np.ndarray]


@dataclass
class ByteGru:
    """GRU weights, with direction as the first axis. Gate order is update, reset, candidate."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> ByteGru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        scale = hidden_size**-0.5
        return cls(
            embedding=sample_normal(0.3, 2, 3, VOCAB_SIZE, hidden_size),
            recurrent=sample_normal(scale, 2, 3, hidden_size, hidden_size),
            readout=sample_normal(scale, 2, num_classes, hidden_size),
            bias=sample_normal(0, 2, num_classes, 1),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.recurrent, self.readout, self.bias]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (classes, steps, windows)."""
        states = [
            self._read(direction, tokens[order])
            for direction, order in enumerate(DIRECTIONS)
        ]
        return self._classify(states)

    def loss_and_gradient(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Return the mean per-byte cross-entropy and its gradient, given one label per window."""
        caches: tuple[list, list] = ([], [])
        states = [
            self._read(i, tokens[order], caches[i])
            for i, order in enumerate(DIRECTIONS)
        ]
        probs = self._classify(states)
        targets = (np.arange(len(probs))[:, None] == labels)[:, None, :]
        loss_weights = (tokens != PADDING_ID).astype(probs.dtype)
        loss_weights /= loss_weights.sum()
        loss = -(np.log((probs * targets).sum(axis=0) + 1e-30) * loss_weights).sum()
        d_logits = (probs - targets) * loss_weights

        grads = ByteGru(*map(np.zeros_like, self.weights()))
        for direction, order in enumerate(DIRECTIONS):
            grads.bias[direction, :, 0] = d_logits.sum(axis=(1, 2))
            grads.readout[direction] = np.tensordot(
                d_logits[:, order], states[direction][1:], 2
            )
            d_outputs = np.tensordot(
                d_logits[:, order], self.readout[direction], (0, 0)
            )
            grads.embedding[direction], grads.recurrent[direction] = (
                self._back_through_time(
                    direction,
                    tokens[order],
                    states[direction],
                    caches[direction],
                    d_outputs,
                )
            )
        return float(loss), grads

    def train(self, batches: Iterable[Batch], learning_rates: Iterable[float]) -> None:
        """Take one Adam step per batch of tokens and labels, at the given learning rates."""
        first_moments = [np.zeros_like(weight) for weight in self.weights()]
        second_moments = [np.zeros_like(weight) for weight in self.weights()]
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            grads = self.loss_and_gradient(*batch)[1].weights()
            step_size = float(learning_rate) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weight, grad, m, v in zip(
                self.weights(), grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _read(
        self, direction: int, tokens: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the GRU in one direction and return all hidden states, including the initial one.

        If ``cache`` is given, append the activations needed for backpropagation to it.
        """
        embedding = self.embedding[direction]
        recurrent = self.recurrent[direction]
        states = np.empty(
            (len(tokens) + 1, tokens.shape[1], len(recurrent[0])), recurrent.dtype
        )
        states[0] = 0
        for step, step_tokens in enumerate(tokens):
            inputs = embedding.take(step_tokens, axis=1)
            hidden_proj = states[step] @ recurrent
            gates = inputs[:2]
            candidate = inputs[2]
            state = states[step + 1]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(states[step], candidate, out=state)
            state *= gates[0]
            state += candidate
            if cache is not None:
                cache.append((*inputs, hidden_proj[2]))
        return states

    def _classify(self, states: list[np.ndarray]) -> np.ndarray:
        num_steps, num_windows, hidden_size = states[0][1:].shape
        logits = np.zeros((self.bias.shape[1], num_steps, num_windows), self.bias.dtype)
        for i, order in enumerate(DIRECTIONS):
            scores = (
                self.readout[i] @ states[i][1:].reshape(-1, hidden_size).T
                + self.bias[i]
            )
            logits += scores.reshape(logits.shape)[:, order]
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits

    def _back_through_time(
        self,
        direction: int,
        tokens: np.ndarray,
        states: np.ndarray,
        cache: list,
        d_outputs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of one direction's embedding and recurrent weights."""
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1).copy()
        d_inputs = np.empty((3, *d_outputs.shape), d_outputs.dtype)
        d_hidden_proj = np.empty_like(d_inputs)
        d_next = np.zeros_like(d_outputs[0])
        for step in reversed(range(len(cache))):
            update, reset, candidate, hidden_proj = cache[step]
            d_state = d_outputs[step] + d_next
            d_candidate = d_state * (1 - update)
            d_inputs[2, step] = d_candidate * (1 - candidate**2)
            d_hidden_proj[2, step] = d_inputs[2, step] * reset
            d_hidden_proj[1, step] = (
                d_hidden_proj[2, step] * hidden_proj * 2 * (1 - reset)
            )
            d_hidden_proj[0, step] = (
                d_candidate * (states[step] - candidate) * 2 * update
            )
            d_next = d_state * update + (d_hidden_proj[:, step] @ recurrent_t).sum(
                axis=0
            )
        d_inputs[:2] = d_hidden_proj[:2]

        flat_shape = (3, tokens.size, -1)
        one_hot = np.zeros((VOCAB_SIZE, tokens.size), d_outputs.dtype)
        one_hot[tokens.ravel(), np.arange(tokens.size)] = 1
        prev_states = states[:-1].reshape(tokens.size, -1).T
        return one_hot @ d_inputs.reshape(
            flat_shape
        ), prev_states @ d_hidden_proj.reshape(flat_shape)
