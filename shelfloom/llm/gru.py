"""A small NumPy GRU language model over token ids, with a class-factored softmax.

The cell follows Cho et al. (2014). The output is factored into a class and a word within that
class, with classes of equal square-root frequency (Mikolov et al., "Extensions of recurrent neural
network language model", 2011), so each token needs two small softmaxes instead of one large one.
Arrays have features on the first axis and the batch of sequences (lanes) on the last.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Token ids for out-of-vocabulary words and end of text.
UNKNOWN, END = 0, 1

_TOKENS_PER_WINDOW = 1 << 14
_MIN_LANES = 8
_MAX_LANES = 512
_WANTED_STEPS = 100
_ADAGRAD_START = 1.0


@dataclass(frozen=True)
class Weights:
    """Named views into a flat vector of parameters or gradients."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_word: np.ndarray


class Network:
    """The model architecture. Parameters are passed in as a flat vector that can be averaged."""

    def __init__(self, counts: np.ndarray, n_hidden: int, n_classes: int):
        """`counts` holds each token id's positive count and must be non-increasing after `END`."""
        self.n_hidden = n_hidden
        mass = np.cumulative_sum(np.sqrt(counts[END + 1 :]), include_initial=True)
        cutoffs = (
            END + 1 + np.searchsorted(mass, np.linspace(0, mass[-1], n_classes - 1))
        )
        self.class_bounds = np.unique([UNKNOWN, END, *cutoffs, len(counts)])
        class_sizes = np.diff(self.class_bounds)
        self.class_of = np.repeat(np.arange(len(class_sizes)), class_sizes).astype(
            np.int16
        )
        self._log_counts = np.log(counts)
        self._log_class_counts = np.log(np.bincount(self.class_of, counts))
        # The output layers have an extra column for the bias.
        self._shapes = [
            (n_hidden, len(counts)),
            (3 * n_hidden, n_hidden),
            (3 * n_hidden, n_hidden),
            (3 * n_hidden, 1),
            (len(class_sizes), n_hidden + 1),
            (len(counts), n_hidden + 1),
        ]

    def views(self, flat: np.ndarray) -> Weights:
        """Split a flat vector into per-layer views."""
        chunks = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(chunk.reshape(shape) for chunk, shape in zip(chunks, self._shapes))
        )

    def initial_parameters(self, seed: int = 0) -> np.ndarray:
        """Return parameters initialized so that the network predicts the unigram distribution."""
        flat = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        weights = self.views(flat)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        for layer in (weights.from_input, weights.from_state):
            layer[:] = rng.normal(0, self.n_hidden**-0.5, layer.shape)
        weights.to_class[:, -1] = self._log_class_counts - self._log_class_counts.max()
        weights.to_word[:, -1] = (
            self._log_counts - self._log_class_counts[self.class_of]
        )
        return flat

    def log_likelihoods(self, parameters: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each `END`-terminated text in a token stream.

        Each text gets its own lane, and its hidden state carries over between windows, so its
        score is independent of the other texts in the stream.
        """
        weights = self.views(parameters)
        ends = np.flatnonzero(ids == END) + 1
        lengths = np.diff(ends, prepend=0)
        totals = np.zeros(len(ends))
        by_length = np.argsort(-lengths)
        for batch_start in range(0, len(ends), _MAX_LANES):
            batch = by_length[batch_start : batch_start + _MAX_LANES]
            start = 0
            state = np.zeros((self.n_hidden, len(batch)), parameters.dtype)
            while len(batch := batch[lengths[batch] > start]):
                stop = min(start + _TOKENS_PER_WINDOW // len(batch), lengths[batch[0]])
                positions = (ends - lengths)[batch] + np.arange(start, stop)[:, None]
                inputs = ids.take(positions - 1, mode="wrap")
                mask = positions < ends[batch]
                states, _ = self._forward(weights, inputs, state[:, : len(batch)])
                targets = ids[positions[mask]]
                log_probs, _ = self._output(
                    weights, states, np.flatnonzero(mask), targets
                )
                totals[batch] += np.bincount(np.nonzero(mask)[1], log_probs)
                state, start = states[-1], stop
        return totals

    def train(
        self,
        parameters: np.ndarray,
        streams: Iterator[np.ndarray],
        window: int,
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one AdaGrad epoch over the streams and return the new parameters and token count.

        Each stream is reshaped into lanes and trained with truncated backpropagation through time:
        the hidden state carries over between windows, but gradients do not.
        """
        parameters, grad_sq_sum, n_tokens = (
            parameters.copy(),
            np.full_like(parameters, _ADAGRAD_START),
            0,
        )
        for ids in streams:
            n_lanes = int(
                np.clip(len(ids) // (window * _WANTED_STEPS), _MIN_LANES, _MAX_LANES)
            )
            shape = n_lanes, math.ceil(len(ids) / n_lanes)
            inputs = np.resize(np.roll(ids, 1), shape).T
            targets = np.resize(ids, shape).T
            state = np.zeros((self.n_hidden, n_lanes), parameters.dtype)
            for start in range(0, len(inputs), window):
                steps = slice(start, start + window)
                _, gradient, state = self.loss_gradient(
                    parameters, inputs[steps], targets[steps], state
                )
                grad_sq_sum += gradient * gradient
                parameters -= learning_rate * gradient / np.sqrt(grad_sq_sum)
            n_tokens += len(ids)
        return parameters, n_tokens

    def loss_gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log loss, its gradient and the final state of a (step, lane) window."""
        weights = self.views(parameters)
        gradient = np.zeros_like(parameters)
        n = self.n_hidden
        grads = self.views(gradient)
        states, cache = self._forward(weights, inputs, state)
        all_positions = np.arange(targets.size)
        log_probs, d_states = self._output(
            weights, states, all_positions, targets.ravel(), grads
        )
        d_states = d_states.reshape(*inputs.shape, n)

        d_embedded = np.empty((n, *inputs.shape), parameters.dtype)
        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * n, state.shape[1]), parameters.dtype)
        for step in reversed(range(len(inputs))):
            embedded, prev_state, gates, state_proj, candidate = cache[step]
            d_state += d_states[step].T
            d_candidate = d_state * gates[:n]
            d_gates[2 * n :] = d_candidate * (1 - candidate * candidate)
            d_gates[:n] = d_state * (candidate - prev_state)
            d_gates[n : 2 * n] = d_gates[2 * n :] * state_proj
            d_gates[: 2 * n] *= gates * (1 - gates)
            grads.from_input[:] += d_gates @ embedded.T
            grads.gate_bias[:, 0] += d_gates.sum(axis=1)
            d_embedded[:, step] = weights.from_input.T @ d_gates
            d_gates[2 * n :] *= gates[n:]
            grads.from_state[:] += d_gates @ prev_state.T
            d_state += weights.from_state.T @ d_gates - d_candidate
            d_state[:, inputs[step] == END] = 0
        input_ids = inputs.ravel().astype(np.intp)
        for grad_row, token_grads in zip(grads.embeddings, d_embedded):
            grad_row[:] = np.bincount(input_ids, token_grads.ravel(), len(grad_row))
        return -log_probs.sum(), gradient, states[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return each step's hidden state and the backpropagation cache. `END` resets the state."""
        n, cache = self.n_hidden, []
        states = np.empty((len(inputs), *state.shape), state.dtype)
        carry_mask = (inputs != END).astype(state.dtype)
        for step, ids in enumerate(inputs.astype(np.intp)):
            embedded = weights.embeddings.take(ids, axis=1)
            prev_state = state * carry_mask[step]
            input_proj = weights.from_input @ embedded
            input_proj += weights.gate_bias
            state_proj = weights.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * n] + state_proj[: 2 * n])
            )
            candidate = np.tanh(input_proj[2 * n :] + gates[n:] * state_proj[2 * n :])
            state = np.add(
                prev_state, gates[:n] * (candidate - prev_state), out=states[step]
            )
            cache.append((embedded, prev_state, gates, state_proj[2 * n :], candidate))
        return states, cache

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        positions: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probabilities of the targets at the given positions in a window.

        If `grads` is given, also write the output layer gradients to it and return the hidden
        state gradients.
        """
        order = np.argsort(self.class_of[targets], kind="stable")
        targets = targets[order]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        classes = self.class_of[targets]
        features = np.ones(
            (len(states), states.shape[2], self.n_hidden + 1), states.dtype
        )
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(-1, self.n_hidden + 1).take(
            positions[order], axis=0
        )

        log_probs, d_features = _softmax_layer(
            weights.to_class, features, classes, grads and grads.to_class
        )
        target_ranges = pairwise(
            np.searchsorted(classes, np.arange(len(self.class_bounds)))
        )
        for (start, end), (low, high) in zip(
            target_ranges, pairwise(self.class_bounds)
        ):
            if end > start and high - low > 1:
                word_log_probs, d_word_features = _softmax_layer(
                    weights.to_word[low:high],
                    features[start:end],
                    targets[start:end] - low,
                    grads and grads.to_word[low:high],
                )
                log_probs[start:end] += word_log_probs
                if grads:
                    d_features[start:end] += d_word_features
        return (
            log_probs[inverse_order],
            grads and d_features.take(inverse_order, axis=0)[:, :-1],
        )


def _softmax_layer(
    layer: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    layer_grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log probability of each row's target.

    If `layer_grad` is given, also fill it in place and return the feature gradients.
    """
    logits = layer @ features.T
    logits -= logits.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    log_probs = logits.take(target_indices)
    probs = np.exp(logits, out=logits)
    totals = probs.sum(axis=0)
    log_probs -= np.log(totals)
    if layer_grad is None:
        return log_probs, None
    probs /= totals
    probs.reshape(-1)[target_indices] -= 1
    layer_grad[:] = probs @ features
    return log_probs, probs.T @ layer
