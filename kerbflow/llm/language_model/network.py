"""A gated recurrent unit (GRU) with a class-factored softmax, run locally within each task.

A symbol's probability is ``P(class) * P(symbol | class)`` over frequency-based classes (Goodman,
ICASSP 2001), so a step costs about twice the square root of the number of symbols. Hidden states
have shape (features, batch), which keeps every gate contiguous in memory.
"""

import math
from collections.abc import Iterator

import numpy as np

from kerbflow.llm.batches import sizes_to_offsets, find_run_starts

Weights = dict[str, np.ndarray]

# End-of-document symbol. As an input, it starts a new document by zeroing the hidden state.
END_SYMBOL = 0

_SYMBOLS_PER_WINDOW = 8192
_LONGEST_SCORING_WINDOW = 256
# Use the largest batch size that still gives about this many updates per symbol stream.
_TARGET_UPDATES = 400
# Logits up to this magnitude can be exponentiated in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 60


class Network:
    """Network weights and the boundaries that split symbol ids into softmax classes."""

    def __init__(self, weights: Weights, class_edges: np.ndarray):
        self.weights = weights
        self.class_edges = class_edges
        self.hidden = weights["recurrent"].shape[1]
        sizes = np.diff(class_edges)
        self._class_of = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)

    @classmethod
    def untrained(cls, frequencies: np.ndarray, hidden: int, seed: int) -> "Network":
        """Initialise a network to the unigram distribution, with classes binned by frequency."""
        sqrt_freqs = np.sqrt(frequencies)
        rng = np.random.default_rng(seed)
        cdf = (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum()
        starts = find_run_starts(np.floor(cdf * math.isqrt(len(sqrt_freqs))))
        edges = np.append(starts, len(sqrt_freqs))
        totals = np.add.reduceat(frequencies, starts)

        def init_output_layer(probabilities: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.zeros((len(probabilities), hidden)), np.log(probabilities)]
            )

        weights = {
            "embedding": rng.normal(0, 0.3, (len(sqrt_freqs), hidden)),
            "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            "recurrent": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            "bias": np.zeros((3 * hidden, 1)),
            "classes": init_output_layer(totals / totals.sum()),
            "symbols": init_output_layer(
                frequencies / np.repeat(totals, np.diff(edges))
            ),
        }
        # Initialise the update gate biases for memory timescales of about 1 to 20 symbols.
        weights["bias"][hidden : 2 * hidden, 0] = np.linspace(-1, 3, hidden)
        return cls(
            {name: array.astype(np.float32) for name, array in weights.items()}, edges
        )

    def flat(self) -> np.ndarray:
        """Return all weights flattened into one vector."""
        return np.concatenate([array.ravel() for array in self.weights.values()])

    def with_flat(self, flat: np.ndarray) -> "Network":
        """Return a network of the same shape whose weights are views into ``flat``."""
        chunks = np.split(
            flat, np.cumsum([array.size for array in self.weights.values()])[:-1]
        )
        named_chunks = zip(self.weights.items(), chunks)
        weights = {
            name: chunk.reshape(array.shape) for (name, array), chunk in named_chunks
        }
        return Network(weights, self.class_edges)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document concatenated in ``symbols``.

        Each document is one sequence in the batch, and its hidden state carries across windows.
        """
        longest_first = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(lengths))
        offset = 0
        state = np.zeros((self.hidden, len(lengths)), np.float32)
        while batch_size := np.count_nonzero(lengths > offset):
            window = min(1 + _SYMBOLS_PER_WINDOW // batch_size, _LONGEST_SCORING_WINDOW)
            steps = np.arange(offset, min(offset + window, lengths[0]))[:, None]
            positions = np.minimum(starts[:batch_size] + steps, len(symbols) - 1)
            states = [
                step[-1]
                for step in self._steps(inputs[positions], state[:, :batch_size])
            ]
            valid = np.flatnonzero(steps < lengths[:batch_size])
            scores = self._predict(
                _flatten_with_bias(states)[valid], symbols[positions.ravel()[valid]]
            )[0]
            totals[:batch_size] += np.bincount(valid % batch_size, scores, batch_size)
            state, offset = states[-1], offset + window
        return totals[np.argsort(longest_first)]

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Backpropagate through a (steps, batch) window; return loss, gradients and final state."""
        hidden, weights = self.hidden, self.weights
        steps = list(self._steps(inputs, state))
        grads = {name: np.zeros_like(array) for name, array in weights.items()}
        rows = _flatten_with_bias([step[-1] for step in steps])
        scores, d_rows = self._predict(rows, targets.ravel(), grads)
        d_rows = d_rows.reshape(*inputs.shape, -1)
        d_gates = np.empty((len(inputs), 3 * hidden, inputs.shape[1]), rows.dtype)
        d_state = np.zeros_like(steps[0][-1])
        for t, (prev_state, gates, recurrent_term, candidate, _) in reversed(
            list(enumerate(steps))
        ):
            reset = gates[:hidden]
            update = gates[hidden:]
            d_step = d_gates[t]
            d_state += d_rows[t].T
            d_step[2 * hidden :] = d_state * (1 - update) * (1 - candidate * candidate)
            d_step[hidden : 2 * hidden] = d_state * (prev_state - candidate)
            d_step[:hidden] = d_step[2 * hidden :] * recurrent_term
            d_step[: 2 * hidden] *= gates * (1 - gates)
            d_recurrent = d_step.copy()
            d_recurrent[2 * hidden :] *= reset
            grads["recurrent"] += d_recurrent @ prev_state.T
            d_state = (d_state * update + weights["recurrent"].T @ d_recurrent) * (
                inputs[t] != END_SYMBOL
            )
        grads["bias"][:, 0] = d_gates.sum(axis=0).sum(axis=1)
        grads["input"][:] = (d_gates @ weights["embedding"].take(inputs, axis=0)).sum(
            axis=0
        )
        d_embedded = weights["input"].T @ d_gates
        input_ids = inputs.ravel().astype(np.intp)
        for unit, column in enumerate(grads["embedding"].T):
            column[:] = np.bincount(input_ids, d_embedded[:, unit].ravel(), len(column))
        return -float(scores.sum()), grads, steps[-1][-1]

    def _steps(self, inputs: np.ndarray, state: np.ndarray) -> Iterator[tuple]:
        """Run the GRU, yielding each step's activations for backpropagation, new state last."""
        weights, gates_end = self.weights, 2 * self.hidden
        projections = weights["input"] @ weights["embedding"].take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        projections += weights["bias"]
        for projection, state_mask in zip(
            projections, (inputs != END_SYMBOL).astype(projections.dtype)
        ):
            prev_state = state * state_mask
            recurrent = weights["recurrent"] @ prev_state
            gates = projection[:gates_end]
            gates += recurrent[:gates_end]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = np.tanh(
                projection[gates_end:] + gates[: self.hidden] * recurrent[gates_end:]
            )
            state = candidate + gates[self.hidden :] * (prev_state - candidate)
            yield prev_state, gates, recurrent[gates_end:], candidate, state

    def _predict(
        self, rows: np.ndarray, targets: np.ndarray, gradients: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability.

        If ``gradients`` is given, fill it in place and also return the gradient for ``rows``.
        """
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        rows = rows.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        row_indices = np.arange(len(rows))
        edges = self.class_edges.tolist()
        layers = [("classes", slice(None), slice(None), classes.astype(np.intp))]
        row_offsets = np.searchsorted(classes, np.arange(len(edges))).tolist()
        index_in_class = targets - self.class_edges.take(classes)
        for class_start, class_end, row_start, row_end in zip(
            edges, edges[1:], row_offsets, row_offsets[1:]
        ):
            # Skip single-symbol classes, where the conditional probability is 1.
            if class_end - class_start > 1 and row_end > row_start:
                class_rows = slice(row_start, row_end)
                layers.append(
                    (
                        "symbols",
                        slice(class_start, class_end),
                        class_rows,
                        index_in_class[class_rows],
                    )
                )
        scores = np.zeros(len(rows), rows.dtype)
        d_rows = np.zeros((len(rows), self.hidden), rows.dtype) if gradients else None
        max_abs = max(rows.max(), -rows.min())
        logit_bounds = {
            n: max_abs * np.abs(self.weights[n]).sum(1).max()
            for n in ("classes", "symbols")
        }
        for name, weight_slice, row_slice, labels in layers:
            weights = self.weights[name][weight_slice]
            logits = weights @ rows[row_slice].T
            if logit_bounds[name] > _MAX_SAFE_LOGIT:
                logits -= logits.max(axis=0)
            label_indices = labels * len(labels) + row_indices[: len(labels)]
            scores[row_slice] += logits.take(label_indices)
            probs = np.exp(logits, out=logits)
            total = np.ones(len(probs), probs.dtype) @ probs
            scores[row_slice] -= np.log(total)
            if gradients:
                probs *= 1 / total
                probs.ravel()[label_indices] -= 1
                gradients[name][weight_slice] = probs @ rows[row_slice]
                d_rows[row_slice] += probs.T @ weights[:, :-1]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return scores[inverse_order], (
            d_rows.take(inverse_order, axis=0) if gradients else None
        )


def _flatten_with_bias(states: list[np.ndarray]) -> np.ndarray:
    """Flatten states to one row per step and sequence, appending a 1 for the output bias."""
    hidden, batch_size = states[0].shape
    rows = np.ones((len(states), batch_size, hidden + 1), states[0].dtype)
    rows[:, :, :hidden] = np.array(states).transpose(0, 2, 1)
    return rows.reshape(-1, hidden + 1)


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, start: Network, window: int, rate: float):
        self.flat = start.flat()
        self._window = window
        self._rate = rate
        self.network = start.with_flat(self.flat)
        self._mean, self._square = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Run one training pass over concatenated documents, split into a batch of sequences.

        Gradients are truncated at window boundaries, but the hidden state carries over.
        """
        max_batch_size = max(1, _SYMBOLS_PER_WINDOW // self._window)
        batch_size = min(
            1 + len(symbols) // (self._window * _TARGET_UPDATES), max_batch_size
        )
        shape = batch_size, math.ceil(len(symbols) / batch_size)
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            _, grads, state = self.network.gradients(
                inputs[window], targets[window], state
            )
            gradient = np.concatenate([array.ravel() for array in grads.values()])
            self._descend(
                gradient / (self._window * batch_size), 1 - start / len(inputs)
            )

    def _descend(self, gradient: np.ndarray, remaining_fraction: float) -> None:
        self._updates += 1
        # The epsilon terms keep the moments of unused weights from decaying into slow subnormals.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-20 - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        rate = self._rate * bias_correction * min(1.0, 2 * remaining_fraction)
        self.flat -= rate * self._mean / (np.sqrt(self._square) + 1e-5)
