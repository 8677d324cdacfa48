"""A gated recurrent network over token ids, with a class-factored softmax.

The cell is the GRU of Cho et al. (2014). As in Mikolov et al. (2011), the next-token probability is
factored as P(class) * P(token | class), which reduces the cost to about the square root of a full
softmax.
"""

from dataclasses import dataclass, replace
from types import SimpleNamespace

import numpy as np

from tillbook.llm.learning import Adam, Shapes, make_weight_views, sigmoid, zero_weights
from tillbook.llm.tasks import equal_value_slices, lengths_to_offsets

# End-of-document token. As an input, it resets the hidden state and starts the next document.
END = 0

SCORING_WINDOW_TOKENS = 1 << 13


@dataclass(frozen=True)
class RecurrentNetwork:
    """A GRU language model. Class ``c`` contains the token ids in ``[class_starts[c], class_starts[c + 1])``."""

    class_starts: np.ndarray
    hidden: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, classes: int, hidden: int, seed: int
    ) -> "RecurrentNetwork":
        """Initialize a network that predicts the unigram distribution given by ``frequencies``.

        Tokens are binned into classes of equal total square-root frequency, so frequent tokens fall in
        small classes. The most frequent token gets its own class.
        """
        sqrt_mass = np.sqrt(frequencies) / np.sqrt(frequencies).sum()
        token_to_class = np.floor((np.cumsum(sqrt_mass) - sqrt_mass) * classes)
        token_to_class[frequencies.argmax()] = -1
        class_slices = equal_value_slices(token_to_class)
        network = cls(
            np.array([s.start for s in class_slices] + [len(frequencies)]),
            hidden,
            np.empty(0),
        )
        network = network.with_weights(zero_weights(network._shapes))
        params = network._parts(network.weights)
        rng = np.random.default_rng(seed)
        params.inputs[:] = rng.normal(0, 0.1, params.inputs.shape)
        params.recurrent[:] = rng.normal(
            0, 0.3 / np.sqrt(hidden), params.recurrent.shape
        )
        # Vary the initial update gate bias so that hidden units retain state over different timescales.
        params.inputs[0] -= np.linspace(-1, 3, hidden)
        params.class_bias[:] = np.log(
            [frequencies[s].sum() / frequencies.sum() for s in class_slices]
        )
        params.word_bias[:] = np.log(frequencies / frequencies.sum())
        return network

    def with_weights(self, weights: np.ndarray) -> "RecurrentNetwork":
        return replace(self, weights=weights)

    def log_likelihoods(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability. ``ids`` concatenates the END-terminated documents.

        Documents are scored as a batch, one window at a time. The hidden state carries over between
        windows, so every token is conditioned on all preceding tokens in its document.
        """
        params = self._parts(self.weights)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        totals = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.hidden), self.weights.dtype)
        window_start = 0
        while num_active := np.count_nonzero(lengths > window_start):
            # End the window once an eighth of its documents have finished, to limit padding.
            window_end = min(
                window_start + max(1, SCORING_WINDOW_TOKENS // num_active),
                lengths[num_active * 7 // 8],
            )
            steps = np.arange(window_start, window_end)[:, None]
            positions = starts[:num_active] + np.minimum(
                steps, lengths[:num_active] - 1
            )
            # A document's first input is the previous document's END; index -1 wraps to the final END.
            states = self._run(params, ids[positions - 1], state[:num_active]).after
            log_probs, _ = self._predict(params, states, ids[positions])
            masked_log_probs = np.where(steps < lengths[:num_active], log_probs, 0)
            totals[longest_first[:num_active]] += masked_log_probs.sum(
                axis=0, dtype=np.float64
            )
            state, window_start = states[-1], window_end
        return totals

    def train(self, ids: np.ndarray, optimizer: Adam, lanes: int, window: int) -> None:
        """Run one epoch of truncated backpropagation through time over concatenated documents.

        The ids are split into a batch of ``lanes`` sequences, the last of which wraps around to the first
        document. The hidden state carries over from one ``window`` to the next, but gradients do not.
        """
        num_steps = -(-len(ids) // lanes)
        inputs, targets = (
            np.resize(x, (lanes, num_steps)).T.copy() for x in (np.roll(ids, 1), ids)
        )
        state = np.zeros((lanes, self.hidden), self.weights.dtype)
        for window_start in range(0, num_steps, window):
            window_slice = slice(window_start, window_start + window)
            gradient, state = self.gradient(
                inputs[window_slice], targets[window_slice], state
            )
            optimizer.step(gradient / (lanes * window))

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient and final hidden state for a (step, lane) window."""
        gradient = np.zeros_like(self.weights)
        params = self._parts(self.weights)
        grads = self._parts(gradient)
        cache = self._run(params, inputs, state)
        _, grad_outputs = self._predict(params, cache.after, targets, grads)

        recurrent_transposed = params.recurrent.transpose(0, 2, 1).copy()
        grad_inputs = np.empty_like(cache.gates)
        grad_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            (update, reset, candidate), grad_gates = (
                cache.gates[step],
                grad_inputs[step],
            )
            grad_state += grad_outputs[step]
            gated_grad = grad_state * update
            grad_candidate = gated_grad * (1 - candidate * candidate)
            grad_gates[0] = gated_grad * (candidate - cache.before[step]) * (1 - update)
            grad_gates[2] = grad_candidate * reset
            grad_gates[1] = grad_gates[2] * cache.recalled[step] * (1 - reset)
            grads.recurrent += cache.before[step].T @ grad_gates
            grad_state -= gated_grad
            for gate_contribution in grad_gates @ recurrent_transposed:
                grad_state += gate_contribution
            grad_state[inputs[step] == END] = 0
            # The input's contribution to the candidate state bypasses the reset gate.
            grad_gates[2] = grad_candidate
        flat_indices = (
            np.arange(grads.inputs.size)
            .reshape(-1, self.hidden)
            .take(cache.rows, axis=0)
        )
        np.add.at(grads.inputs.reshape(-1), flat_indices.ravel(), grad_inputs.ravel())
        return gradient, cache.after[-1]

    @property
    def _shapes(self) -> Shapes:
        num_classes = len(self.class_starts) - 1
        vocab_size = int(self.class_starts[-1])
        return {
            "inputs": (3, vocab_size, self.hidden),
            "recurrent": (3, self.hidden, self.hidden),
            "class_weights": (num_classes, self.hidden),
            "class_bias": (num_classes,),
            "word_weights": (vocab_size, self.hidden),
            "word_bias": (vocab_size,),
        }

    def _parts(self, flat: np.ndarray) -> SimpleNamespace:
        return make_weight_views(flat, self._shapes)

    def _run(
        self, params: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run the forward pass over a window, returning each step's state and the activations for backpropagation."""
        rows = inputs[:, None, :] + self.class_starts[-1] * np.arange(3)[:, None]
        all_gates = params.inputs.reshape(-1, self.hidden).take(rows, axis=0)
        prev_states = []
        candidate_projs = []
        states = np.empty((len(inputs), *state.shape), state.dtype)
        is_doc_start = inputs == END
        for step, has_doc_start in enumerate(is_doc_start.any(axis=1).tolist()):
            if has_doc_start:
                state = state.copy()
                state[is_doc_start[step]] = 0
            gates = all_gates[step]
            hidden_proj = state @ params.recurrent
            sigmoid_gates = gates[:2]
            sigmoid(
                np.add(sigmoid_gates, hidden_proj[:2], out=sigmoid_gates),
                out=sigmoid_gates,
            )
            np.tanh(gates[2] + gates[1] * hidden_proj[2], out=gates[2])
            prev_states.append(state)
            candidate_projs.append(hidden_proj[2])
            state = np.add(state, gates[0] * (gates[2] - state), out=states[step])
        return SimpleNamespace(
            rows=rows,
            gates=all_gates,
            before=prev_states,
            recalled=candidate_projs,
            after=states,
        )

    def _predict(
        self,
        params: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, fill its output layers and also return state gradients."""
        token_to_class = np.repeat(
            np.arange(len(self.class_starts) - 1, dtype=np.uint16),
            np.diff(self.class_starts),
        )
        order = np.argsort(token_to_class.take(targets.ravel()), kind="stable")
        words = targets.ravel().take(order)
        features = states.reshape(-1, self.hidden).take(order, axis=0)
        classes = token_to_class.take(words)
        log_probs = np.zeros(len(words), states.dtype)
        grad_features = np.zeros_like(features)
        # Hidden states lie between -1 and 1, so exp() cannot overflow while the weights are small.
        may_overflow = (
            self.hidden
            * max(np.abs(w).max() for w in (params.class_weights, params.word_weights))
            > 50
        )

        def apply_softmax_layer(
            layer: str, output_slice: slice, token_slice: slice, labels: np.ndarray
        ) -> None:
            weights, bias = (
                getattr(params, f"{layer}_{name}")[output_slice]
                for name in ("weights", "bias")
            )
            scores = weights @ features[token_slice].T
            scores += bias[:, None]
            if may_overflow:
                scores -= scores.max(axis=0)
            flat_indices = labels.astype(np.intp) * len(labels) + np.arange(len(labels))
            log_probs[token_slice] += scores.take(flat_indices)
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_probs[token_slice] -= np.log(sum_exp)
            if grads:
                scores *= 1 / sum_exp
                scores.reshape(-1)[flat_indices] -= 1
                getattr(grads, f"{layer}_weights")[output_slice] = (
                    scores @ features[token_slice]
                )
                getattr(grads, f"{layer}_bias")[output_slice] = scores.sum(axis=1)
                grad_features[token_slice] += scores.T @ weights

        apply_softmax_layer("class", slice(None), slice(None), classes)
        for token_slice in equal_value_slices(classes):
            start, end = self.class_starts[classes[token_slice.start] :][:2]
            if end - start > 1:
                apply_softmax_layer(
                    "word", slice(start, end), token_slice, words[token_slice] - start
                )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        grad_states = (
            grad_features.take(inverse_order, axis=0).reshape(states.shape)
            if grads
            else None
        )
        return log_probs.take(inverse_order).reshape(targets.shape), grad_states
