"""A character-level CNN that classifies a text span from its content and surrounding context."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.learning import Adam, make_weight_views, sigmoid, zero_weights

# Window layout in characters: CONTEXT before the value, VALUE for the value, and CONTEXT after it.
CONTEXT, VALUE = 24, 48

# Character IDs are ASCII codes; 0 is padding and code points above 127 are clipped to 127.
VOCAB_SIZE = 128

EMBEDDING, WIDTH, FILTERS = 8, 5, 24

# Convolution outputs are pooled separately over the left context, the value and the right context.
REGION_STARTS = (0, CONTEXT - WIDTH // 2, CONTEXT + VALUE - WIDTH // 2)
REGION_SIZES = np.diff([*REGION_STARTS, 2 * CONTEXT + VALUE - WIDTH + 1])

WEIGHT_SHAPES = {
    "embedding": (VOCAB_SIZE, EMBEDDING),
    "filters": (WIDTH * EMBEDDING, FILTERS),
    "filter_bias": (FILTERS,),
    "output": (len(REGION_STARTS), FILTERS),
    "output_bias": (1,),
}

WINDOWS_AT_ONCE, GRADIENTS_AT_ONCE = 512, 24

# A training batch has at least this many examples of each label.
MIN_EXAMPLES_PER_LABEL = 32


def extract_windows(text: str, start: int, end: int) -> Iterator[str]:
    """Yield padded windows covering ``text[start:end]``, each with its own left and right context."""
    last_offset = max(start, end - VALUE)
    for offset in [*range(start, last_offset, VALUE), last_offset]:
        stop = min(offset + VALUE, end)
        before = text[max(0, offset - CONTEXT) : offset]
        after = text[stop : stop + CONTEXT]
        yield before.rjust(CONTEXT, "\0") + text[offset:stop].ljust(
            VALUE, "\0"
        ) + after.ljust(CONTEXT, "\0")


def encode_windows(windows: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    return (
        np.minimum(code_points, VOCAB_SIZE - 1)
        .astype(np.uint8)
        .reshape(-1, 2 * CONTEXT + VALUE)
    )


@dataclass(frozen=True)
class CharacterNetwork:
    """Binary classifier: embedding, convolution, ReLU, per-region mean pooling and a single logit."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "CharacterNetwork":
        weights = zero_weights(WEIGHT_SHAPES)
        rng = np.random.default_rng(seed)
        params = make_weight_views(weights, WEIGHT_SHAPES)
        for param, std in (
            (params.embedding, 0.1),
            (params.filters, 0.3),
            (params.output, 0.1),
        ):
            param[:] = rng.normal(0, std, param.shape)
        # Initialize each character class with similar embeddings, so a few examples generalize to the class.
        for dimension, is_in_class in enumerate(
            (str.islower, str.isupper, str.isdigit)
        ):
            params.embedding[:, dimension] += [
                is_in_class(chr(char_id)) for char_id in range(VOCAB_SIZE)
            ]
        return cls(weights)

    def trained(
        self,
        char_ids: np.ndarray,
        labels: np.ndarray,
        strata: np.ndarray,
        steps: int,
        rate: float,
        seed: int,
    ) -> "CharacterNetwork":
        """Return a copy trained on ``steps`` batches that together cover every example at least once.

        Each batch weights both labels equally, and the strata within a label equally, regardless of size.
        """
        network = CharacterNetwork(self.weights.copy())
        rng = np.random.default_rng(seed)
        stratum_batches, sample_weights = [], []
        for label_mask in (labels, ~labels):
            label_strata = np.unique(strata[label_mask])
            for stratum in label_strata:
                indices = np.flatnonzero(label_mask & (strata == stratum))
                per_batch = math.ceil(
                    max(
                        MIN_EXAMPLES_PER_LABEL / len(label_strata), len(indices) / steps
                    )
                )
                epochs = [
                    rng.permutation(indices)
                    for _ in range(math.ceil(steps * per_batch / len(indices)))
                ]
                stratum_batches.append(
                    np.concatenate(epochs)[: steps * per_batch].reshape(
                        steps, per_batch
                    )
                )
                sample_weights += [0.5 / len(label_strata) / per_batch] * per_batch
        optimizer, sample_weights = Adam(network.weights, rate), np.array(
            sample_weights, np.float32
        )
        microbatches = [
            slice(i, i + GRADIENTS_AT_ONCE)
            for i in range(0, len(sample_weights), GRADIENTS_AT_ONCE)
        ]
        for batch in np.hstack(stratum_batches):
            optimizer.step(
                sum(
                    network.gradient(
                        char_ids[batch[s]], labels[batch[s]], sample_weights[s]
                    )
                    for s in microbatches
                )
            )
        return network

    def logits(self, char_ids: np.ndarray) -> np.ndarray:
        batches = np.split(
            char_ids, range(WINDOWS_AT_ONCE, len(char_ids), WINDOWS_AT_ONCE)
        )
        return np.concatenate([self._forward(batch)[-1] for batch in batches])

    def gradient(
        self,
        char_ids: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Compute the gradient of the summed cross-entropy loss, weighted by ``sample_weights``."""
        gradient = np.zeros_like(self.weights)
        params = make_weight_views(self.weights, WEIGHT_SHAPES)
        grads = make_weight_views(gradient, WEIGHT_SHAPES)
        patch_ids, patches, pool_weights, pooled, logits = self._forward(char_ids)
        grad_logits = (sigmoid(logits) - labels) * sample_weights
        grads.output[:], grads.output_bias[:] = (
            np.tensordot(grad_logits, pooled, 1),
            grad_logits.sum(),
        )
        grad_conv = (
            np.repeat(grad_logits[:, None, None] * params.output, REGION_SIZES, axis=1)
            * pool_weights
        )
        grad_conv = grad_conv.reshape(-1, FILTERS)
        grads.filters[:], grads.filter_bias[:] = patches.T @ grad_conv, grad_conv.sum(
            axis=0
        )
        grad_patches = (grad_conv @ params.filters.T).reshape(
            *patch_ids.shape, EMBEDDING
        )
        grad_embedded = np.zeros((*char_ids.shape, EMBEDDING), gradient.dtype)
        for offset in range(WIDTH):
            grad_embedded[:, offset : offset + patch_ids.shape[1]] += grad_patches[
                :, :, offset
            ]
        flat_indices = char_ids.astype(np.intp)[..., None] * EMBEDDING + np.arange(
            EMBEDDING
        )
        np.add.at(
            grads.embedding.reshape(-1), flat_indices.ravel(), grad_embedded.ravel()
        )
        return gradient

    def _forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        params = make_weight_views(self.weights, WEIGHT_SHAPES)
        patch_ids = np.lib.stride_tricks.sliding_window_view(char_ids, WIDTH, axis=1)
        patches = params.embedding.take(patch_ids, axis=0).reshape(
            -1, WIDTH * EMBEDDING
        )
        conv_output = (patches @ params.filters + params.filter_bias).reshape(
            *patch_ids.shape[:2], FILTERS
        )
        # Per-region mean-pooling weights, zeroed for padding and for non-positive outputs (ReLU).
        char_mask = (patch_ids[:, :, WIDTH // 2] != 0).astype(self.weights.dtype)
        char_counts = np.maximum(np.add.reduceat(char_mask, REGION_STARTS, axis=1), 1)
        pool_weights = (char_mask / np.repeat(char_counts, REGION_SIZES, axis=1))[
            ..., None
        ] * (conv_output > 0)
        regions = np.split(conv_output * pool_weights, REGION_STARTS[1:], axis=1)
        pooled = np.stack([region.sum(axis=1) for region in regions], axis=1)
        return (
            patch_ids,
            patches,
            pool_weights,
            pooled,
            (pooled * params.output).sum(axis=(1, 2)) + params.output_bias,
        )
