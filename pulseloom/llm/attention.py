"""A single-layer, single-head causal self-attention model in NumPy.

Each position attends to itself and the earlier positions in its window, with a learned relative
position bias, and predicts the *class* of the next token from its embedding and context vector.
With a single head, the query and key projections can be fused into one matrix, as can the value
and output projections; the model stores these fused matrices.
"""

import math
from dataclasses import dataclass

import numpy as np

from pulseloom.llm.adam import Weights
from pulseloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Clipping logits to this magnitude keeps ``exp`` finite without an extra pass to find the maximum.
_LOGIT_LIMIT = 30.0
# IEEE 754 float32 layout.
_FRACTION_BITS, _EXPONENT_BIAS = 23, 127


@dataclass(frozen=True)
class Windows:
    """Sliding windows over concatenated token sequences.

    Window ``w`` begins at token ``starts[w]`` and contributes the predictions at its positions
    ``first[w] <= position < stop[w]``. Earlier positions are context only.
    """

    sequences: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    size: int

    @classmethod
    def over(cls, lengths: np.ndarray, size: int, overlap: int) -> "Windows":
        """Build windows that predict every token except a sequence's first exactly once."""
        stride = size - overlap
        prediction_counts = lengths - 1
        window_counts = np.maximum(-((overlap - prediction_counts) // stride), 1)
        sequence_ids = lengths_to_segment_ids(window_counts)
        window_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        )
        return cls(
            sequences=sequence_ids,
            starts=lengths_to_offsets(lengths)[sequence_ids] + window_offsets,
            first=np.where(window_offsets > 0, overlap, 0),
            stop=prediction_counts[sequence_ids] - window_offsets,
            size=size,
        )

    def read(self, values: np.ndarray, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return one row per selected window. ``values`` must be padded by ``size`` elements."""
        return values.take(np.arange(self.size)[:, None] + self.starts[window_ids]).T

    def counted(self, window_ids: np.ndarray | slice) -> np.ndarray:
        positions = np.arange(self.size)[:, None]
        return (
            (self.first[window_ids] <= positions) & (positions < self.stop[window_ids])
        ).T


def init_weights(
    num_embeddings: int, dim: int, window_size: int, num_classes: int, seed: int
) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (num_embeddings, dim)),
        "query_key": rng.normal(0, 0.1, (dim, dim)),
        "distance_bias": np.zeros(window_size),
        # One row per class: embedding weights, context vector weights, then a bias.
        "output": np.pad(rng.normal(0, 0.1, (num_classes, 2 * dim)), [(0, 0), (0, 1)]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class CausalAttention:
    """Batched model: ``inputs`` are embedding indices and ``targets`` class ids, a row per window.

    Activations are indexed by position (``j``), feature (``w``) and window (``b``), so that every
    inner loop runs along the batch axis. The causal mask is implicit: the attention array only has
    rows for (query, key) pairs where the key does not come after the query.
    """

    def __init__(self, weights: Weights):
        self.weights = weights
        window_size = len(weights["distance_bias"])
        query_pos, key_pos = np.tril_indices(window_size)
        self._distance = query_pos - key_pos
        self._pairs = [
            slice(*query_pos.searchsorted([pos, pos + 1])) for pos in range(window_size)
        ]

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, start: int = 0
    ) -> np.ndarray:
        """Return the natural log probability of each target, or 0 before position ``start``."""
        *_, state = self._attend(inputs)
        probs = np.ones(targets.T.shape, state.dtype)
        for pos, target_indices in enumerate(
            _flat_target_indices(targets)[start:], start
        ):
            exp_logits = exponentiate(self.weights["output"] @ state[pos])
            np.divide(
                exp_logits.take(target_indices), exp_logits.sum(axis=0), out=probs[pos]
            )
        return np.log(probs).T

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean negative log likelihood of the targets in ``loss_mask``."""
        query_key, (num_embeddings, dim) = (
            self.weights["query_key"],
            self.weights["embedding"].shape,
        )
        queries, attention, state = self._attend(inputs)
        d_output, d_state = self._output_gradients(state, targets, loss_mask)
        embedded, d_embedded, d_context = (
            state[:, :dim],
            d_state[:, :dim],
            d_state[:, dim:],
        )
        d_scores = np.empty_like(attention)
        d_queries = np.empty_like(queries)
        mean_grad = np.einsum("jwb,jwb->jb", d_context, state[:, dim:-1])
        for pos, pairs in enumerate(self._pairs):
            prefix = embedded[: pos + 1]
            grad = np.einsum("wb,jwb->jb", d_context[pos], prefix, out=d_scores[pairs])
            grad -= mean_grad[pos]
            grad *= attention[pairs]
            np.einsum("jb,jwb->wb", grad, prefix, out=d_queries[pos])
        pair_offsets = np.array([pairs.start for pairs in self._pairs])
        for pos, d_token in enumerate(d_embedded):
            key_pairs = pair_offsets[pos:] + pos
            d_token += np.einsum("jb,jwb->wb", attention[key_pairs], d_context[pos:])
            d_token += np.einsum("jb,jwb->wb", d_scores[key_pairs], queries[pos:])
        d_embedded += query_key @ d_queries

        input_ids = inputs.T.ravel().astype(np.intp)
        feature_grads = [
            np.bincount(input_ids, d_embedded[:, w].ravel(), num_embeddings)
            for w in range(dim)
        ]
        return {
            "embedding": np.stack(feature_grads, axis=1, dtype=state.dtype),
            "query_key": (embedded @ d_queries.mT).sum(axis=0),
            "distance_bias": np.bincount(self._distance, d_scores.sum(axis=1)).astype(
                state.dtype
            ),
            "output": d_output,
        }

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return queries, attention weights and per-position state ``[embedding, context, 1]``."""
        table = self.weights["embedding"]
        bias = self.weights["distance_bias"]
        (batch_size, window_size), dim = inputs.shape, table.shape[1]
        state = np.empty((window_size, 2 * dim + 1, batch_size), table.dtype)
        state[:, :dim], state[:, -1] = table.take(inputs.T, axis=0).mT, 1
        embedded = state[:, :dim]
        queries = self.weights["query_key"].T @ embedded
        scores = np.empty((len(self._distance), batch_size), table.dtype)
        for pos, pairs in enumerate(self._pairs):
            np.einsum(
                "wb,jwb->jb", queries[pos], embedded[: pos + 1], out=scores[pairs]
            )
        scores += bias[self._distance, None]
        attention = exponentiate(scores)
        for pos, pairs in enumerate(self._pairs):
            probs = attention[pairs]
            probs /= probs.sum(axis=0)
            np.einsum("jb,jwb->wb", probs, embedded[: pos + 1], out=state[pos, dim:-1])
        return queries, attention, state

    def _output_gradients(
        self, state: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute output weight and state gradients, per position so logits stay in CPU cache."""
        output = self.weights["output"]
        d_output = np.zeros_like(output)
        d_state = np.empty_like(state[:, :-1])
        loss_weights = loss_mask.T.astype(state.dtype, order="C") / int(loss_mask.sum())
        for pos, target_indices in enumerate(_flat_target_indices(targets)):
            d_logits = exponentiate(output @ state[pos])
            d_logits *= loss_weights[pos] / d_logits.sum(axis=0)
            d_logits.ravel()[target_indices] -= loss_weights[pos]
            d_output += d_logits @ state[pos].T
            np.matmul(output[:, :-1].T, d_logits, out=d_state[pos])
        return d_output, d_state


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return each position's target indices into a flattened (class, window) array."""
    return targets.T.astype(np.intp, order="C") * len(targets) + np.arange(len(targets))


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Return unnormalized softmax weights, overwriting ``logits``.

    For float32, each logit is written directly into the exponent bits (Schraudolph, 1999). This
    approximates ``exp`` to within 6.2% at a fraction of the cost. The weights are normalized by
    their own sum, so the resulting probabilities still add up to 1.
    """
    logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits)
    logits += _EXPONENT_BIAS * math.log(2)
    logits *= (1 << _FRACTION_BITS) / math.log(2)
    return logits.astype(np.int32).view(np.float32)
