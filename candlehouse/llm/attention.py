"""A single-layer causal self-attention language model: context windows, scoring and gradients.

The output layer is factored, P(token | context) = P(class | context) * P(token | class), so that the softmax runs
over a few dozen classes instead of the vocabulary. See Goodman, "Classes for Fast Maximum Entropy Training" (2001).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candlehouse.llm.batches import Ragged, lengths_to_offsets, ragged_ranges

_WINDOWS_PER_STEP = 512
_RMSPROP_DECAY = 0.98
_EPSILON = np.float32(1e-30)
_MAX_LOGIT = np.float32(40)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Each window scores its last `stride` tokens; earlier tokens overlap the previous window."""

    width: int = 8
    window: int = 16
    stride: int = 12
    classes: int = 32

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must lie between 1 and the window length.")


class ContextWindows(NamedTuple):
    """Each window's token ids (including the next token), non-padding target mask and document row index."""

    ids: np.ndarray
    scored: np.ndarray
    rows: np.ndarray


def build_context_windows(
    documents: Ragged, config: ModelConfig, filler: int
) -> ContextWindows:
    """Build sliding windows in which each token is a target exactly once. Windows never cross document boundaries."""
    left_padding = config.window - config.stride + 1
    window_counts = -(-documents.lengths // config.stride)
    padded_offsets = lengths_to_offsets(left_padding + window_counts * config.stride)
    run_lengths = np.column_stack(
        [
            np.full(len(window_counts), left_padding),
            documents.lengths,
            -documents.lengths % config.stride,
        ]
    )
    token_mask = np.repeat(
        np.tile([False, True, False], len(window_counts)), run_lengths.ravel()
    )
    padded = np.full(len(token_mask), filler, documents.values.dtype)
    padded[token_mask] = documents.values
    starts = ragged_ranges(padded_offsets[:-1], window_counts, config.stride)
    ids = sliding_window_view(padded, config.window + 1)[starts.values]
    return ContextWindows(
        ids,
        sliding_window_view(token_mask, config.stride)[starts.values + left_padding],
        starts.rows(),
    )


class _Activations(NamedTuple):
    context: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


@dataclass
class AttentionModel:
    """Embeddings, one attention head with a learned position bias, a residual connection and the output layer.

    With a single head, the key projection is absorbed into `query` and the head's output projection into `value`.
    """

    shape: ModelConfig
    end_id: int
    token_class: np.ndarray
    log10_in_class: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        config: ModelConfig,
        end_id: int,
        token_counts: np.ndarray,
        token_class: np.ndarray,
    ) -> "AttentionModel":
        """Initialize a model that approximates the smoothed unigram distribution."""
        smoothed_counts = token_counts + 0.1
        class_counts = np.bincount(token_class, smoothed_counts, config.classes)
        rng = np.random.default_rng(0)
        distance = np.arange(config.window - config.stride, config.window)[
            :, None
        ] - np.arange(config.window)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(token_counts), config.width)),
            "query": rng.normal(0, 0.1, (config.width, config.width)),
            "position": -np.log1p(np.abs(distance)),
            "value": rng.normal(0, 0.25, (config.width, config.width)),
            "output": rng.normal(0, 0.1, (config.classes, config.width)),
            "bias": np.log(class_counts / class_counts.sum() + 1e-12)[:, None],
        }
        log10_in_class = np.log10(smoothed_counts / class_counts[token_class])
        return cls(
            config,
            end_id,
            token_class,
            log10_in_class,
            {name: w.astype(np.float32) for name, w in weights.items()},
        )

    def log10_probabilities(self, documents: Ragged) -> np.ndarray:
        """Return the log10 probability of each document's token sequence."""
        windows = build_context_windows(documents, self.shape, self.end_id)
        targets = windows.ids[:, -self.shape.stride :]
        class_probs = np.empty(targets.shape, np.float32)
        for start in range(0, len(targets), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            activations = self._forward(windows.ids[batch])
            class_probs[batch].flat = (
                activations.odds.take(self._target_cells(targets[batch]))
                / activations.totals
            )
        log10_probs = np.log(class_probs + _EPSILON) / np.log(
            10
        ) + self.log10_in_class.take(targets)
        return np.bincount(
            windows.rows,
            np.einsum("ij,ij->i", log10_probs, windows.scored),
            len(documents.lengths),
        )

    def gradients(
        self, ids: np.ndarray, target_mask: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the unique input token ids and the summed loss gradients. `embedding` has rows only for those ids."""
        weights = self.weights
        stride = self.shape.stride
        width = self.shape.width
        activations = self._forward(ids)
        loss_mask = target_mask.ravel().astype(np.float32)
        d_logits = np.multiply(
            activations.odds, loss_mask / activations.totals, out=activations.odds
        )
        d_logits.ravel()[self._target_cells(ids[:, -stride:])] -= loss_mask
        d_hidden = d_logits.T @ weights["output"]
        d_attended = d_hidden @ weights["value"].T
        weighted_mean_grad = _row_sums(d_attended * activations.attended).reshape(
            -1, stride, 1
        )
        d_attended = d_attended.reshape(-1, stride, width)
        d_scores = d_attended @ activations.context.mT
        d_scores -= weighted_mean_grad
        d_scores *= activations.attention
        d_queries = (d_scores @ activations.context).reshape(-1, width)
        d_context = activations.attention.mT @ d_attended
        d_context += d_scores.mT @ activations.queries
        d_context[:, -stride:] += (d_hidden + d_queries @ weights["query"].T).reshape(
            -1, stride, width
        )
        token_ids, d_embedding = _sum_by_token(
            ids[:, :-1].ravel(), d_context.reshape(-1, width)
        )
        return token_ids, {
            "embedding": d_embedding,
            "query": activations.current.T @ d_queries,
            "position": d_scores.sum(axis=0),
            "value": activations.attended.T @ d_hidden,
            "output": d_logits @ activations.hidden,
            "bias": _row_sums(d_logits),
        }

    def _forward(self, ids: np.ndarray) -> _Activations:
        weights, config = self.weights, self.shape
        context = weights["embedding"].take(ids[:, :-1], axis=0)
        current = context[:, -config.stride :].reshape(-1, config.width)
        queries = (current @ weights["query"]).reshape(-1, config.stride, config.width)
        causal_mask = np.tri(
            config.stride, config.window, config.window - config.stride, dtype=bool
        )
        attention = _clipped_exp(
            queries @ context.mT, np.where(causal_mask, weights["position"], -np.inf)
        )
        attention *= 1 / (_row_sums(attention) + _EPSILON)
        attended = (attention @ context).reshape(-1, config.width)
        hidden = attended @ weights["value"]
        hidden += current
        exp_logits = _clipped_exp(weights["output"] @ hidden.T, weights["bias"])
        return _Activations(
            context,
            current,
            queries,
            attention,
            attended,
            hidden,
            exp_logits,
            exp_logits.sum(axis=0) + _EPSILON,
        )

    def _target_cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the flat index of each target's class in a matrix of shape (classes, targets)."""
        return self.token_class.take(targets.ravel()) * targets.size + np.arange(
            targets.size
        )


class Trainer:
    """Trains a model in place with RMSprop. Embedding updates are sparse, covering only the tokens in each batch."""

    def __init__(self, model: AttentionModel, learning_rate: float):
        self.model = model
        self._learning_rate = learning_rate
        self._squares = {
            name: np.zeros_like(weight) for name, weight in model.weights.items()
        }
        self._random = np.random.default_rng(0)

    def learn(self, documents: Ragged) -> None:
        """Train for one epoch over the documents' windows in shuffled mini-batches."""
        windows = build_context_windows(documents, self.model.shape, self.model.end_id)
        shuffled_indices = self._random.permutation(len(windows.ids))
        for batch in np.array_split(
            shuffled_indices, -(-len(shuffled_indices) // _WINDOWS_PER_STEP)
        ):
            token_ids, gradients = self.model.gradients(
                windows.ids.take(batch, axis=0), windows.scored.take(batch, axis=0)
            )
            for name, gradient in gradients.items():
                rows = token_ids if name == "embedding" else slice(None)
                square_avg = _RMSPROP_DECAY * self._squares[name][rows] + (
                    1 - _RMSPROP_DECAY
                ) * np.square(gradient)
                self._squares[name][rows] = square_avg
                self.model.weights[name][rows] -= (
                    self._learning_rate * gradient / np.sqrt(square_avg + 1e-6)
                )


def _clipped_exp(scores: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute exp(scores + bias) in place. Clipping prevents overflow more cheaply than subtracting the row maximum."""
    scores += bias
    return np.exp(np.minimum(scores, _MAX_LOGIT, out=scores), out=scores)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis using a matrix product, because NumPy's reduction is slow on short rows."""
    *leading_dims, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *leading_dims, 1
    )


def _sum_by_token(
    token_ids: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(token_ids, kind="stable")
    sorted_ids = token_ids.take(sort_indices).astype(np.int64)
    group_starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    return sorted_ids[group_starts], np.add.reduceat(
        rows.take(sort_indices, axis=0), group_starts
    )
