"""A small causal self-attention language model in NumPy, including its backward pass and optimizer.

The model has one attention layer with a learned relative position bias and a residual connection. The next token is
predicted by a hierarchical softmax (:class:`caretrail.llm.softmax.SoftmaxTree`) initialized from the corpus token
frequencies, so an untrained model is a unigram model.

Tokens are indexed by frequency *rank*, which makes each softmax class a contiguous range.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from caretrail.llm.arrays import lengths_to_offsets, concat_ranges
from caretrail.llm.softmax import Exponential, SoftmaxTree, bounded_exp, rough_exp


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Each window has ``overlap`` context-only tokens followed by ``stride`` scored tokens.

    Tokens seen in the corpus are partitioned into ``n_classes`` softmax classes. Unseen tokens form an additional
    family of classes, whose subtree is never evaluated during training.
    """

    width: int = 12
    overlap: int = 4
    stride: int = 12
    n_classes: int = 24
    classes_per_family: int = 6

    @property
    def window(self) -> int:
        """The maximum context length in tokens."""
        return self.overlap + self.stride


class AttentionModel:
    """Single-layer causal self-attention language model.

    All trainable parameters are rows of the ``weights`` matrix, so they can be updated and averaged uniformly.
    """

    def __init__(
        self,
        token_counts: np.ndarray,
        shape: ModelConfig = ModelConfig(),
        seed: int = 0,
    ):
        self.shape, self.n_ids = shape, len(token_counts)
        ids_by_rank = (-token_counts).argsort(kind="stable")
        self._rank_of_id = ids_by_rank.argsort().astype(np.int32)
        prior = (token_counts[ids_by_rank] + 0.1) / (token_counts + 0.1).sum()

        class_starts = _compute_class_starts(
            prior, np.count_nonzero(token_counts), shape
        )
        n_classes = len(class_starts) - 1
        family_starts = np.array(
            [*range(0, n_classes, shape.classes_per_family), n_classes]
        )

        n_bias_rows = -(-shape.window // shape.width)
        n_families = len(family_starts) - 1
        section_sizes = [
            shape.width,
            shape.width,
            n_bias_rows,
            n_families + n_classes + self.n_ids,
            self.n_ids + 1,
        ]
        self._sections = lengths_to_offsets(section_sizes)
        self._tree = SoftmaxTree(prior, class_starts, family_starts)
        self.weights = np.zeros((self._sections[-1], shape.width), np.float32)
        rng = np.random.default_rng(seed)
        params = _WeightViews(self, self.weights)
        for param in (params.query, params.value, params.embeddings):
            param[:] = rng.normal(0, 0.1, param.shape)

    @property
    def padding(self) -> int:
        """The rank of the padding token, which precedes each text and fills its last window. It is never scored."""
        return self.n_ids

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into sliding windows of token ranks and return the windows with their per-text offsets.

        Each window includes one extra token as its final target. Every token of a text is scored exactly once.
        """
        shape, lengths = self.shape, np.diff(offsets)
        counts = -(-lengths // shape.stride)
        padded_offsets = lengths_to_offsets(counts * shape.stride + shape.overlap + 1)
        padded = np.full(padded_offsets[-1] + shape.window, self.padding, np.int32)
        padded[concat_ranges(padded_offsets[:-1] + shape.overlap + 1, lengths)] = (
            self._rank_of_id.take(token_ids)
        )
        starts = (
            np.repeat(padded_offsets[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * shape.stride
        )
        return np.lib.stride_tricks.sliding_window_view(padded, shape.window + 1)[
            starts
        ], lengths_to_offsets(counts)

    def log_probabilities(
        self,
        windows: np.ndarray,
        gradient: np.ndarray | None = None,
        exp: Exponential = bounded_exp,
    ) -> np.ndarray:
        """Return the natural log probability of each scored token by window and position, with 0 for padding.

        If ``gradient`` is given, accumulate into it the gradient of their sum with respect to ``weights``.
        """
        shape = self.shape
        params = _WeightViews(self, self.weights)
        inputs = windows[:, :-1]
        targets = windows[:, shape.overlap + 1 :].ravel()
        distance = np.arange(shape.overlap, shape.window)[:, None] - np.arange(
            shape.window
        )
        batch_shape = (len(windows), shape.stride, -1)

        embedded = params.embeddings.take(inputs, axis=0)
        query_inputs = embedded[:, shape.overlap :].reshape(-1, shape.width)
        # Copy because small matrix multiplications are several times slower if the right operand is a transposed view.
        keys = embedded.mT.copy()
        queries = (query_inputs @ params.query).reshape(batch_shape)
        attention = exp(queries @ keys)
        attention *= np.exp(params.distance_bias[distance]) * (distance >= 0)
        attention /= _sum_last_axis(attention)
        context = (attention @ embedded).reshape(-1, shape.width)
        hidden = context @ params.value
        hidden += query_inputs

        grads = None if gradient is None else _WeightViews(self, gradient)
        log_probabilities, d_hidden = self._tree.predict(
            hidden, targets, params.outputs, grads and grads.outputs, exp
        )
        if grads:
            grads.value += context.T @ d_hidden
            d_context = (d_hidden @ params.value.T).reshape(batch_shape)
            d_scores = d_context @ keys
            d_scores -= _sum_last_axis(d_context * context.reshape(batch_shape))
            d_scores *= attention
            grads.distance_bias += np.bincount(
                np.abs(distance).ravel(), d_scores.sum(axis=0).ravel(), shape.window
            )
            d_queries = (d_scores @ embedded).reshape(-1, shape.width)
            grads.query += query_inputs.T @ d_queries
            d_embedded = attention.mT @ d_context
            d_embedded += d_scores.mT @ queries
            d_embedded[:, shape.overlap :] += (
                d_hidden + d_queries @ params.query.T
            ).reshape(batch_shape)
            _scatter_add_rows(
                grads.embeddings, inputs.ravel(), d_embedded.reshape(-1, shape.width)
            )
        return log_probabilities.reshape(len(windows), shape.stride)

    def rows_in_use(self, windows: np.ndarray) -> np.ndarray:
        """Return the ``weights`` row indices of the shared parameters and of the tokens present in ``windows``."""
        is_present = np.zeros(self.n_ids + 1, bool)
        is_present.put(windows, True)
        shared_mask = np.ones(self._sections[-2] - self.n_ids, bool)
        return np.flatnonzero(
            np.concatenate([shared_mask, is_present[:-1], is_present])
        )


class Trainer:
    """Sparse Adam optimizer with batch size ramp-up and learning rate decay. Updates only the rows a batch uses.

    A logit beyond the softmax clipping threshold no longer affects the output, so its gradient would make it grow
    without bound. A max-norm constraint on each row, and on the whole query matrix, keeps the weights bounded no
    matter how long a task trains.
    """

    STEP_SIZE, MOMENTUM, MEMORY = 0.02, 0.8, 0.99
    STEPS_TO_HALF_SIZE = 400
    ROW_LENGTH, QUERY_LENGTH = 5, 1.5
    FEWEST_WINDOWS, MOST_WINDOWS = 32, 2048

    def __init__(self, model: AttentionModel, initial_step: int = 0):
        self.model = model
        self._steps_before = initial_step
        self.steps = 0
        self.touched = np.zeros(len(model.weights), bool)
        self._gradient, self._mean, self._square = (
            np.zeros_like(model.weights) for _ in range(3)
        )
        self._random = np.random.default_rng(0)

    def learn(self, windows: np.ndarray) -> None:
        """Train for one epoch over ``windows`` in shuffled mini-batches."""
        windows = windows.take(self._random.permutation(len(windows)), axis=0)
        while len(windows):
            batch_size = min(
                self.FEWEST_WINDOWS + self._steps_before + self.steps, self.MOST_WINDOWS
            )
            self._step(windows[:batch_size])
            windows = windows[batch_size:]

    def _step(self, windows: np.ndarray) -> None:
        rows = self.model.rows_in_use(windows)
        _set_rows(self._gradient, rows, np.zeros_like(self._gradient[: len(rows)]))
        self.model.log_probabilities(windows, self._gradient, rough_exp)
        self.steps += 1
        gradient = self._gradient.take(rows, axis=0) / len(windows)
        first_moment = (
            self.MOMENTUM * self._mean.take(rows, axis=0)
            + (1 - self.MOMENTUM) * gradient
        )
        second_moment = (
            self.MEMORY * self._square.take(rows, axis=0)
            + (1 - self.MEMORY) * gradient**2
        )
        step_size = (
            self.STEP_SIZE
            * (1 - self.MEMORY**self.steps) ** 0.5
            / (1 - self.MOMENTUM**self.steps)
        )
        step_size /= 1 + (self._steps_before + self.steps) / self.STEPS_TO_HALF_SIZE
        weights = self.model.weights.take(rows, axis=0) + step_size * first_moment / (
            np.sqrt(second_moment) + 1e-6
        )
        weights /= np.maximum(np.sqrt(_sum_last_axis(weights**2)) / self.ROW_LENGTH, 1)
        for matrix, values in (
            (self._mean, first_moment),
            (self._square, second_moment),
            (self.model.weights, weights),
        ):
            _set_rows(matrix, rows, values)
        query = _WeightViews(self.model, self.model.weights).query
        query /= max(np.linalg.norm(query) / self.QUERY_LENGTH, 1)
        self.touched[rows] = True


class _WeightViews:
    """Named views into a matrix with the same layout as a model's weights."""

    def __init__(self, model: AttentionModel, matrix: np.ndarray):
        sections = [matrix[start:end] for start, end in pairwise(model._sections)]
        self.query, self.value, biases, self.outputs, self.embeddings = sections
        self.distance_bias = biases.reshape(-1)[: model.shape.window]


def _compute_class_starts(
    prior: np.ndarray, n_seen: int, shape: ModelConfig
) -> np.ndarray:
    """Compute class boundaries with equal sums of square-root frequencies, minimizing a token's expected class size."""
    sqrt_freqs = np.sqrt(prior[:n_seen])
    seen_starts = sqrt_freqs.cumsum().searchsorted(
        np.linspace(0, sqrt_freqs.sum(), shape.n_classes, endpoint=False)
    )
    return np.unique(
        [
            *seen_starts,
            *np.linspace(n_seen, len(prior), shape.classes_per_family + 1, dtype=int),
        ]
    )


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix product, which is several times faster than ``sum`` for a short axis."""
    *leading_dims, last_dim = values.shape
    return (values.reshape(-1, last_dim) @ np.ones(last_dim, values.dtype)).reshape(
        *leading_dims, 1
    )


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` into ``matrix`` in place, equivalent to ``np.add.at(matrix, rows, values)``.

    ``np.add.at`` is only fast on single columns, so pairs of columns are viewed as one complex column when possible.
    """
    rows = rows.astype(np.intp)
    dtype = (
        matrix.dtype if matrix.shape[1] % 2 else np.result_type(matrix, np.complex64)
    )
    for target_column, source_column in zip(matrix.view(dtype).T, values.view(dtype).T):
        np.add.at(target_column, rows, source_column)


def _set_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values``, copying each row as a single element for speed."""
    row_dtype = np.dtype((np.void, matrix.strides[0]))
    matrix.view(row_dtype).put(
        rows, values.astype(matrix.dtype, copy=False).view(row_dtype)
    )
