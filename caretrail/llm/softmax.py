"""Hierarchical softmax: an exactly normalised distribution over a large vocabulary, far cheaper than a full softmax.

The tree has three levels: families of frequency classes, classes within a family, and tokens within a class
(Goodman, 2001; Morin and Bengio, 2005). Each level is a small softmax that reweights prior probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from caretrail.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Clipping logits to this magnitude avoids overflow in exp without subtracting the maximum.
LOGIT_LIMIT = np.float32(40)

# Sized so that a block of logits stays in the CPU cache throughout the softmax computation.
LOGITS_PER_BLOCK = 1 << 16

Exponential = Callable[[np.ndarray], np.ndarray]


def bounded_exp(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate ``logits`` in place."""
    return np.exp(logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=logits), out=logits)


def rough_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate :func:`bounded_exp` to about 3% in a third of the time. The resulting softmax still sums to one.

    Reinterpreting a scaled logit as the bits of a float32 interpolates between powers of two (Schraudolph, 1999).
    """
    logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=logits)
    logits *= np.float32(2**23 / np.log(2))
    bits = logits.astype(np.int32)
    bits += int((127 - 0.0437) * 2**23)
    return bits.view(np.float32)


class _TreePath(NamedTuple):
    """The nodes scored for one class: all families, the classes in its family, and its tokens."""

    rows: np.ndarray
    prior: np.ndarray
    steps: list[slice]
    own_family: int
    own_class: int


class SoftmaxTree:
    """A hierarchical softmax with tokens split into classes at ``class_starts`` and classes into families at ``family_starts``.

    The caller owns the trained weight matrix, which has one row per family, class and token, in that order.
    """

    def __init__(
        self, prior: np.ndarray, class_starts: np.ndarray, family_starts: np.ndarray
    ):
        class_prior = np.add.reduceat(prior, class_starts[:-1])
        family_prior = np.add.reduceat(class_prior, family_starts[:-1])
        token_to_class = offsets_to_row_indices(class_starts)
        class_to_family = offsets_to_row_indices(family_starts)
        in_class_prior = prior / class_prior[token_to_class]
        node_priors = np.concatenate(
            [family_prior, class_prior / family_prior[class_to_family], in_class_prior]
        ).astype(np.float32)
        n_families = len(family_prior)
        n_classes = len(class_prior)

        self._paths = []
        for class_id, family_id in enumerate(class_to_family):
            class_rows = n_families + np.arange(
                *family_starts[family_id : family_id + 2]
            )
            token_rows = (
                n_families
                + n_classes
                + np.arange(*class_starts[class_id : class_id + 2])
            )
            rows = np.concatenate([np.arange(n_families), class_rows, token_rows])
            levels = [
                slice(*bounds)
                for bounds in pairwise(
                    [0, n_families, n_families + len(class_rows), len(rows)]
                )
            ]
            self._paths.append(
                _TreePath(
                    rows,
                    node_priors[rows],
                    levels,
                    family_id,
                    n_families + class_id - family_starts[family_id],
                )
            )

        self._class_of = np.append(token_to_class, n_classes).astype(
            np.min_scalar_type(n_classes)
        )
        self._place_on_path = np.concatenate(
            [np.arange(len(path.rows))[path.steps[-1]] for path in self._paths]
        )
        self._prior = prior
        self._rarity = (1 / in_class_prior).astype(np.float32)

    def predict(
        self,
        states: np.ndarray,
        tokens: np.ndarray,
        weights: np.ndarray,
        gradient: np.ndarray | None,
        exp: Exponential,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the natural log probability of each state's token, or 0 for the padding id (one past the last token).

        If ``gradient`` is given, the gradient of the summed log probabilities with respect to ``weights`` is
        accumulated into it, and the gradient with respect to ``states`` is also returned. States are sorted by
        class internally so that one matrix multiplication computes the logits for all three levels.
        """
        classes = self._class_of.take(tokens)
        order = classes.argsort(kind="stable")
        bounds = classes.take(order).searchsorted(
            np.arange(len(self._paths) + 1, dtype=classes.dtype)
        )
        states = states.take(order, axis=0)
        tokens = tokens.take(order[: bounds[-1]]).astype(np.intp)
        path_positions = self._place_on_path.take(tokens)
        inverse_priors = self._rarity.take(tokens)
        indices = np.arange(len(order))
        probabilities = np.append(
            self._prior.take(tokens), np.ones(len(order) - len(tokens))
        )
        d_states = None if gradient is None else np.zeros_like(states)

        for block, path in self._blocks(bounds.tolist()):
            path_weights = weights.take(path.rows, axis=0)
            block_states = states[block]
            block_probabilities = probabilities[block]
            factors = exp(path_weights @ block_states.T)
            for level in path.steps:
                level_factors = factors[level]
                level_factors /= path.prior[level] @ level_factors
            flat_factors = factors.ravel()
            target_indices = (
                path_positions[block] * len(block_states) + indices[: len(block_states)]
            )
            family_factor = factors[path.own_family]
            class_factor = factors[path.own_class]
            token_factor = flat_factors[target_indices]
            for factor in (family_factor, class_factor, token_factor):
                block_probabilities *= factor
            if gradient is not None:
                family_factor -= 1 / path.prior[path.own_family]
                class_factor -= 1 / path.prior[path.own_class]
                flat_factors[target_indices] = token_factor - inverse_priors[block]
                scale = -path.prior[:, None]
                gradient[path.rows] = (
                    gradient.take(path.rows, axis=0) + (factors @ block_states) * scale
                )
                np.matmul(factors.T, path_weights * scale, out=d_states[block])

        inverse_order = np.empty_like(order)
        inverse_order[order] = indices
        return np.log(probabilities).take(inverse_order), (
            None if gradient is None else d_states.take(inverse_order, axis=0)
        )

    def _blocks(self, bounds: list[int]) -> Iterator[tuple[slice, _TreePath]]:
        for (class_start, class_end), path in zip(pairwise(bounds), self._paths):
            block_size = max(16, LOGITS_PER_BLOCK // len(path.rows))
            for start in range(class_start, class_end, block_size):
                yield slice(start, min(start + block_size, class_end)), path
