"""Word segmentation lattices over a byte-level vocabulary, scored with the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from caretrail.llm.arrays import byte_view, offsets_to_row_indices, iter_row_ranges

BYTES_PER_LATTICE = 1 << 17

# Clip log differences at this value to avoid overflow in exp. A term this large dominates the sum anyway.
MAX_EXPONENT = 700


class PieceTrie:
    """A vocabulary trie stored in flat arrays. It must contain all 256 bytes so that any text can be segmented."""

    def __init__(self, pieces: Mapping[bytes, int]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        prefixes.sort(key=len)
        if not all(bytes([byte]) in pieces for byte in range(256)):
            raise ValueError("The vocabulary lacks some single bytes.")
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)} | {
            b"": -1
        }
        self.n_pieces = max(pieces.values()) + 1
        self.piece = np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32)
        # In this order, a node's id is the index of its incoming edge and the first 256 nodes are the single bytes.
        self._edges = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes], np.int32
        )

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's child for the next byte, and a mask of the children that exist."""
        edge_keys = nodes * 256 + next_bytes
        children = np.minimum(
            self._edges.searchsorted(edge_keys), len(self._edges) - 1
        ).astype(np.int32)
        return children, self._edges[children] == edge_keys

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Split the non-empty ``words`` into batches of bounded size and yield each batch's slice and lattice."""
        for start, stop in iter_row_ranges(byte_view(words)[1], BYTES_PER_LATTICE):
            yield slice(start, stop), Lattice(self, words[start:stop])


class Lattice:
    """A segmentation lattice for a batch of words. Nodes are byte boundaries and edges are piece occurrences."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        content, offsets = byte_view(words)
        word_indices = offsets_to_row_indices(offsets)
        self._first_place = offsets[:-1] + np.arange(len(words))
        self._last_place = offsets[1:] + np.arange(len(words))

        edges, length = [], 1
        start = np.arange(len(content))
        node = content.astype(np.int32)
        word_end = offsets[word_indices + 1]
        while len(start):
            piece_ids = trie.piece[node]
            edges.append(
                (
                    start[piece_ids >= 0],
                    start[piece_ids >= 0] + length,
                    piece_ids[piece_ids >= 0],
                )
            )
            in_bounds = start + length < word_end[start]
            node, has_child = trie.step(
                node[in_bounds], content[start[in_bounds] + length]
            )
            start = start[in_bounds][has_child]
            node = node[has_child]
            length = length + 1

        start, end, self._piece = map(np.concatenate, zip(*edges))
        self._word = word_indices[start]
        self._source, self._target = start + self._word, end + self._word

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return (word, model) log likelihoods over all segmentations, given (piece, model) log probabilities."""
        return self._sweep(log_probs, self._source, self._target, self._first_place)[
            self._last_place
        ]

    def expected_counts(
        self, log_probs: np.ndarray, model_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected (piece, model) counts by forward-backward, given a model index and weight per word."""
        model_idx = model_indices[self._word]
        forward = self._sweep(log_probs, self._source, self._target, self._first_place)
        backward = self._sweep(log_probs, self._target, self._source, self._last_place)
        scores = (
            forward[self._source, model_idx]
            + log_probs[self._piece, model_idx]
            + backward[self._target, model_idx]
        )
        edge_counts = weights[self._word] * np.exp(
            scores - forward[self._last_place[self._word], model_idx]
        )
        flat_indices = self._piece * log_probs.shape[1] + model_idx
        return np.bincount(flat_indices, edge_counts, log_probs.size).reshape(
            log_probs.shape
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        origin: np.ndarray,
    ):
        """Compute the log probability of all paths from each word's ``origin`` to every node, in order of distance.

        Each target node has exactly one incoming single-byte edge, and multi-byte edges are summed relative to it.
        """
        n_models = log_probs.shape[1]
        sort_key = 2 * np.abs(target - origin[self._word]) + (
            np.abs(target - source) > 1
        )
        order = sort_key.astype(np.min_scalar_type(sort_key.max())).argsort(
            kind="stable"
        )
        bounds = np.append(np.bincount(sort_key).cumsum(), len(sort_key))
        source = source[order]
        target = target[order]
        piece_ids = self._piece[order]

        node_scores = np.zeros((self._last_place[-1] + 1, n_models))
        node_to_row = np.zeros(len(node_scores), np.int64)
        for start, mid, stop in zip(bounds[1::2], bounds[2::2], bounds[3::2]):
            path_scores = node_scores.take(source[start:stop], axis=0) + log_probs.take(
                piece_ids[start:stop], axis=0
            )
            nodes, (single_byte_scores, multi_byte_scores) = target[
                start:mid
            ], np.split(path_scores, [mid - start])
            node_to_row[nodes] = np.arange(len(nodes))
            rows = node_to_row[target[mid:stop]]
            ratios = np.exp(
                np.minimum(
                    multi_byte_scores - single_byte_scores.take(rows, axis=0),
                    MAX_EXPONENT,
                )
            )
            ratio_sums = np.stack(
                [np.bincount(rows, column, len(nodes)) for column in ratios.T], axis=1
            )
            node_scores[nodes] = single_byte_scores + np.log1p(ratio_sums)
        return node_scores
