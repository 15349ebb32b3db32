"""Improved consistent weighted sampling (Ioffe, 2010) for estimating weighted Jaccard similarity.

A weighted set is an ascending array of unsigned 64-bit keys with a parallel array of positive weights.
"""

from __future__ import annotations

import numpy as np

from caretrail.llm.arrays import mix64

KEYS_PER_BATCH = 256
DRAWS_PER_SAMPLE = 5


def unpack_weighted_set(vector: dict) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a weighted set from a row's binary ``keys`` and ``weights`` fields."""
    return np.frombuffer(vector["keys"], np.uint64), np.frombuffer(
        vector["weights"], np.float64
    )


def compute_signature(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a non-empty set's MinHash signature. Each sample collides with probability equal to the sets' similarity."""
    min_cost = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    sample_idx = np.arange(n_samples)
    for start in range(0, len(keys), KEYS_PER_BATCH):
        batch = slice(start, start + KEYS_PER_BATCH)
        uniform = _uniform_draws(keys[batch], n_samples)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        level = np.floor(log_weights[batch] / r + beta)
        cost = np.log(c) - r * (level - beta + 1)
        min_idx = cost.argmin(axis=0)
        sample = mix64(keys[batch][min_idx]) + level[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(cost[min_idx, sample_idx] < min_cost, sample, signature)
        min_cost = np.minimum(cost[min_idx, sample_idx], min_cost)
    return signature


def compute_band_hashes(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Split a signature into ``n_bands`` equal LSH bands and return a signed 64-bit hash of each, seeded by band number."""
    hashes = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in signature.reshape(-1, n_bands):
        hashes = mix64(hashes) + row
    return mix64(hashes).view(np.int64)


def weighted_intersection(
    keys_a: np.ndarray, weights_a: np.ndarray, keys_b: np.ndarray, weights_b: np.ndarray
) -> float:
    """Sum the minimum weight per key. Weighted Jaccard similarity divides this by the sum of the maximum weights."""
    indices = np.minimum(keys_b.searchsorted(keys_a), len(keys_b) - 1)
    return float(
        np.minimum(weights_a, weights_b[indices])[keys_b[indices] == keys_a].sum()
    )


def _uniform_draws(keys: np.ndarray, n_samples: int) -> np.ndarray:
    """Return uniform values in (0, 1), indexed by draw, key and sample. Hashing avoids storing a random number table."""
    n_draws = DRAWS_PER_SAMPLE * n_samples
    salts = mix64(np.arange(1, -(-n_draws // 4) + 1, dtype=np.uint64))
    draws = (
        mix64(keys[:, None] + salts)
        .view("<u2")[:, :n_draws]
        .reshape(len(keys), DRAWS_PER_SAMPLE, n_samples)
    )
    return (draws.transpose(1, 0, 2).astype(np.float32, order="C") + 0.5) / 65536
