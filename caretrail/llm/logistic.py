"""Logistic regression on hashed features, fitted on a small table and applied as a native column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, exp, get, greatest, lit, sqrt

from caretrail.llm.arrays import lengths_to_offsets, row_sums
from caretrail.llm.documents import array_literal


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model with one weight per hash bucket. Each example is a list of buckets, scaled by 1/sqrt(length)."""

    weights: np.ndarray
    bias: float

    def probability(self, buckets: Column) -> Column:
        """Return the positive-class probability for an array of bucket indices."""
        weights = array_literal(self.weights.round(4).tolist(), "double")
        normalized_sum = aggregate(
            buckets,
            array(lit(0.0), lit(0.0)),
            lambda acc, bucket: array(acc[0] + get(weights, bucket), acc[1] + 1),
            lambda acc: acc[0] / sqrt(greatest(acc[1], lit(1.0))),
        )
        return 1 / (1 + exp(-self.bias - normalized_sum))


def fit_logistic(
    examples: DataFrame, n_buckets: int, penalty: float = 1e-5, steps: int = 300
) -> LogisticModel:
    """Fit to a soft ``label`` between 0 and 1 using accelerated gradient descent with an L2 ``penalty``.

    The examples and their ``buckets`` arrays are collected to the driver, so the caller must limit the row count.
    Empty input yields a model that always predicts 0.5.
    """
    table = examples.select("buckets", col("label").cast("double")).toArrow()
    bucket_lists = table["buckets"].combine_chunks()
    labels = table["label"].to_numpy()
    buckets = bucket_lists.flatten().to_numpy().astype(np.intp)
    sizes = bucket_lists.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = row_sums(params.take(buckets), offsets) * scale + params[-1]
        errors = (0.5 + 0.5 * np.tanh(logits / 2) - labels) / len(labels)
        weight_gradient = np.bincount(
            buckets, np.repeat(errors * scale, sizes), n_buckets
        )
        return np.append(weight_gradient + penalty * params[:-1], errors.sum())

    # Including the bias, an example's squared norm is 2, which bounds the curvature by 1/2 and allows a step size of 2.
    current = lookahead = np.zeros(n_buckets + 1)
    for step in range(steps if len(labels) else 0):
        previous = current
        current = lookahead - 2 * compute_gradient(lookahead)
        lookahead = current + step / (step + 3) * (current - previous)
    return LogisticModel(current[:-1], float(current[-1]))
