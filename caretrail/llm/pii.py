"""Detect PII without labelled examples using weak supervision (Ratner et al., "Data programming", 2016).

The labelers in :mod:`caretrail.llm.pii_candidates` vote on every candidate span. Expectation maximisation
estimates each labeler's accuracy from their agreement across the corpus, which turns a span's votes into a
probabilistic label. A span classifier is trained on those labels and makes the final prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    inline,
    lit,
    row_number,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from caretrail.llm.arrays import sliced_udf
from caretrail.llm.documents import (
    document_key,
    checkpoint_to_table,
    unwrap_row,
    join_doc_results,
)
from caretrail.llm.logistic import LogisticModel, fit_logistic
from caretrail.llm.pii_candidates import KINDS, LABELERS, N_BUCKETS, candidates

# Priors: each labeler is 85% accurate with a pseudocount of 100 votes, and a span with no votes is unlikely to be PII.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 100
PRIOR_LOG_ODDS = -1.0

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "is_base": pa.bool_(),
}
_CANDIDATE_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | dict.fromkeys(["votes", "buckets"], pa.list_(pa.int32())))
)


@dataclass(frozen=True)
class LabelModel:
    """Model of each labeler's accuracy when it does not abstain. Labeler errors are assumed to be independent."""

    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 100
    ) -> LabelModel:
        """Estimate accuracies from patterns of ``votes`` (rows of 1, -1 and 0) and their ``counts``."""
        model = cls(np.full(votes.shape[1], PRIOR_ACCURACY))
        for _ in range(iterations):
            posterior = 0.5 + 0.5 * np.tanh(
                (votes @ model.weights + PRIOR_LOG_ODDS) / 2
            )
            expected_correct = (counts * posterior) @ (votes > 0) + (
                counts * (1 - posterior)
            ) @ (votes < 0)
            model = cls(
                (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES)
                / (counts @ (votes != 0) + PRIOR_VOTES)
            )
        return model

    @property
    def weights(self) -> np.ndarray:
        """The log-odds contribution of each labeler's vote."""
        return np.log(self.accuracies / (1 - self.accuracies))

    def probability(self, votes: Column) -> Column:
        """Return the probability that a span is PII given its votes."""
        log_odds = sum(
            votes[i] * weight for i, weight in enumerate(self.weights.tolist())
        )
        return 1 / (1 + exp(-log_odds - PRIOR_LOG_ODDS))


def find_personal_data(
    docs: DataFrame, threshold: float = 0.5, examples_per_pattern: int = 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc`` and PII ``spans``, with spans sorted by kind (``KINDS`` order), then start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``is_base``. Base spans are
    always returned; others only if their predicted probability exceeds ``threshold``. The classifier is trained
    on at most ``examples_per_pattern`` spans per kind and vote pattern, while labeler accuracies are estimated from
    all spans. Null or empty text has no spans, and duplicate rows get identical spans. Texts are never
    truncated, and empty input returns no rows.
    """
    candidate_spans = sliced_udf(
        lambda: _build_candidate_array, from_arrow_type(_CANDIDATE_TYPE).simpleString()
    )("text")
    doc_candidates = checkpoint_to_table(
        docs.select("doc_id", document_key(), candidate_spans.alias("candidates"))
    )
    classifier = _fit_classifier(
        doc_candidates.select("doc", inline("candidates")), examples_per_pattern
    )

    accepted = F.filter(
        "candidates",
        lambda span: span.is_base | (classifier.probability(span.buckets) > threshold),
    )
    spans = transform(accepted, lambda span: span.dropFields("votes", "buckets"))
    return doc_candidates.select("doc_id", "doc", spans.alias("spans"))


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged into one placeholder that uses the kind of the first span.
    """
    sorted_spans = array_sort("spans", lambda a, b: a.start - b.start).alias("spans")
    rows = join_doc_results(
        docs,
        checkpoint_to_table(
            detections.where(size("spans") > 0).select("doc", sorted_spans).distinct()
        ),
    )
    text = col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substr(text, acc.end + 1, span.start - acc.end)
        appended = concat(acc.text, gap_text, lit("<"), span.kind, lit(">"))
        updated_text = when(span.start >= acc.end, appended).otherwise(acc.text)
        return struct(
            updated_text.alias("text"), greatest(acc.end, span.end).alias("end")
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    redacted = aggregate(
        "spans",
        initial,
        redact_span,
        lambda acc: concat(acc.text, substr(text, acc.end + 1)),
    )
    return unwrap_row(rows, text=coalesce(redacted, text))


def _build_candidate_array(texts: pa.Array) -> pa.Array:
    sorted_spans = (
        sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
        for spans in candidates(texts)
    )
    rows = [
        [(s.kind, s.start, s.end, s.is_base, s.votes, s.buckets()) for s in spans]
        for spans in sorted_spans
    ]
    return pa.array(rows, _CANDIDATE_TYPE)


def _fit_classifier(spans: DataFrame, examples_per_pattern: int) -> LogisticModel:
    """Fit the span classifier, collecting only the vote patterns (bounded by the labelers) and a few examples of each."""
    patterns = spans.groupBy("votes").count().collect()
    votes = np.array([row.votes for row in patterns], np.int64).reshape(
        -1, len(LABELERS)
    )
    # Ignore patterns with fewer than two votes: they carry no agreement signal for estimating accuracy.
    counts = np.array([row["count"] for row in patterns]) * (
        np.count_nonzero(votes, axis=1) > 1
    )
    label_model = LabelModel.fit(votes, counts)

    sample_rank = row_number().over(
        Window.partitionBy("kind", "votes").orderBy(xxhash64("doc", "start"))
    )
    examples = spans.withColumn("place", sample_rank).where(
        col("place") <= examples_per_pattern
    )
    return fit_logistic(
        examples.select(
            "buckets", label_model.probability(col("votes")).alias("label")
        ),
        N_BUCKETS,
    )
