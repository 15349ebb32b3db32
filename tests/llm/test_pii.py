"""Tests for PII detection by format, gazetteer and context. All names, numbers and keys here are synthetic."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from caretrail.llm.logistic import fit_logistic
from caretrail.llm.pii import LabelModel, find_personal_data, redact
from caretrail.llm.pii_candidates import candidates
from tests.llm.corpus import (
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

# Synthetic input texts mapped to their expected redacted output.
PII_REDACTION_CASES = {
    "é🙂 mail a.b+c@mail.example.org.": "é🙂 mail <email>.",
    "at 10.0.0.255, +1 (202) 555-0147": "at <ip>, <phone>",
    "order 4111 1111 1111 1111": "order <card>",
    "root@192.0.2.7 logged in": "<email> logged in",
    "write to jo [at] example [dot] com today": "write to <email> today",
    "ring (202) 555-0147 or call 030 1234 5678": "ring <phone> or call <phone>",
    "SSN: 078051120, also 078-05-1120": "SSN: <national_id>, also <national_id>",
    "pay DE89 3704 0044 0532 0130 00 now": "pay <iban> now",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "<secret>"',
    "seen by Dr. Quillfeather and Maria Schmidt": "seen by Dr. <person> and <person>",
    "Dear Priya Raman, hello": "Dear <person>, hello",
    "Patient name: Olga Ivanova": "Patient name: <person>",
    "signed by Ngozi Ada Okafor-Eze today": "signed by <person> today",
    "Dear Martin Raman": "Dear <person>",
    "lives at 12 Imaginary Street": "lives at <address>",
    "from 2001:db8::8a2e:370:7334 again": "from <ip> again",
}
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 of 2021-03-14 at 12:30:45",
    "serial 4111111111111112, version 1.2.3.999, invoice 123456789",
    "they rename Lake Placid, the author said",
    "in 1999 The Band sold 12 500 000 records",
    "id 123e4567-e89b-12d3-a456-426614174000 and DE00 3704 0044 0532 0130 00",
]


def base_spans_by_plain_patterns(text):
    def extract_reversed_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def compute_luhn_sum(value):
        return sum(extract_reversed_digits(value)[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in extract_reversed_digits(value)[1::2]
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_reversed_digits(value)) <= 19
            and compute_luhn_sum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_base_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"..@@+-_ (é٣",
        "a",
        "b.c",
        "1.",
        "25.",
        "0255",
        "256",
        "+4",
        "0000",
        "1 2",
        "987",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(6000)]
    actual = [
        [(s.kind, s.start, s.end) for s in spans if s.is_base]
        for spans in candidates(pa.array(texts))
    ]
    assert actual == list(map(base_spans_by_plain_patterns, texts))
    assert len({kind for spans in actual for kind, *_ in spans}) == 4


def test_long_near_matches_produce_no_base_spans():
    texts = [
        fragment * 100_000 + " @ 1.1"
        for fragment in ("a", "1", "1 ", "a-", "a1", "+1", "A")
    ]
    assert not any(
        span.is_base for spans in candidates(pa.array(texts)) for span in spans
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6])
    true_labels = np.where(rng.random((30_000, 1)) < 0.27, 1, -1)
    votes = np.where(
        rng.random((30_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((30_000, 4)) < 0.6)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)


def test_label_model_accuracies_and_probabilities_match_per_span_bayes_rule(spark):
    def compute_posterior(votes):
        pii_likelihood, non_pii_likelihood = (
            math.prod(
                accuracy if vote == label else 1 - accuracy
                for vote, accuracy in zip(votes, accuracies)
                if vote
            )
            for label in (1, -1)
        )
        return pii_likelihood / (pii_likelihood + math.e * non_pii_likelihood)

    rng, accuracies = random.Random(1), [0.85] * 3
    span_votes = [rng.choices([1, 0, -1], [3, 2, 1], k=3) for _ in range(300)]
    for _ in range(5):
        correct_probs = [
            [
                (
                    compute_posterior(votes)
                    if votes[n] > 0
                    else 1 - compute_posterior(votes)
                )
                for votes in span_votes
                if votes[n]
            ]
            for n in range(3)
        ]
        accuracies = [(sum(probs) + 85) / (len(probs) + 100) for probs in correct_probs]

    model = LabelModel.fit(
        *np.unique(span_votes, axis=0, return_counts=True), iterations=5
    )
    np.testing.assert_allclose(model.accuracies, accuracies)
    votes_df = create_partitioned_df(
        spark, list(enumerate(span_votes)), "span long, votes array<int>"
    )
    assert_rows(
        votes_df.select("span", model.probability(col("votes"))),
        enumerate(map(compute_posterior, span_votes)),
    )


def test_span_classifier_converges_to_newtons_method_optimum(spark):
    rng = np.random.default_rng(1)
    buckets = [rng.integers(0, 6, size).tolist() for size in rng.integers(1, 4, 200)]
    features = np.array(
        [[*np.bincount(row, minlength=6) / math.sqrt(len(row)), 1] for row in buckets]
    )
    labels = rng.random(200) ** (1 + 4 * features[:, 0])
    penalty = np.diag([0.01] * 6 + [0])
    coefficients = np.zeros(7)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (probs * (1 - probs)) @ features / 200 + penalty
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probs - labels) / 200 + penalty @ coefficients
        )

    examples_df = create_partitioned_df(
        spark, list(zip(buckets, labels)), "buckets array<int>, label double"
    )
    predictions_df = examples_df.select(
        fit_logistic(examples_df, 6, penalty=0.01).probability(col("buckets"))
    )
    np.testing.assert_allclose(np.ravel(predictions_df.collect()), probs, atol=1e-3)


def test_redacts_pii_and_preserves_other_text(spark):
    cases = [
        (doc_id, text, redacted)
        for doc_id, (text, redacted) in enumerate(PII_REDACTION_CASES.items())
    ]
    cases += [
        (
            None,
            f"{generate_text(1, 30_000)} x@y.example",
            f"{generate_text(1, 30_000)} <email>",
        ),
        cases[0],
    ]
    cases += [
        (doc_id, text, text)
        for doc_id, text in [*enumerate(NON_PII_TEXTS), *make_edge_case_documents()]
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, [case[:2] for case in cases]),
        "spans",
        "candidates",
    )
    pii_df = find_personal_data(docs_df)
    assert_rows(
        pii_df.filter("doc_id = 0 and size(spans) > 0").first().spans,
        [("email", 8, 30, True)],
    )
    assert_rows(
        redact(docs_df, pii_df).select("doc_id", "text", "spans"),
        [(i, redacted, "mine") for i, _, redacted in cases],
    )


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(create_partitioned_df(spark, [])).count() == 0
