"""Tests that the attention model is normalized, causal and trainable, and the unigram baseline matches word counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caretrail.llm import jobs
from caretrail.llm.attention import AttentionModel, ModelConfig, Trainer
from caretrail.llm.lm_scoring import (
    score_texts,
    tokenize,
    train_language_model,
    unigram_baseline,
)
from caretrail.llm.softmax import bounded_exp, rough_exp
from caretrail.llm.tokens import Vocabulary, count_token_ids
from tests.llm.corpus import (
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("vocabulary_files")

VOCAB_SIZE = 9
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(
    params=[{"width": 4}, {"width": 3, "classes_per_family": 2}],
    ids=["one family", "several families"],
)
def network(request):
    model = AttentionModel(
        np.arange(VOCAB_SIZE) ** 2,
        ModelConfig(overlap=2, stride=3, n_classes=3, **request.param),
    )
    model.weights = np.random.default_rng(1).normal(0, 0.7, model.weights.shape)
    return model


def compute_token_scores(model, *texts, exp=bounded_exp):
    windows, offsets = model.windows(
        np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    scores = np.split(model.log_probabilities(windows, exp=exp), offsets[1:-1])
    return [text_scores[text_scores != 0] for text_scores in scores]


@pytest.mark.parametrize("exp", [bounded_exp, rough_exp])
@pytest.mark.parametrize("length", range(8))
def test_next_token_probabilities_sum_to_one(network, length, exp):
    texts = [
        [*np.arange(length) * 5 % VOCAB_SIZE, next_token]
        for next_token in range(VOCAB_SIZE)
    ]
    assert sum(
        math.exp(scores[-1])
        for scores in compute_token_scores(network, *texts, exp=exp)
    ) == pytest.approx(1)


def test_approximate_exp_is_monotonic_and_within_tolerance():
    logits = np.linspace(-100, 100, 100_001, dtype=np.float32)
    approximation = rough_exp(logits.copy())
    np.testing.assert_allclose(approximation, bounded_exp(logits), rtol=0.031)
    assert (np.diff(approximation) >= 0).all()


def test_untrained_model_predicts_smoothed_token_frequencies():
    counts = np.array([0, 50, 3, 0, 0, 9, 1, 20, 3, 0, 7])
    model = AttentionModel(counts, ModelConfig(n_classes=4, classes_per_family=2))
    (scores,) = compute_token_scores(model, np.arange(len(counts)), exp=rough_exp)
    np.testing.assert_allclose(
        np.exp(scores), (counts + 0.1) / (counts + 0.1).sum(), rtol=1e-5
    )


def test_scores_each_token_once_using_only_preceding_tokens_in_same_text(network):
    text = np.arange(11) * 7 % VOCAB_SIZE
    *prefix_scores, full_scores = compute_token_scores(
        network, *[text[:length] for length in range(1, 12)]
    )
    for length, scores in enumerate(prefix_scores, 1):
        np.testing.assert_allclose(scores, full_scores[:length])
    assert len(full_scores) == 11


def test_context_spans_window_boundary(network):
    original_scores, modified_scores = compute_token_scores(
        network, [1, 2, 3, 4], [5, 2, 3, 4]
    )
    assert original_scores[3] != pytest.approx(modified_scores[3])


def test_gradient_matches_finite_differences(network):
    windows, _ = network.windows(
        np.arange(20) * 4 % VOCAB_SIZE, np.array([0, 7, 8, 20])
    )
    gradient = np.zeros_like(network.weights)
    expected = np.zeros_like(network.weights)
    log_likelihood = network.log_probabilities(windows, gradient).sum()
    for index in np.ndindex(expected.shape):
        network.weights[index] += 1e-6
        expected[index] = (
            network.log_probabilities(windows).sum() - log_likelihood
        ) / 1e-6
        network.weights[index] -= 1e-6
    np.testing.assert_allclose(gradient, expected, atol=1e-3)


def test_batched_attention_matches_per_token_reference():
    model = AttentionModel(
        np.ones(VOCAB_SIZE), ModelConfig(4, 2, 3, n_classes=1, classes_per_family=1)
    )
    text = np.arange(11) % 7
    model.weights = np.random.default_rng(2).normal(0, 0.7, model.weights.shape)
    query = model.weights[:4]
    value = model.weights[4:8]
    bias = model.weights[8:10].ravel()
    output_weights = model.weights[-2 * VOCAB_SIZE - 1 : -VOCAB_SIZE - 1]
    embeddings = model.weights[-VOCAB_SIZE - 1 :]
    expected = []
    for pos, token in enumerate(text):
        context = embeddings[[*[model.padding] * 3, *text[:pos]][pos - pos % 3 :]]
        attention = np.exp(context @ (context[-1] @ query) + bias[: len(context)][::-1])
        logits = output_weights @ (
            attention @ context / attention.sum() @ value + context[-1]
        )
        expected.append(logits[token] - np.log(np.exp(logits).sum()))
    np.testing.assert_allclose(
        compute_token_scores(model, text)[0], expected, rtol=1e-5
    )


def test_long_training_with_excessive_learning_rate_does_not_diverge(monkeypatch):
    monkeypatch.setattr(Trainer, "STEP_SIZE", 0.3)
    monkeypatch.setattr(Trainer, "MOST_WINDOWS", 32)
    ids = (
        np.random.default_rng(0)
        .choice([1, 2, 7], 400_000, p=[0.9, 0.09, 0.01])
        .cumsum()
        % 40
    )
    model = AttentionModel(np.bincount(ids), ModelConfig(n_classes=4))
    windows, _ = model.windows(ids, np.array([0, len(ids)]))
    Trainer(model).learn(windows[500:])
    assert np.exp(-model.log_probabilities(windows[:500]).mean()) < 3


def test_perplexity_is_independent_of_input_file_count(spark, sample_dir, tmp_path):
    jobs.read(spark, sample_dir).repartition(8).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    perplexity = F.pow(10, -F.sum("score") / F.sum("n_subwords"))
    held_out_dfs = (
        jobs.score_documents(spark, data_dir).filter("held_out")
        for data_dir in (sample_dir, str(tmp_path))
    )
    single_file_perplexity, multi_file_perplexity = (
        df.agg(perplexity).first()[0] for df in held_out_dfs
    )
    assert single_file_perplexity < 80 and multi_file_perplexity == pytest.approx(
        single_file_perplexity, rel=1e-3
    )


def test_trained_model_outperforms_unigram_on_held_out_texts_and_scores_edge_cases(
    spark,
):
    vocabulary = Vocabulary(VOCABULARY_FILE)
    rows = [(seed, generate_text(seed, 200)) for seed in range(300)]
    rows += [
        (400, " ".join(word[::-1] for word in generate_text(400, 200).split())),
        *make_edge_case_documents(),
    ]
    tokenized_df = tokenize(
        with_conflicting_columns(create_partitioned_df(spark, rows), "score"),
        vocabulary,
    )
    training_df = tokenized_df.filter("doc_id between 0 and 279")
    model = train_language_model(training_df, vocabulary)
    model_scores = score_texts(tokenized_df, model).collect()
    unigram_scores = score_texts(
        tokenized_df, AttentionModel(count_token_ids(training_df, model.n_ids))
    ).collect()

    def mean_subword_score(scored_rows, doc_ids):
        return np.mean(
            [row.score / row.n_subwords for row in scored_rows if row.doc_id in doc_ids]
        )

    assert mean_subword_score(model_scores, range(280, 300)) > 0.8 * mean_subword_score(
        unigram_scores, range(280, 300)
    )
    assert mean_subword_score(model_scores, [400]) < 2 * mean_subword_score(
        model_scores, range(280, 300)
    )
    assert len(model_scores) == len(rows) and all(
        -math.inf < row.score < 0 for row in model_scores
    )
    assert [row.n_subwords for row in model_scores if row.doc_id in (1001, 1002)] == [
        1,
        1,
    ]


def test_empty_training_set_yields_uniform_distribution(spark):
    tokenized_df = tokenize(
        create_partitioned_df(spark, [(1, "the")]), Vocabulary(VOCABULARY_FILE)
    )
    untrained_model = train_language_model(
        tokenized_df.limit(0), Vocabulary(VOCABULARY_FILE)
    )
    assert score_texts(tokenized_df, untrained_model).first().score == pytest.approx(
        -2 * math.log10(untrained_model.n_ids)
    )
    assert score_texts(tokenized_df.limit(0), untrained_model).count() == 0


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_documents(),
            *[(seed, generate_text(seed)) for seed in range(40)],
        ],
        [(1, "held out")],
        [],
    ],
)
def test_unigram_baseline_matches_reference_word_counts(spark, rows):
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if doc_id is not None and doc_id % 2 == 0
        for token in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            counts.total(),
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens),
        )
        for doc_tokens in dict(zip(rows, tokens)).values()
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, rows), "training", "chunk"
    )
    assert_rows(unigram_baseline(docs_df, col("doc_id") % 2 == 0).drop("doc"), expected)
