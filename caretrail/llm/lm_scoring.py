"""Score texts by their probability under language models trained on the corpus itself.

The main model is :mod:`caretrail.llm.attention` over subword ids. A word unigram model with add-one smoothing serves
as a baseline that needs no optimisation and is exactly reproducible. Both lowercase ASCII letters.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, struct, when

from caretrail.llm.arrays import (
    EncodedWords,
    byte_view,
    hash_values,
    row_sums,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from caretrail.llm.attention import AttentionModel, ModelConfig, Trainer
from caretrail.llm.corpus_counts import checkpoint_with_stall_retry, with_corpus_counts
from caretrail.llm.documents import (
    document_key,
    checkpoint_to_table,
    hash_to_unit_interval,
    with_struct_fields,
)
from caretrail.llm.softmax import rough_exp
from caretrail.llm.tokens import ID_TYPE, Vocabulary, count_token_ids, token_ids

WINDOWS_PER_BATCH = 4096

# Cumulative fraction of documents consumed at each training phase boundary.
PHASE_BOUNDS = (0, 0.02, 0.2, 1)

# Bounds on tokens per task. Between them, task count and size scale with the square root of a phase's token count.
FEWEST_TASK_TOKENS = 1 << 19
MOST_TASK_TOKENS = 1 << 28

# Approximate token count of the sample of whole training documents used to evaluate each phase.
CHECK_TOKENS = 200_000


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its untruncated subword ``ids`` plus an end token. Null text is treated as empty.

    The result is checkpointed so that training and scoring share one tokenization. Its files are sorted by ``turn``,
    a pseudorandom value from 0 to 1, so each training phase can skip pages that hold other phases' documents.
    """
    ids = token_ids(
        "text", vocabulary, end_id=vocabulary.encoder().n_ids, lower_ascii=True
    )
    sorted_docs = docs.withColumn(
        "turn", hash_to_unit_interval("doc_id", "text")
    ).sortWithinPartitions("turn")
    return checkpoint_to_table(sorted_docs.withColumn("ids", ids).drop("text"))


def train_language_model(
    tokenized: DataFrame, vocabulary: Vocabulary, config: ModelConfig = ModelConfig()
) -> AttentionModel:
    """Train for one epoch on the output of :func:`tokenize`. Empty input yields a uniform model.

    Training uses local SGD: in each phase, every task starts from the same weights and trains on its own partition,
    then Spark averages the weight deltas. Short initial phases align the tasks before they train independently for
    longer, and a phase that makes the model worse is rolled back. Documents are hash-partitioned with a task count
    derived from the corpus size, so the result is independent of input partitioning and task retries are deterministic.
    """
    counts = count_token_ids(tokenized, vocabulary.encoder().n_ids + 1)
    sort_key = col("turn")
    model = AttentionModel(counts, config)
    n_tokens = max(int(counts.sum()), 1)
    eval_docs = checkpoint_to_table(
        tokenized.filter(sort_key >= 1 - CHECK_TOKENS / n_tokens)
        .select("ids")
        .hint("rebalance")
    )

    def compute_log_likelihood(candidate: AttentionModel) -> float:
        return score_texts(eval_docs, candidate).agg(F.sum("score")).first()[0] or 0.0

    best_score = compute_log_likelihood(model)
    steps = 0
    for low, high in pairwise(PHASE_BOUNDS):
        n_phase_tokens = n_tokens * (high - low)
        n_tasks = math.ceil(
            max(
                math.sqrt(n_phase_tokens / FEWEST_TASK_TOKENS),
                n_phase_tokens / MOST_TASK_TOKENS,
            )
        )
        phase_docs = (
            tokenized.filter((sort_key >= low) & (sort_key < high))
            .repartition(n_tasks, sort_key)
            .sortWithinPartitions(sort_key)
        )
        trained, steps = _train_phase(phase_docs.select("ids"), model, steps)
        if (score := compute_log_likelihood(trained)) >= best_score:
            model, best_score = trained, score
    return model


def score_texts(tokenized: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``n_subwords`` and ``score``, the text's log10 probability, to the output of :func:`tokenize`.

    Each subword is scored once, in the overlapping window that gives it the most context. Windows never
    cross document boundaries, and duplicate rows get the same score. As in training, the model uses a
    piecewise linear approximation of the exponential; its probabilities still sum to one.
    """

    def score_batch(values: pa.Array) -> pa.Array:
        ids, offsets = byte_view(values, ID_TYPE)
        windows, window_offsets = model.windows(ids, offsets)
        batches = np.array_split(windows, 1 + len(windows) // WINDOWS_PER_BATCH)
        token_log_probs = np.concatenate(
            [model.log_probabilities(batch, exp=rough_exp) for batch in batches]
        ).ravel()
        text_log_probs = row_sums(token_log_probs, window_offsets * model.shape.stride)
        return to_struct_array(
            n_subwords=np.diff(offsets), score=text_log_probs / np.log(10)
        )

    return with_struct_fields(
        tokenized,
        sliced_udf(lambda: score_batch, "n_subwords long, score double")("ids"),
    )


def unigram_baseline(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score each document using exact word counts from the rows where ``is_training`` is true.

    Tokens are ASCII-lowercased words split on ASCII whitespace, plus one end token. With c a token's
    count, N the number of training tokens and V the vocabulary size, ``base_score`` is the sum of
    ``log10((c + 1) / (N + V + 1))``. Also returns ``doc``, ``n_tokens``, ``n_known`` (tokens with c > 0)
    and ``train_tokens`` (N). Null text is treated as empty. Duplicate rows are all counted but returned once.
    """

    def count_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, codes, offsets = _tokenize_words(chunk)
        return keys, np.bincount(
            codes, np.repeat(chunk["weight"].to_numpy(), np.diff(offsets)), len(keys)
        )

    def compute_doc_stats(chunk: pa.RecordBatch, counts: np.ndarray) -> pa.Table:
        _, codes, offsets = _tokenize_words(chunk)
        terms = {
            "n_known": counts > 0,
            "log_counts": np.log10(counts + 1),
            "types": 1 / np.maximum(counts, 1),
        }
        sums = {name: row_sums(term[codes], offsets) for name, term in terms.items()}
        keys = dict(zip(["id", "digest"], chunk["doc"].flatten()))
        return pa.table(
            {**keys, "weight": chunk["weight"], "n_tokens": np.diff(offsets), **sums}
        )

    rows = docs.select(
        document_key(), when(is_training, 1.0).otherwise(0.0).alias("weight"), "text"
    )
    sizes = rows.groupBy("doc").agg(
        F.max(octet_length("text")).alias("n_bytes"), count("*").alias("n_rows")
    )
    n_bytes, max_text_bytes, max_rows_per_doc = (
        sizes.agg(F.sum("n_bytes"), F.max("n_bytes"), F.max("n_rows")).fillna(0).first()
    )
    if max_rows_per_doc > 1:
        rows = rows.groupBy("doc", "text").agg(F.sum("weight").alias("weight"))

    schema = "id long, digest long, weight double, n_tokens long, n_known long, log_counts double, types double"
    counted = with_corpus_counts(rows, n_bytes, count_tokens, compute_doc_stats, schema)
    doc_stats = checkpoint_with_stall_retry(counted, max_text_bytes).withColumn(
        "doc", struct("id", "digest")
    )

    # A word with count c contributes 1/c at each of its c occurrences, so these fractions sum to V.
    totals = doc_stats.agg(
        *[F.sum(col("weight") * col(name)) for name in ("n_tokens", "types")]
    )
    n_tokens, vocab_size = map(round, totals.fillna(0).first())
    base_score = col("log_counts") - col("n_tokens") * float(
        np.log10(n_tokens + vocab_size + 1)
    )
    train_tokens = lit(n_tokens).cast("long").alias("train_tokens")
    return doc_stats.select(
        "doc", "n_tokens", "n_known", train_tokens, base_score.alias("base_score")
    )


def _tokenize_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct token hashes, each token's index into them, and the text offsets."""
    words = EncodedWords(pc.ascii_lower(chunk["text"].fill_null("")))
    words = words.padded(words.lengths + 1)
    keys, key_indices = np.unique(hash_values(words.distinct), return_inverse=True)
    return keys, key_indices[words.codes], words.offsets


def _train_phase(
    tokens: DataFrame, model: AttentionModel, start_step: int
) -> tuple[AttentionModel, int]:
    """Train one phase and return the new model and cumulative step count. Tasks are weighted by window count."""
    delta_columns = [f"change_{i}" for i in range(model.shape.width)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(copy.deepcopy(model), start_step)
        n_windows = 0
        for ids in iter_slices(batch["ids"] for batch in batches):
            windows, _ = model.windows(*byte_view(ids, ID_TYPE))
            trainer.learn(windows)
            n_windows += len(windows)
        rows = np.flatnonzero(trainer.touched)
        deltas = dict(
            zip(delta_columns, (trainer.model.weights[rows] - model.weights[rows]).T)
        )
        progress = {
            "n_windows": np.full(len(rows), n_windows),
            "steps": np.full(len(rows), trainer.steps),
        }
        yield pa.record_batch({"row": rows, **progress, **deltas})

    schema = ", ".join(
        [
            "row long, n_windows long, steps long",
            *(f"{name} float" for name in delta_columns),
        ]
    )
    means = [
        (F.sum(col(name) * col("n_windows")) / F.sum("n_windows")).alias(name)
        for name in delta_columns
    ]
    averaged = (
        tokens.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(F.max("steps").alias("steps"), *means)
        .toArrow()
    )

    trained = copy.deepcopy(model)
    trained.weights[averaged["row"].to_numpy()] += np.column_stack(
        [averaged[name].to_numpy() for name in delta_columns]
    )
    return trained, start_step + int(averaged["steps"].to_numpy().max(initial=0))
