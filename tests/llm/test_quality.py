"""Tests that quality metrics match a pure-Python reference and that the filter keeps prose and rejects low-quality text."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from caretrail.llm.quality import fit_references, jensen_shannon_distance, judge_quality
from tests.llm.corpus import (
    LANGUAGES,
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def histograms(text):
    char_classes = {
        " ": "space",
        ".": "pause",
        ",": "pause",
        "#": "symbol",
    } | dict.fromkeys("0123456789", "digit")
    class_counts = Counter(
        char_classes.get(character, "upper" if character.isupper() else "lower")
        for character in text
    )
    return class_counts, Counter(word.strip(".,") for word in text.lower().split())


def distance(counts_a, counts_b):
    divergence = 0
    for key in counts_a | counts_b:
        probs = counts_a[key] / counts_a.total(), counts_b[key] / counts_b.total()
        divergence += sum(p * math.log2(2 * p / sum(probs)) for p in probs if p) / 2
    return math.sqrt(divergence)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for seed in range(30)
        for language in LANGUAGES
    ]
    rows += [
        (1, None, "north"),
        (2, "spam " * 9000, "north"),
        (3, "too short", "other"),
        (4, generate_text(1), None),
    ]
    return fit_references(
        with_conflicting_columns(
            create_partitioned_df(spark, rows, LABELLED_DOCS_SCHEMA), "item"
        )
    )


def test_metrics_match_brute_force_and_determine_filtering_without_references(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "b ",
        "b ",
        "é\n",
        "\n",
        "#| ",
        "\r\n",
        "\t",
        "\xa0",
    ]
    rows = [
        *make_edge_case_documents(),
        *[(n, "".join(rng.choices(fragments, k=n))) for n in range(200)],
    ]
    quality_df = judge_quality(
        with_conflicting_columns(create_partitioned_df(spark, rows), "kept"), []
    ).select("doc_id", *METRIC_COLUMNS, "kept")
    expected = [
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    ]
    assert_rows(quality_df, [(*row, not row[-1]) for row in expected])


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[3, 0, 0], [0, 2, 5], [1, 1, 0]]), np.array([9, 0, 0])
    )
    np.testing.assert_allclose(
        distances, [0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))], atol=1e-7
    )


def test_distances_and_filter_decisions_match_python_histograms(spark, references):
    def bin_words(word_counts):
        return Counter(
            word if word in top_words else None for word in word_counts.elements()
        )

    def compute_threshold(n_bins, n_words):
        return math.sqrt(0.3**2 + (n_bins - 1) / (8 * math.log(2) * n_words))

    corpus_class_counts, corpus_word_counts = histograms(
        " ".join(generate_text(seed, 200) for seed in range(30))
    )
    corpus_class_counts["space"] -= 29
    top_words = sorted(
        corpus_word_counts, key=lambda word: (-corpus_word_counts[word], word)
    )[:40]
    # Deliberately corrupted text: increasing amounts of uppercase, trailing numbers, or another language.
    texts = [
        f"{generate_text(50, n).upper()} {generate_text(51, 200 - n)}"
        for n in range(10, 200, 20)
    ]
    texts += [
        " ".join([generate_text(52, 100), *[f"#{number}" for number in range(n)]])
        for n in range(0, 100, 10)
    ]
    texts += [generate_text(53, n, "south") for n in (12, 29, 30, 300)]
    expected = []
    for doc_id, (class_counts, word_counts) in enumerate(map(histograms, texts)):
        char_distance = distance(class_counts, corpus_class_counts)
        word_distance = distance(bin_words(word_counts), bin_words(corpus_word_counts))
        is_kept = char_distance <= compute_threshold(9, word_counts.total()) and (
            word_counts.total() < 30
            or word_distance <= compute_threshold(41, word_counts.total())
        )
        expected.append((doc_id, is_kept, "north", char_distance, word_distance))
    assert {is_kept for _, is_kept, *_ in expected} == {True, False}

    [north_reference] = [
        reference for reference in references if reference.language == "north"
    ]
    quality_df = judge_quality(
        create_partitioned_df(spark, list(enumerate(texts))),
        [north_reference, replace(north_reference, language="an equal one")],
    )
    assert_rows(
        quality_df.select(
            "doc_id", "kept", "reference", "char_distance", "word_distance"
        ),
        expected,
    )


def test_references_include_all_valid_texts_per_language(references):
    assert [reference.language for reference in references] == sorted(LANGUAGES)
    for reference in references:
        assert set(LANGUAGES[reference.language][1].split()) == set(reference.words[:8])
        assert reference.word_counts.sum() == 30 * 200


def test_keeps_prose_of_any_length_and_rejects_low_quality_text(spark, references):
    clean_rows = [
        (1, generate_text(seed, 10 + seed * 7, language), language)
        for seed in range(60)
        for language in LANGUAGES
    ]
    words = generate_text(99, 300).split()
    rng = random.Random(1)
    # Deliberately corrupted text: all caps, symbols, a table of numbers, and keyword stuffing with three common words.
    corrupted_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(map(str, range(300))),
    ]
    corrupted_texts.append(
        " ".join(
            " ".join([*rng.sample(["av", "som", "på"], 3), rng.choice(words)])
            for _ in range(90)
        )
    )
    results = judge_quality(
        create_partitioned_df(
            spark,
            clean_rows + [(0, text, None) for text in corrupted_texts],
            LABELLED_DOCS_SCHEMA,
        ),
        references,
    ).collect()
    assert all(row.kept == (row.doc_id == 1) and not row.base_failed for row in results)
    assert all(
        row.reference == row.lang for row in results if row.kept and row.n_words > 50
    )


def test_handles_edge_cases_unlabelled_corpora_and_empty_input(spark, references):
    accepted_df = (
        judge_quality(
            create_partitioned_df(spark, make_edge_case_documents()), references
        )
        .filter("kept")
        .select("doc_id")
    )
    assert_rows(accepted_df, [(None,), (1004,), (1004,), (1004,), (2**62,)])
    assert [
        reference.language
        for reference in fit_references(
            create_partitioned_df(
                spark, [(1, generate_text(1), None)], LABELLED_DOCS_SCHEMA
            )
        )
    ] == ["und"]
    assert fit_references(create_partitioned_df(spark, [], LABELLED_DOCS_SCHEMA)) == []
    assert judge_quality(create_partitioned_df(spark, []), references).count() == 0
