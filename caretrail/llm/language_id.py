"""Document-level language identification with one unigram model over subword pieces per language.

All languages share a fixed public vocabulary and differ only in their piece probabilities. A text's likelihood
is summed over all its segmentations into those pieces, so no single tokenization has to suit a language.
Pieces don't cross word boundaries, so each distinct word is scored once and the word likelihoods are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from caretrail.llm.arrays import (
    EncodedWords,
    to_binary_array,
    byte_view,
    row_sums,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from caretrail.llm.documents import (
    checkpoint_to_table,
    hash_to_unit_interval,
    unwrap_row,
    with_struct_fields,
)
from caretrail.llm.lattice import PieceTrie
from caretrail.llm.tokens import Vocabulary

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Maximum word length. Longer runs of letters, as in scripts without spaces, are split to bound the lattice depth.
WORD_LETTERS = 256

# Fraction of each model's probability mass that is spread uniformly over all pieces, including unseen ones.
SMOOTHING = 0.01

_SPACE_FOR_ASCII_NON_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models stored as natural log probabilities, with one row per piece and one column per language."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability under a uniform prior.

        The posterior also includes a uniform background model, which represents all other languages.
        """
        words, normalized_words, has_letter = _extract_letter_words(texts)
        uniform = np.full((self.trie.n_pieces, 1), -np.log(self.trie.n_pieces))
        log_probs = np.hstack([self.log_probabilities, uniform])
        word_scores = np.zeros((log_probs.shape[1], len(has_letter)))
        word_indices = np.flatnonzero(has_letter)
        for word_slice, lattice in self.trie.lattices(normalized_words):
            word_scores[:, word_indices[word_slice]] = lattice.log_likelihoods(
                log_probs
            ).T

        text_scores = np.stack(
            [row_sums(scores[words.codes], words.offsets) for scores in word_scores]
        )
        is_determined = (row_sums(has_letter[words.codes], words.offsets) > 0) & bool(
            self.languages
        )
        best_idx = text_scores[: max(len(self.languages), 1)].argmax(axis=0)
        likelihood_ratios = np.exp(text_scores - text_scores.max(axis=0))
        posterior = likelihood_ratios[
            best_idx, np.arange(len(texts))
        ] / likelihood_ratios.sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(is_determined, best_idx, len(self.languages))
        )
        return to_struct_array(lang_pred=labels, score=posterior * is_determined)


def fit_language_models(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = 2000,
    iterations: int = 3,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModels:
    """Fit piece probabilities by expectation maximisation on documents with non-null ``text`` and ``lang``.

    Each language is trained on the full texts of up to about ``docs_per_language`` documents, sampled by a hash
    of id and text. Languages whose texts contain no letters are skipped. Every task holds all models in memory, so
    more than ``max_languages`` distinct ``lang`` values raise a ``ValueError``.
    """
    trie = PieceTrie(vocabulary.pieces())
    examples = labelled_docs.filter(isnotnull("lang") & isnotnull("text"))
    word_counts = checkpoint_to_table(
        _count_words(_sample_by_language(examples, docs_per_language, max_languages))
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    models = LanguageModels(
        trie,
        languages,
        np.full((trie.n_pieces, len(languages)), -np.log(trie.n_pieces)),
    )
    for _ in range(iterations if languages else 0):
        expected_counts = _compute_expected_counts(word_counts, models)
        probabilities = (1 - SMOOTHING) * expected_counts / expected_counts.sum(
            axis=0
        ) + SMOOTHING / trie.n_pieces
        models = LanguageModels(trie, languages, np.log(probabilities))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1 to ``docs``, both computed only from the full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if no language was trained.
    A text that matches no trained language gets the closest one with a score near 0. Ties go to the language that
    sorts first, and duplicate rows get the same result.
    """
    return with_struct_fields(docs, _predict_language(models))


def filter_by_language_score(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows for which :func:`identify_languages` finds a language with score >= ``min_score``."""
    scored = docs.select(
        struct("*").alias("row"), _predict_language(models).alias("found")
    )
    return unwrap_row(
        scored.filter(
            (col("found.lang_pred") != UNDETERMINED) & (col("found.score") >= min_score)
        )
    )


def _predict_language(models: LanguageModels) -> Column:
    return sliced_udf(lambda: models.predict, "lang_pred string, score double")("text")


def _extract_letter_words(texts: pa.Array) -> tuple[EncodedWords, pa.Array, np.ndarray]:
    """Split texts into words on ASCII non-letters.

    Return the encoded words, the distinct words that contain a letter (lowercased and space-prefixed for the
    models), and a mask marking those among all distinct words.
    """
    content, offsets = byte_view(pc.ascii_lower(texts))
    cleaned_texts = to_binary_array(
        _SPACE_FOR_ASCII_NON_LETTERS[content], offsets
    ).view(pa.string())
    words = EncodedWords(cleaned_texts)
    if (pc.max(pc.utf8_length(words.distinct)).as_py() or 0) > WORD_LETTERS:
        words = EncodedWords(
            pc.replace_substring_regex(cleaned_texts, f"[^ ]{{{WORD_LETTERS}}}", r"\0 ")
        )
    has_letter = pc.match_substring_regex(words.distinct, r"\pL")
    normalized_words = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.distinct.filter(has_letter)), ""
    )
    return words, normalized_words, has_letter.to_numpy(zero_copy_only=False)


def _sample_by_language(
    docs: DataFrame, docs_per_language: int, max_languages: int
) -> DataFrame:
    doc_counts = docs.groupBy("lang").count().take(max_languages + 1)
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are languages."
        )
    fractions = [
        when(col("lang") == language, docs_per_language / n_docs)
        for language, n_docs in doc_counts
    ]
    return docs.filter(
        hash_to_unit_interval("doc_id", "text") < coalesce(*fractions, lit(0))
    ).select("lang", "text")


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_slices(
                    [batch["text"].filter(pc.equal(batch["lang"], language))]
                ):
                    words, normalized, has_letter = _extract_letter_words(texts)
                    counts = np.bincount(words.codes, minlength=len(has_letter))[
                        has_letter
                    ]
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "word": normalized,
                            "n": counts,
                        }
                    )

    partial_counts = docs.mapInArrow(
        count_partition_words, "lang string, word string, n long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Run the E-step: compute each piece's expected count per language over all word segmentations."""
    log_probs = models.log_probabilities

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            lang_idx = pc.index_in(batch["lang"], pa.array(models.languages)).to_numpy()
            weights = batch["n"].to_numpy()
            for word_slice, lattice in models.trie.lattices(batch["word"]):
                counts += lattice.expected_counts(
                    log_probs, lang_idx[word_slice], weights[word_slice]
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = word_counts.mapInArrow(accumulate_counts, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)
