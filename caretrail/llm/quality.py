"""Score text quality by comparing character and word distributions with per-language references.

Each language has reference histograms of character classes and of its most common words. A text is compared
with every reference using the Jensen-Shannon distance and passes if it is close enough to any of them, so
scoring tolerates missing or incorrect language labels. Exact length and repetition checks are applied first.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from caretrail.llm.arrays import (
    EncodedWords,
    byte_view,
    offsets_to_row_indices,
    row_sums,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from caretrail.llm.documents import checkpoint_to_table, with_struct_fields
from caretrail.operators.ordering import top_k

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "pause",
    "exclamation",
    "symbol",
    "other",
)
MAX_LANGUAGES = 500
REPEAT_WINDOW = 5

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
_VERDICT_SCHEMA = (
    "kept boolean, reference string, char_distance double, word_distance double"
)
_ATTACHED_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. Texts with fewer than ``min_histogram_words`` words are never rejected on word distance."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    min_histogram_words: int = 30


@dataclass(frozen=True)
class Reference:
    """A language's character class and word histograms. The last word bin counts all words not in ``words``."""

    language: str
    class_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


def fit_references(
    docs: DataFrame,
    n_common_words: int = 40,
    thresholds: QualityThresholds = QualityThresholds(),
    max_languages: int = MAX_LANGUAGES,
) -> list[Reference]:
    """Build character and word histograms per ``lang`` from texts that pass the length and repetition checks.

    Texts with a null ``lang`` are excluded, unless all are null, in which case they form the ``und`` reference.
    Raises ``ValueError`` if ``lang`` has more than ``max_languages`` values, since every task holds all references.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_slices(
                    [batch["text"].filter(pc.equal(batch["lang"], language))]
                ):
                    counts = _compute_reference_counts(texts, thresholds)
                    yield from counts.append_column(
                        "lang", pa.repeat(language, len(counts))
                    ).to_batches()

    all_unlabelled = docs.filter(isnotnull("lang")).isEmpty()
    labelled_df = docs.select(
        "text", lit("und").alias("lang") if all_unlabelled else "lang"
    ).filter(isnotnull("lang"))
    partial_counts_df = labelled_df.mapInArrow(
        compute_partial_counts, "is_word boolean, item string, n long, lang string"
    )
    counts_df = checkpoint_to_table(
        partial_counts_df.groupBy("lang", "is_word", "item").agg(F.sum("n").alias("n"))
    )
    n_words = dict(
        counts_df.filter("is_word").groupBy("lang").sum("n").take(max_languages + 1)
    )
    if len(n_words) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are languages."
        )

    top_rows = top_k(
        counts_df,
        "n",
        "item",
        max(n_common_words, len(CHARACTER_CLASSES)),
        ["lang", "is_word"],
    ).collect()
    references = []
    for language, total in sorted(n_words.items()):
        language_rows = sorted(row for row in top_rows if row.lang == language)
        class_counts = {row.item: row.n for row in language_rows if not row.is_word}
        words = {
            row.item: row.n
            for row in language_rows
            if row.is_word and row.place <= n_common_words
        }
        word_counts = np.array([*words.values(), total - sum(words.values())])
        references.append(
            Reference(
                language,
                np.array([*map(class_counts.get, CHARACTER_CLASSES)]),
                [*words],
                word_counts,
            )
        )
    return references


def judge_quality(
    docs: DataFrame,
    references: list[Reference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``docs`` with counts over each full ``text``, a ``kept`` flag and the distances to the closest ``reference``.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a repeated 5-gram). ``base_failed`` flags texts that are too short or repetitive; these are never kept.
    A null text has no words. With no references, ``kept`` depends only on ``base_failed`` and the distances
    are null. Ties go to the first reference, and duplicate rows get the same result.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        words = EncodedWords(texts)
        class_counts = _count_character_classes(texts)
        n_repeat_words = _count_repeated_words(words)
        base_failed = _fails_base_checks(words, n_repeat_words, thresholds)
        within_thresholds, reference_fields = _find_closest_reference(
            words, class_counts, references, thresholds
        )
        return to_struct_array(
            n_words=words.lengths,
            word_chars=class_counts.sum(axis=1)
            - class_counts[:, CHARACTER_CLASSES.index("space")],
            n_symbols=class_counts[:, CHARACTER_CLASSES.index("symbol")],
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=within_thresholds & ~base_failed,
            **reference_fields,
        )

    return with_struct_fields(
        docs,
        sliced_udf(lambda: score_texts, f"{_COUNTS_SCHEMA}, {_VERDICT_SCHEMA}")("text"),
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of ``counts`` and the ``reference`` histogram."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()

    def entropy(probabilities: np.ndarray) -> np.ndarray:
        return -(
            probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=-1)

    return np.sqrt((entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2).clip(0, 1))


def _find_closest_reference(
    words: EncodedWords,
    class_counts: np.ndarray,
    references: list[Reference],
    thresholds: QualityThresholds,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return whether each text is within the thresholds of any reference, plus its closest reference and distances.

    The closest reference minimizes the larger of the character and word distance-to-threshold ratios.
    """
    n_texts = len(class_counts)
    if not references:
        distances = dict.fromkeys(
            ["char_distance", "word_distance"], pa.nulls(n_texts, pa.float64())
        )
        return np.ones(n_texts, bool), {
            "reference": pa.nulls(n_texts, pa.string()),
            **distances,
        }

    normalized_words = _normalize_words(words)
    row_indices = offsets_to_row_indices(words.offsets)
    scores = []
    for reference in references:
        n_bins = len(reference.word_counts)
        bins = (
            pc.index_in(normalized_words, pa.array(reference.words, pa.string()))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        counts = np.bincount(
            row_indices * n_bins + bins[words.codes], minlength=n_texts * n_bins
        ).reshape(-1, n_bins)
        char_distance = jensen_shannon_distance(class_counts, reference.class_counts)
        word_distance = jensen_shannon_distance(counts, reference.word_counts)
        char_ratio = char_distance / _adjust_limit_for_sample_size(
            thresholds.max_char_distance, len(CHARACTER_CLASSES), words.lengths
        )
        word_ratio = word_distance / _adjust_limit_for_sample_size(
            thresholds.max_word_distance, n_bins, words.lengths
        )
        word_ratio = np.where(
            words.lengths < thresholds.min_histogram_words,
            np.minimum(word_ratio, 1),
            word_ratio,
        )
        scores.append(
            (np.maximum(char_ratio, word_ratio), char_distance, word_distance)
        )

    best_indices = np.array(scores)[:, 0].argmin(axis=0)
    best_ratio, char_distance, word_distance = np.array(scores)[
        best_indices, :, np.arange(n_texts)
    ].T
    languages = pa.array([reference.language for reference in references]).take(
        best_indices
    )
    return best_ratio <= 1, {
        "reference": languages,
        "char_distance": char_distance,
        "word_distance": word_distance,
    }


def _adjust_limit_for_sample_size(
    threshold: float, n_bins: int, n_words: np.ndarray
) -> np.ndarray:
    """Widen the threshold by the divergence expected from sampling noise in a histogram of ``n_words`` words."""
    return np.sqrt(
        threshold**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
    )


def _compute_reference_counts(
    texts: pa.Array, thresholds: QualityThresholds
) -> pa.Table:
    words = EncodedWords(texts)
    base_passed = ~_fails_base_checks(words, _count_repeated_words(words), thresholds)
    word_counts = np.bincount(
        words.codes[np.repeat(base_passed, words.lengths)],
        minlength=len(words.distinct),
    )
    word_counts = pa.table({"item": _normalize_words(words), "n": word_counts}).filter(
        word_counts > 0
    )
    word_counts = (
        word_counts.group_by("item", use_threads=False)
        .aggregate([("n", "sum")])
        .rename_columns({"n_sum": "n"})
    )
    class_counts = pa.table(
        {
            "item": CHARACTER_CLASSES,
            "n": _count_character_classes(texts)[base_passed].sum(axis=0),
        }
    )
    is_word = pa.array(np.repeat([True, False], [len(word_counts), len(class_counts)]))
    return pa.concat_tables([word_counts, class_counts]).add_column(
        0, "is_word", is_word
    )


def _normalize_words(words: EncodedWords) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words.distinct), _ATTACHED_PUNCTUATION)


def _fails_base_checks(
    words: EncodedWords, n_repeat_words: np.ndarray, thresholds: QualityThresholds
) -> np.ndarray:
    return (words.lengths < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * words.lengths
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    hashes, row_indices, starts = words.windows(REPEAT_WINDOW)
    keys = hashes + row_indices.view(np.uint64)
    order = keys.argsort()
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[order[np.concatenate([duplicate_indices, duplicate_indices + 1])], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return row_sums(is_repeated, words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    codes = lines.indices.to_numpy()
    keys = np.sort(
        (
            offsets_to_row_indices(lines_by_text.offsets.to_numpy()) * len(has_word)
            + codes
        )[has_word[codes]]
    )
    return np.bincount(
        keys[1:][np.diff(keys) == 0] // len(has_word), minlength=len(texts)
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per text and one column per character class."""
    code_points = np.frombuffer(
        str(byte_view(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.int32)
    class_lookup[distinct_code_points] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code)))
        for code in distinct_code_points
    ]
    row_offsets = np.arange(len(texts), dtype=np.int32) * len(CHARACTER_CLASSES)
    flat_indices = (
        np.repeat(row_offsets, pc.utf8_length(texts).to_numpy())
        + class_lookup[code_points]
    )
    return np.bincount(
        flat_indices, minlength=len(texts) * len(CHARACTER_CLASSES)
    ).reshape(len(texts), -1)


def _classify_character(character: str) -> str:
    for name, members in (
        ("space", " \t\n\v\f\r"),
        ("pause", ".,;:"),
        ("exclamation", "!?"),
        ("symbol", SYMBOLS),
    ):
        if character in members:
            return name
    category = unicodedata.category(character)
    category_to_class = {
        "Ll": "lower",
        "Lu": "upper",
        "L": "caseless",
        "M": "caseless",
        "N": "digit",
    }
    return category_to_class.get(category) or category_to_class.get(
        category[0], "other"
    )
