"""Find training documents that contain passages of benchmark items, even with some words replaced.

Candidates come from spaced seeds (Ma, Tromp and Li, 2002): hashes of a few nearby words, with fixed masks that
ignore the words in between. The masks form a lossless family (Kucherov, Noé and Roytberg, 2005): for any placement
of the allowed substitutions in a window, at least one mask fits in that window and avoids all of them.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    col,
    concat,
    countDistinct,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from caretrail.llm.documents import (
    document_key,
    checkpoint_to_table,
    unwrap_row,
    join_doc_results,
)
from caretrail.operators.joins import join_lookup, bloom_prefilter

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SeedFamily:
    """Spaced-seed masks (``1`` hashes a word, ``0`` ignores it) and the overlap they are guaranteed to detect."""

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.reach + self.window > 62:
            raise ValueError(
                "The words around a hit must fit into a 64-bit mask; choose a shorter window."
            )
        placements = [
            {shift + offset for offset in self.hashed_places(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"These masks miss a window with substitutions at {substituted_positions}."
                )

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed hit in a window containing it."""
        return self.window - min(map(len, self.masks))

    @staticmethod
    def hashed_places(mask: str) -> list[int]:
        """Return the offsets of the words that ``mask`` hashes."""
        return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class RarityThreshold:
    """A short item is rare if it occurs in at most ``n_texts`` distinct texts, or at most a ``share`` of the corpus."""

    n_texts: int = 10
    share: float = 1e-5


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    rarity: RarityThreshold = RarityThreshold(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of leaked items ``n_items`` and their lowest ``item_id`` to ``docs``.

    Leaks are detected with :func:`find_overlaps`. An overlap with a short item, such as a one-word answer, is a leak
    only if the item is rare in the corpus. Common short items are counted in ``n_common_items`` and don't set the flag.

    All rows are returned, and duplicates get the same result. Null or empty texts are clean, as is every document if
    the benchmark is empty. Items with a null id count as one item.
    """
    is_leak = col("is_leak")
    agg_exprs = [
        count_if(is_leak),
        F.min(when(is_leak, col("item_id"))),
        count_if(~is_leak),
    ]
    doc_stats_df = (
        _classify_overlaps(docs, benchmark, family, rarity)
        .groupBy("doc")
        .agg(*agg_exprs)
    )
    joined_df = join_doc_results(
        docs, checkpoint_to_table(doc_stats_df.toDF("doc", "n", "item_id", "n_common"))
    )
    result_cols = {
        "contaminated": zeroifnull("n") > 0,
        "n_items": zeroifnull("n"),
        "item_id": col("item_id"),
    }
    return unwrap_row(joined_df, **result_cols, n_common_items=zeroifnull("n_common"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    rarity: RarityThreshold = RarityThreshold(),
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`flag_contaminated` would flag, and return the rest unchanged."""
    leaks_df = checkpoint_to_table(
        _classify_overlaps(docs, benchmark, family, rarity)
        .filter("is_leak")
        .groupBy("doc")
        .count()
    )
    return unwrap_row(join_doc_results(docs, leaks_df).filter(isnull("count")))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return overlapping (``doc``, ``item_id``) pairs, with the document's hit positions ``first_word`` and ``last_word``.

    Words are lower-cased runs of letters and digits. Two texts overlap if, at some alignment, they have at most
    ``family.substitutions`` mismatches in ``family.window`` consecutive words: by default, 11 of 13 must match.
    An item with fewer words than that minimum is marked ``is_short`` and must match in full; if it is shorter than
    every mask, all its words form a single seed. An item with no words never matches.

    The corpus is not shuffled: its seeds go through a map-side Bloom filter, and only those that pass are joined to
    the benchmark's seeds, along with just the context words needed for verification.
    """
    min_matches = least("n_words", lit(family.window - family.substitutions)).alias(
        "needed"
    )
    short_masks = _build_short_item_masks(benchmark, family)
    item_seeds = _generate_seeds(
        benchmark.select("item_id", "text"), family, whole_masks=short_masks
    )
    item_seeds = checkpoint_to_table(
        item_seeds.select(
            "seed", "item_id", min_matches, _seed_context(family).alias("item_words")
        ).distinct()
    )

    doc_seeds = _generate_seeds(
        docs.select(document_key(), "text"), family, more_masks=short_masks
    )
    doc_seeds = bloom_prefilter(doc_seeds, item_seeds.select("seed"))
    # If verification were fused into the loop over all words, the generated method would be too large to compile.
    doc_seeds = checkpoint_to_table(
        doc_seeds.select("seed", "doc", "at", _seed_context(family).alias("doc_words"))
    )
    hits_df = join_lookup(doc_seeds, item_seeds, "seed", "inner").withColumn(
        "agreement", _word_match_bitmask(family)
    )

    window_mask = (1 << family.window) - 1
    windows = [
        shiftright("agreement", start).bitwiseAND(window_mask)
        for start in range(family.reach + 1)
    ]
    verified_position = when(
        greatest(lit(0), *map(bit_count, windows)) >= col("needed"), col("at")
    )
    hits_df = hits_df.select("doc", "item_id", "needed", verified_position.alias("at"))
    is_short = (
        F.max(when(isnotnull("at"), col("needed")))
        < family.window - family.substitutions
    )
    agg_exprs = [
        F.min("at").alias("first_word"),
        F.max("at").alias("last_word"),
        is_short.alias("is_short"),
    ]
    return (
        hits_df.groupBy("doc", "item_id")
        .agg(*agg_exprs)
        .filter(isnotnull("first_word"))
    )


def _classify_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily, rarity: RarityThreshold
) -> DataFrame:
    """Return all overlaps with an ``is_leak`` flag. Duplicate texts count once towards an item's document frequency."""
    overlaps_df = checkpoint_to_table(
        find_overlaps(docs, benchmark, family)
    ).withColumn("item", struct("item_id", "is_short"))
    frequencies_df = (
        overlaps_df.filter("is_short")
        .groupBy("item")
        .agg(countDistinct("doc.digest").alias("n_texts"))
    )
    common_items_df = checkpoint_to_table(
        frequencies_df.filter(
            col("n_texts") > max(rarity.n_texts, rarity.share * docs.count())
        )
    )
    return join_lookup(overlaps_df, common_items_df, "item", "left").withColumn(
        "is_leak", isnull("n_texts")
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _build_short_item_masks(benchmark: DataFrame, family: SeedFamily) -> list[str]:
    """Build a contiguous mask for each distinct item length that is shorter than every mask in the family."""
    lengths_df = benchmark.select(size(_extract_words()).alias("n_words")).distinct()
    short_lengths_df = lengths_df.filter(
        col("n_words").between(1, min(map(len, family.masks)) - 1)
    )
    return sorted("1" * row.n_words for row in short_lengths_df.collect())


def _generate_seeds(
    texts: DataFrame,
    family: SeedFamily,
    more_masks: Sequence[str] = (),
    whole_masks: Sequence[str] = (),
) -> DataFrame:
    """Generate one row per word position ``at`` and mask, with its ``seed`` and the null-padded, hashed ``words``.

    The family's masks and ``more_masks`` apply at every position, ``whole_masks`` only to texts of exactly their length.
    """
    word_hashes = transform(_extract_words(), lambda word: xxhash64(word))
    padding = lit(None).cast("long")
    padded_words = concat(
        array_repeat(padding, family.reach),
        word_hashes,
        array_repeat(padding, family.window),
    )
    df = texts.withColumn("words", padded_words).drop("text")
    df = df.withColumn("n_words", size("words") - family.reach - family.window)
    df = df.withColumn(
        "at", explode(when(col("n_words") > 0, sequence(lit(0), col("n_words") - 1)))
    )

    def compute_seed(mask: str) -> Column:
        seed_words = [
            get("words", col("at") + (family.reach + offset))
            for offset in family.hashed_places(mask)
        ]
        mask_fits = col("at") + len(mask) <= col("n_words")
        if mask in whole_masks:
            mask_fits &= col("n_words") == len(mask)
        return when(mask_fits, xxhash64(lit(int(mask, 2)), *seed_words))

    masks = [*family.masks, *more_masks, *whole_masks]
    return df.withColumn("seed", explode(array(*map(compute_seed, masks)))).filter(
        isnotnull("seed")
    )


def _seed_context(family: SeedFamily) -> Column:
    """Return the slice of words covering every window that can contain the seed at position ``at``."""
    return F.slice("words", col("at") + 1, family.reach + family.window)


def _word_match_bitmask(family: SeedFamily) -> Column:
    """Build a bitmask over a hit's context words, with a bit set wherever the document and item match."""
    matches = [
        get("doc_words", i) == get("item_words", i)
        for i in range(family.reach + family.window)
    ]
    return sum(
        (when(is_match, 1 << i).otherwise(0) for i, is_match in enumerate(matches)),
        lit(0).cast("long"),
    )
