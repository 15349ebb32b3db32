"""Deduplicate lines across the corpus, matching exactly, within one word edit or within a few character edits.

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast similarity search in
large dictionaries", 2007). A variant of a line is made by choosing ``max_edits`` edit positions and deleting zero
or one character at each. Two lines are within the edit bound if and only if they share a variant, so all lines
with the same join key are neighbours, and each only needs to be compared with the earliest of them. The same
join runs over words, with a single edit position that deletes zero or one word.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    sqrt,
    struct,
    substr,
    transform,
    trim,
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
from caretrail.operators.joins import join_lookup, join_split


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 12, min_words: int = 8
) -> DataFrame:
    """Remove lines of ``text`` that duplicate an earlier line, and add ``n_removed_lines``.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls last), then by position within the document.
    A line is removed if any earlier line equals it, or is within ``max_edits`` insertions, deletions or
    substitutions and both have at least ``min_chars`` characters. It is also removed if the two differ by at most
    one inserted, deleted or replaced word and both have at least ``min_words`` whitespace-separated words.
    If ``max_edits`` is 0, only exact duplicates are removed. Blank lines are always kept.

    Every row is returned: a null text stays null, and a text with all its lines removed becomes empty. Rows
    with the same id and text count as one document and get the same result. ``n_chars`` is updated if present.
    Texts and lines are compared in full regardless of length, and empty input returns no rows.
    A line of n characters has about n ** ``max_edits`` variants, so values above 1 are only practical for short lines.
    """
    line_numbers = collect_list("place.number").alias("numbers")
    duplicates = find_duplicate_lines(docs, max_edits, min_chars, min_words)
    duplicates_by_doc = checkpoint_to_table(
        duplicates.groupBy(col("place.doc").alias("doc")).agg(line_numbers)
    )

    joined = join_doc_results(docs, duplicates_by_doc)
    deduped = transform(
        array(F.split("row.text", "\n")),
        lambda lines: _remove_lines(lines, col("numbers")),
    )[0]
    joined = joined.withColumn(
        "text", when(isnull("numbers"), col("row.text")).otherwise(deduped)
    )
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unwrap_row(
        joined,
        text=col("text"),
        **length_cols,
        n_removed_lines=zeroifnull(array_size("numbers")),
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 12, min_words: int = 8
) -> DataFrame:
    """Return the location (``place``), ``earlier`` match and ``distance`` of each line :func:`dedup_lines` removes.

    The edit distance is in characters or words, whichever bound the pair meets, or the lower if it meets both.

    Exact duplicates are identified by a 128-bit fingerprint and reduced to their first occurrence before variants
    are generated, so the number of variants does not grow with a line's frequency.
    """
    exploded = docs.select(
        document_key(), posexplode(F.split("text", "\n")).alias("number", "line")
    )
    hash_cols = ["hash_1", "hash_2"]
    exploded = exploded.filter(col("line").rlike(r"\S")).withColumn(
        "spaced", _normalize_whitespace(col("line"))
    )
    n_spaces = octet_length("spaced") - octet_length(replace("spaced", lit(" ")))
    exploded = exploded.withColumn("n_words", n_spaces + 1)
    half_keys = struct(
        when(length("line") >= min_chars, _half_keys(col("line"))).alias(
            _CHARACTER_UNIT.name
        ),
        when(
            col("n_words") >= min_words, _word_half_keys(col("spaced"), col("n_words"))
        ).alias(_WORD_UNIT.name),
    )
    lines = checkpoint_to_table(
        exploded.select(
            struct("doc", "number").alias("place"),
            *[xxhash64(lit(name), "line").alias(name) for name in hash_cols],
            half_keys.alias("halves"),
        )
    )
    first_occurrence = F.min(struct("place", "halves")).alias("first")
    distinct_lines = lines.groupBy(hash_cols).agg(
        first_occurrence, F.count("*").alias("n")
    )
    distinct_lines = checkpoint_to_table(
        distinct_lines.select(*hash_cols, "first.*", "n")
    )

    duplicate_keys = distinct_lines.filter(col("n") > 1).select(
        *hash_cols, col("place").alias("earlier")
    )
    exact_matches = join_lookup(lines, duplicate_keys, hash_cols, "inner").filter(
        col("place") != col("earlier")
    )
    exact_matches = exact_matches.select("place", "earlier", lit(0).alias("distance"))
    if max_edits == 0:
        return exact_matches
    return exact_matches.unionByName(
        _find_near_duplicate_lines(docs, distinct_lines, max_edits)
    )


class _EditUnit(NamedTuple):
    """An edit granularity (characters or words), with functions to ``split`` a line and operate on its units."""

    name: str
    split: Callable[[Column], Column]
    size: Callable[[Column], Column]
    part: Callable[[Column, Column, Column], Column]
    distance: Callable[[Column, Column], Column]

    def before(self, text: Column, offset: Column) -> Column:
        """Return the first ``offset`` units."""
        return self.part(text, lit(1), offset)

    def after(self, text: Column, offset: Column) -> Column:
        """Return everything after the first ``offset`` units."""
        return self.part(text, offset + 1, self.size(text) - offset)


def _word_distance(a: Column, b: Column) -> Column:
    """Return the edit distance between two arrays of at most one word each, or null if either is longer."""
    return when(greatest(F.size(a), F.size(b)) <= 1, (a != b).cast("int"))


_CHARACTER_UNIT = _EditUnit(
    "characters", lambda line: line, length, substr, levenshtein
)
_WORD_UNIT = _EditUnit(
    "words",
    lambda line: regexp_extract_all(line, lit(r"\S+"), 0),
    F.size,
    F.slice,
    _word_distance,
)


def _find_near_duplicate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Find each distinct line's earliest near duplicate by characters or words, reading the texts once for both."""
    bounds = {_CHARACTER_UNIT: max_edits, _WORD_UNIT: 1}
    locations = reduce(
        DataFrame.unionByName,
        [
            _find_candidate_lines(distinct_lines, unit, bound)
            for unit, bound in bounds.items()
        ],
    )
    candidates = checkpoint_to_table(_with_line_text(docs, locations))
    matches = reduce(
        DataFrame.unionByName,
        [_neighbours(candidates, unit, bound) for unit, bound in bounds.items()],
    )
    first_match = F.min(struct("earlier", "distance")).alias("match")
    return matches.groupBy("place").agg(first_match).select("place", "match.*")


def _neighbours(candidates: DataFrame, unit: _EditUnit, max_edits: int) -> DataFrame:
    """Join distinct lines on their variant keys, and verify each against the earliest line with the same key."""
    candidates = candidates.filter(col("unit") == unit.name)
    tokenized = candidates.withColumn("line", unit.split(col("line")))
    regions = (
        _find_candidate_blocks(tokenized, unit)
        if max_edits == 1
        else tokenized.select("place", *_full_line_region(col("line")).columns())
    )

    variants = checkpoint_to_table(_generate_variants(regions, unit, max_edits))
    shared_keys = variants.groupBy("key").agg(
        F.min("place").alias("earlier"), F.max("place").alias("latest")
    )
    shared_keys = shared_keys.filter(col("earlier") != col("latest")).drop("latest")
    pairs = join_split(variants, shared_keys, ["key"], "inner").filter(
        col("place") != col("earlier")
    )
    pairs = pairs.groupBy("place", "earlier").agg(
        F.min(struct("head", "tail")).alias("ends")
    )

    earlier_lines = candidates.select(
        col("place").alias("earlier"), col("line").alias("earlier_line")
    )
    pairs = join_split(
        pairs.join(candidates.select("place", "line"), "place"),
        earlier_lines,
        ["earlier"],
        "inner",
    )
    pairs = pairs.withColumns(
        {name: unit.split(col(name)) for name in ("line", "earlier_line")}
    )
    distance = _edit_distance(
        col("line"), col("earlier_line"), col("ends.head"), col("ends.tail"), unit
    )
    # The explode prevents predicate pushdown, which would split both lines again at every reference.
    distances = pairs.select(
        "place", "earlier", explode(array(distance)).alias("distance")
    )
    return distances.filter(col("distance") <= max_edits)


def _generate_variants(
    regions: DataFrame, unit: _EditUnit, max_edits: int
) -> DataFrame:
    """Generate each region's deletion variants as a hashed ``key`` with the unedited ``head`` and ``tail`` lengths."""
    text = col("text")
    size = unit.size(col("text"))
    for edit_idx in range(max_edits):
        edits = regions.withColumn("at", explode(sequence(lit(0), size)))
        edits = edits.withColumn(
            "resume", explode(sequence("at", least(col("at") + 1, size)))
        )
        prefix_len = col("head") + (col("at") if edit_idx == 0 else 0)
        key = xxhash64("key", "at", unit.before(text, col("at")))
        remainder = unit.after(text, col("resume"))
        regions = edits.select(
            "place", *_Region(remainder, key, prefix_len, col("tail")).columns()
        )
    suffix_len = col("tail") + size
    return regions.select(
        "place", xxhash64("key", "text").alias("key"), "head", suffix_len.alias("tail")
    )


def _edit_distance(
    a: Column, b: Column, prefix_len: Column, suffix_len: Column, unit: _EditUnit
) -> Column:
    """Return the edit distance of two lines if they share a prefix and suffix of the given lengths, else null.

    A common prefix and suffix don't affect the distance, and skipping them avoids quadratic work on very long lines.
    """
    trimmed = [
        unit.part(line, prefix_len + 1, unit.size(line) - prefix_len - suffix_len)
        for line in (a, b)
    ]
    suffix_a, suffix_b = (
        unit.after(line, unit.size(line) - suffix_len) for line in (a, b)
    )
    affixes_match = (unit.before(a, prefix_len) == unit.before(b, prefix_len)) & (
        suffix_a == suffix_b
    )
    return when(
        unit.size(b) >= prefix_len + suffix_len,
        when(affixes_match, unit.distance(*trimmed)),
    )


class _Region(NamedTuple):
    """A span ``text`` of a line. The ``head`` units before it and ``tail`` units after it are hashed into ``key``."""

    text: Column
    key: Column
    head: Column
    tail: Column

    def columns(self) -> list[Column]:
        """Return the columns aliased to their field names."""
        return [column.alias(name) for name, column in self._asdict().items()]

    def block(
        self, unit: _EditUnit, surplus: Column, block_idx: Column, n_blocks: Column
    ) -> _Region:
        """Return one of ``n_blocks`` evenly sized blocks, keyed by a coarse variant: the line without that block.

        Two lines one edit apart are identical outside the edited block. A block whose key no other line has
        therefore cannot contain a shared variant and is safe to prune. A ``surplus`` of 1 treats the line as the
        longer of the pair: it uses the shorter line's block boundaries, and this block includes the extra unit.
        """
        size = (unit.size(self.text) - surplus).cast("long")
        start = floor(size * block_idx / n_blocks).cast("int")
        end = floor(size * (block_idx + 1) / n_blocks).cast("int") + surplus
        key = xxhash64(
            self.key,
            size,
            block_idx,
            unit.before(self.text, start),
            unit.after(self.text, end),
        )
        suffix_len = self.tail + unit.size(self.text) - end
        return _Region(
            unit.part(self.text, start + 1, end - start),
            key,
            self.head + start,
            suffix_len,
        )


def _full_line_region(line: Column) -> _Region:
    return _Region(line, lit(0), lit(0), lit(0))


def _half_keys(line: Column) -> Column:
    """Return the keys of the four coarse variants that omit half the line, indexed by ``2 * surplus + block_idx``."""
    block_args = [
        map(lit, (surplus, block_idx, 2)) for surplus in (0, 1) for block_idx in (0, 1)
    ]
    return array(
        *[
            _full_line_region(line).block(_CHARACTER_UNIT, *args).key
            for args in block_args
        ]
    )


def _word_half_keys(line: Column, n_words: Column) -> Column:
    """Return the word-level equivalent of :func:`_half_keys`.

    ``line`` must come from :func:`_normalize_whitespace`, so it can be sliced at spaces without splitting it.
    """
    keys = []
    for size in (n_words, n_words - 1):
        midpoint = shiftright(size, 1)
        for block_idx, count in enumerate((midpoint - size, midpoint)):
            keys.append(
                xxhash64(
                    size,
                    lit(block_idx),
                    call_function("substring_index", line, lit(" "), count),
                )
            )
    return array(*keys)


def _normalize_whitespace(line: Column) -> Column:
    """Trim the line and collapse whitespace to single spaces. Most lines are single-spaced and skip the regex."""
    needs_normalization = reduce(
        or_, [line.contains(whitespace) for whitespace in ("  ", *"\t\x0b\f\r")]
    )
    return trim(
        when(needs_normalization, regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _filter_shared_keys(coarse_variants: DataFrame) -> DataFrame:
    """Keep coarse variants shared by multiple lines, at least one as the shorter line of a pair (``surplus`` 0)."""
    key_stats = coarse_variants.groupBy("key").agg(
        F.count("*").alias("n"), F.min("surplus").alias("surplus")
    )
    shared_keys = checkpoint_to_table(
        key_stats.filter((col("n") > 1) & (col("surplus") == 0)).select("key")
    )
    return join_lookup(coarse_variants, shared_keys, "key", "semi")


def _find_candidate_lines(
    distinct_lines: DataFrame, unit: _EditUnit, max_edits: int
) -> DataFrame:
    """Find near-duplicate candidates for ``unit``, with the indices of the halves that may differ in ``open``.

    Lines one edit apart share one of their :func:`_half_keys`. More edits can affect both halves, so none are pruned.
    """
    halves = distinct_lines.select(
        "place", posexplode(col("halves")[unit.name]).alias("position", "key")
    )
    if max_edits == 1:
        halves = _filter_shared_keys(
            halves.withColumn("surplus", shiftright("position", 1))
        )
    return (
        halves.groupBy("place")
        .agg(collect_list("position").alias("open"))
        .withColumn("unit", lit(unit.name))
    )


def _find_candidate_blocks(candidates: DataFrame, unit: _EditUnit) -> DataFrame:
    """Split each candidate half of n units into blocks of about sqrt(n), and keep those that may contain an edit."""
    half = _full_line_region(col("line")).block(
        unit, shiftright("position", 1), col("position") % 2, lit(2)
    )
    halves = candidates.withColumn("position", explode("open")).select(
        "place", *half.columns()
    )

    size = unit.size(col("text"))
    surplus = col("surplus")
    n_blocks = col("n_blocks")
    blocks = halves.withColumn(
        "surplus", explode(sequence(lit(0), least(size, lit(1))))
    )
    blocks = blocks.withColumn("n_blocks", sqrt(size - surplus).cast("int") + 1)
    blocks = blocks.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    block = _Region(*map(col, _Region._fields)).block(
        unit, surplus, col("block"), n_blocks
    )
    return _filter_shared_keys(blocks.select("place", surplus, *block.columns()))


def _with_line_text(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``line`` text to each row of ``locations``, splitting each referenced document only once."""
    by_doc = locations.groupBy(col("place.doc").alias("doc")).agg(
        collect_list(struct("*")).alias("wanted")
    )
    joined = join_doc_results(docs, checkpoint_to_table(by_doc)).filter(
        isnotnull("wanted")
    )
    joined = joined.select(F.split("row.text", "\n").alias("lines"), "wanted").select(
        "lines", inline("wanted")
    )
    line = get("lines", col("place.number")).alias("line")
    return joined.select(*locations.columns, line).distinct()


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
    return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")
