"""Allow or block URLs using explicit rules, falling back to a lexical classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Parsing, rule matching,
feature extraction and scoring run as a single DataFrame projection, with no shuffle or Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from caretrail.llm.documents import unwrap_row
from caretrail.llm.logistic import LogisticModel, fit_logistic

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
N_BUCKETS = 1 << 16
TRAINING_STEPS = 500

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching URLs on a lowercase ``host`` or its subdomains, with ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: LogisticModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is blocked
    when the model's ``block_score`` exceeds ``threshold``. A URL that is null or has no ``://`` gets an empty host
    and path and is classified by the model. All rows are returned, including duplicates; empty input gives empty
    output. Long URLs are not truncated.
    """
    scored = _with_matching_rule(pages, rules).withColumn(
        "block_score", model.probability(_hashed_ngram_features())
    )
    verdict = coalesce(
        "fit.verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    url_columns = {"host": col("host"), "path": col("path"), "rule": col("fit.rule")}
    return unwrap_row(
        scored, **url_columns, verdict=verdict, block_score=col("block_score")
    )


def fit_url_model(labelled_urls: DataFrame, max_examples: int = 5000) -> LogisticModel:
    """Train the classifier on ``url`` and boolean ``blocked``, sampling up to ``max_examples`` rows by lowest hash.

    Unlabelled rows are dropped and the rest are deduplicated.
    """
    examples = (
        labelled_urls.filter(isnotnull("blocked")).select("url", "blocked").distinct()
    )
    examples = (
        examples.orderBy(xxhash64("url", "blocked"))
        .limit(max_examples)
        .withColumns(_extract_url_parts())
    )
    training_data = examples.select(
        _hashed_ngram_features().alias("buckets"), col("blocked").alias("label")
    )
    return fit_logistic(training_data, N_BUCKETS, steps=TRAINING_STEPS)


def _extract_url_parts() -> dict[str, Column]:
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def _with_matching_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )
    return (
        pages.select(struct("*").alias("row"), "url")
        .withColumns(_extract_url_parts())
        .withColumn("fit", best_match)
    )


def _hashed_ngram_features() -> Column:
    """Return the distinct n-gram hash buckets of host and path, each wrapped in boundary markers and hashed separately."""

    def hash_ngrams(column: str, size: int) -> Column:
        # A lookahead finds overlapping n-grams in one pass, regardless of URL length.
        ngrams = regexp_extract_all(
            concat(lit("^"), column, lit("$")), lit(f"(?s)(?=(.{{{size}}})).")
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(N_BUCKETS))
        )

    return array_distinct(
        concat(
            *[
                hash_ngrams(column, size)
                for column in ("host", "path")
                for size in NGRAM_SIZES
            ]
        )
    )
