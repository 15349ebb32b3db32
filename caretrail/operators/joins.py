"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from caretrail.functions.numbers import single_bit
from caretrail.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.caretrail.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HASH_TABLE_BYTES = 64 * 1024 * 1024

# Cap Bloom filters at this many 64-bit blocks, regardless of key count, so they can always be broadcast.
FILTER_BLOCKS = 1 << 21
FILTER_BITS_PER_KEY = 4

SALT_BUCKETS = 64
FACTS_PER_SLICE = 10_000

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Spark's size estimate is checked against the session's auto-broadcast threshold first. Estimates ignore
    filters and are inflated by joins, so if that check fails, the measured size is compared with
    ``spark.caretrail.broadcastBytes``; a limit of 0 disables these broadcasts. Measuring triggers a job, so
    the size is cached for lookups used in several joins.
    """
    spark = df.sparkSession
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    if limit <= 0:
        return False
    auto_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return (
        _estimate_size_bytes(df) <= min(auto_threshold, limit)
        or _get_cached_size_bytes(df) <= limit
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`can_broadcast` allows it. Intended for joins without key skew."""
    return broadcast(df) if can_broadcast(df) else df


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint the cheapest join strategy for the size of ``df``, assuming no key skew and wide rows on the other side.

    A table too large to broadcast uses a shuffle hash join, which avoids sorting the other side. Hash tables cannot
    spill, so a sort-merge join is used instead if the size per partition would exceed ``HASH_TABLE_BYTES``.
    """
    if can_broadcast(df):
        return broadcast(df)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if _get_cached_size_bytes(df) <= n_partitions * HASH_TABLE_BYTES
        else "merge"
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join ``facts`` to ``lookup`` (``inner``, ``left``, ``semi`` or ``anti``), handling key skew.

    A small lookup is broadcast to avoid shuffling the facts. A large one falls back to :func:`join_split`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    return join_split(facts, lookup, keys, how)


def join_split(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that splits hot keys, including null, across tasks. The facts are read once.

    Adaptive query execution (AQE) splits skewed partitions by their measured size, but skips a join that
    shares its partitioning with an adjacent aggregation or join. A redundant join key gives this join its
    own partitioning, so it is always eligible for skew optimization.
    """
    extra_key = {"_own_key": F.hash(*keys)}
    return (
        facts.withColumns(extra_key)
        .join(lookup.withColumns(extra_key), [*keys, *extra_key], how)
        .drop(*extra_key)
    )


def join_skewed(facts: DataFrame, lookup: DataFrame, key: str, salt: str) -> DataFrame:
    """Run an inner join that salts hot keys by the facts' ``salt`` column to distribute them across tasks.

    AQE only splits partitions of hundreds of compressed megabytes, a threshold too high if the join multiplies or
    widens the rows. Unless the lookup can be broadcast, an extra pass over the key column counts the facts per key,
    and the lookup rows of each hot key are replicated once per salt value.
    """
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), key)
    slice_counts = facts.groupBy(key).agg(
        ceil(count("*") / FACTS_PER_SLICE).alias("_slices")
    )
    hot_keys = materialize(slice_counts.filter(col("_slices") > 1))
    n_slices = coalesce("_slices", lit(1))
    salted_facts = join_lookup(facts, hot_keys, key, "left").withColumn(
        "_slice", pmod(xxhash64(salt), n_slices)
    )
    salt_values = explode(sequence(lit(0), n_slices - 1))
    replicated_lookup = join_lookup(lookup, hot_keys, key, "left").withColumn(
        "_slice", salt_values
    )
    return join_split(
        salted_facts.drop("_slices"),
        replicated_lookup.drop("_slices"),
        [key, "_slice"],
        "inner",
    ).drop("_slice")


def join_salted(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, salt: str
) -> DataFrame:
    """Join like :func:`join_lookup` in a stateful streaming query, where Spark disables AQE.

    If the lookup is too large to broadcast, it is replicated and the facts are salted by their ``salt`` column.
    """
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(salt), lit(SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def bloom_prefilter(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all facts that match ``keys_df``, plus some false positives, without shuffling them. Matching is null-safe.

    Uses a blocked Bloom filter to reduce the input to an exact join. With ten million keys, the false
    positive rate is about 1%.
    """
    return (
        _probe_bloom_filter(facts, keys_df, "inner")
        .filter("_may_match")
        .drop("_may_match")
    )


def prefilter_by_keys(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the facts that match a non-null key in ``keys_df``, with possible false positives, without a shuffle.

    All facts for a key are kept or dropped together, consistently across tables filtered by the same ``keys_df``.
    """
    if can_broadcast(keys_df):
        return facts.join(broadcast(keys_df), keys_df.columns, "semi").select(
            facts.columns
        )
    return bloom_prefilter(facts, keys_df)


def anti_join_keys(facts: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Run an exact, null-safe anti join of the materialized ``facts`` against ``excluded_keys``.

    A key set too large to broadcast is replaced by its Bloom filter and that filter's false positives.
    Finding the false positives takes an extra pass, which shuffles only keys.
    """
    key = struct(*excluded_keys.columns).alias("_key")
    keyed_facts = facts.select("*", key)
    keys = excluded_keys.select(key)
    if can_broadcast(keys):
        return keyed_facts.join(broadcast(keys), "_key", "anti").drop("_key")
    false_positives = materialize(
        join_split(
            bloom_prefilter(keyed_facts.select("_key"), keys), keys, ["_key"], "anti"
        ).distinct()
    )
    flagged = join_lookup(
        _probe_bloom_filter(keyed_facts, keys, "left"),
        false_positives.withColumn("_mistaken", lit(True)),
        "_key",
        "left",
    )
    return flagged.filter(~col("_may_match") | col("_mistaken")).select(facts.columns)


def split_by_match(facts: DataFrame, lookup: DataFrame, key: str) -> list[DataFrame]:
    """Split the materialized ``facts`` into rows whose ``key`` is in ``lookup`` and unmatched rows, expected to be few.

    If the lookup is too large to broadcast, the facts are joined to the missing keys instead, to avoid shuffling them.
    """
    lookup_keys = lookup.select(key)
    if can_broadcast(lookup_keys):
        return [
            facts.join(broadcast(lookup_keys), key, how).select(facts.columns)
            for how in ("semi", "anti")
        ]
    missing_keys = materialize(
        facts.select(key).distinct().join(lookup_keys, key, "anti")
    )
    flagged = join_lookup(
        facts, missing_keys.withColumn("_lacking", lit(True)), key, "left"
    )
    is_matched = isnotnull(key) & isnull("_lacking")
    return [
        flagged.filter(condition).select(facts.columns)
        for condition in (is_matched, ~is_matched)
    ]


def _probe_bloom_filter(facts: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Build a Bloom filter from ``keys_df`` and add each fact's probe result as ``_may_match``."""
    key_hash = xxhash64(*keys_df.columns)
    block = (
        shiftrightunsigned("_hash", 32).bitwiseAND(FILTER_BLOCKS - 1).alias("_block")
    )
    bit_positions = [
        shiftright("_hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(FILTER_BITS_PER_KEY)
    ]
    bitmask = reduce(lambda a, b: a.bitwiseOR(b), map(single_bit, bit_positions))
    blocks = (
        keys_df.withColumn("_hash", key_hash)
        .groupBy(block)
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probed = (
        facts.withColumn("_hash", key_hash)
        .select("*", block)
        .join(broadcast(blocks), "_block", how)
    )
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.withColumn("_may_match", may_match).drop("_hash", "_block", "_bits")


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_cached_size_bytes(df: DataFrame) -> int:
    if df not in _size_cache:
        _size_cache[df] = _measure_size_bytes(df)
    return _size_cache[df]


def _measure_size_bytes(df: DataFrame) -> int:
    """Measure size in Spark's row format: 8 bytes of null flags, 8 per column, and variable-length values as text."""
    variable_length_columns = [
        name
        for name, data_type in df.dtypes
        if data_type in ("string", "binary") or "<" in data_type
    ]
    byte_lengths = [
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_length_columns
    ]
    return (
        df.agg(F.sum(sum(byte_lengths, lit(8 * (len(df.columns) + 1))))).first()[0] or 0
    )
