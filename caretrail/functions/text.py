"""String trimming, case conversion and strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat_ws,
    floor,
    initcap,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from caretrail.functions.columns import as_column

WHITE_SPACE = " \t\n\x0b\x0c\r"

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"
_NUMBER = r"\s*[+-]?\d+(\.\d*)?([eE][+-]?\d{1,3})?\s*"


def trim_white_space(text: Column | str) -> Column:
    """Trim tabs and line breaks as well as the spaces that Spark's ``trim`` removes."""
    return btrim(text, lit(WHITE_SPACE))


def remove_suffix(text: Column | str, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``, if present."""
    text = as_column(text)
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def split_list(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed, non-empty items, preserving order and duplicates."""
    return array_remove(transform(split(text, ","), trim_white_space), "")


def title_case(text: Column | str) -> Column:
    """Convert to title case: ``non-small`` becomes ``Non-Small`` and ``HIV/AIDS`` becomes ``Hiv/Aids``."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    cased_tokens = transform(
        tokens,
        lambda token: when(token.rlike(r"\p{L}"), initcap(token)).otherwise(token),
    )
    return array_join(cased_tokens, "")


def safe_directory_name(text: Column | str) -> Column:
    """Build a short, filesystem-safe name, with a hash suffix to avoid collisions after sanitising."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "_"), 1, 80)
    return concat_ws("-", slug, lower(F.hex(xxhash64(text))))


def parse_strict_date(value: Column | str) -> Column:
    """Parse a date value or a string in exactly ``yyyy-MM-dd`` format, returning null for invalid input."""
    return _cast_if_matching(value, _DATE, "date")


def parse_strict_timestamp(text: Column | str, fractions: bool = False) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input.

    Set ``fractions`` to also accept fractional seconds.
    """
    return _cast_if_matching(
        text,
        f"{_DATE} {_TIME}" + (r"(\.\d{1,6})?" if fractions else ""),
        "timestamp_ntz",
    )


def parse_strict_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a ``bigint``, returning null for any other input."""
    return _cast_if_matching(text, r"[+-]?\d+", "bigint")


def parse_exported_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an unsigned integer, allowing the ``.0`` suffix that exports add to nullable integers.

    Returns null for malformed input or overflow.
    """
    return nullif(regexp_extract(text, r"\A(\d+)(?:\.0)?\z", 1), lit("")).try_cast(
        data_type
    )


def parse_whole_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a whole number such as ``12``, ``12.0`` or ``1.2E1``, returning null for fractional or invalid input."""
    number = _cast_if_matching(text, _NUMBER, "decimal(38,19)")
    return when(number == floor(number), number.try_cast(data_type))


def _cast_if_matching(value: Column | str, pattern: str, data_type: str) -> Column:
    """Cast values that fully match ``pattern`` and return null for the rest.

    The regex check also avoids the cost of the Java exception that each failed ``try_cast`` raises internally.
    """
    text = as_column(value).cast("string")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
