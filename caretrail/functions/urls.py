"""Join keys for matching URLs to the site catalog.

URLs are deliberately treated as plain strings. Catalog entries are entered manually, with or without a scheme and
``www.``, and a brand can have several top-level domains, so joining on a parsed host would match far less traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    replace,
    substring,
    substring_index,
    when,
)

from caretrail.functions.columns import as_column
from caretrail.functions.text import trim_white_space, remove_suffix

# Brands whose healthcare professional (HCP) site is on a host such as hcp.<brand>, in order of precedence.
HCP_BRANDS = ("zuvrelix", "qorvantyl")

# Removed in this order from anywhere in a URL, not just the start.
URL_PREFIXES = ("http://", "https://", "www.")

_HCP_WORD = "(?<![a-z])hcp(?![a-z])"


def strip_url_prefixes(url: Column | str) -> Column:
    """Lowercase a URL and remove every occurrence of ``http://``, ``https://`` and ``www.``."""
    stripped_url = lower(url)
    for prefix in URL_PREFIXES:
        stripped_url = replace(stripped_url, lit(prefix))
    return stripped_url


def trim_url(url: Column | str) -> Column:
    """Remove one trailing slash from a prefix-stripped URL, then trim whitespace. Return null if the result is empty.

    Trimming long strings is slow. Whitespace sorts before the slash, so two comparisons let most URLs skip it.
    """
    url = as_column(url)
    is_trimmed = (url > "/") & (substring(url.cast("binary"), -1, 1) > lit(b"/"))
    return when(is_trimmed, url).otherwise(
        nullif(trim_white_space(remove_suffix(url, "/")), lit(""))
    )


def normalize_url(url: Column | str) -> Column:
    """The form in which URLs are compared: ``HTTPS://www.Brand.example/`` gives ``brand.example``."""
    return trim_url(strip_url_prefixes(url))


def extract_site_root(
    normalized_url: Column | str, hcp_brands: Sequence[str] = HCP_BRANDS
) -> Column:
    """Extract the site root of a normalized URL: the text before the first dot, plus ``/hcp`` for HCP pages.

    HCP URLs that contain one of ``hcp_brands`` map to ``<brand>/hcp`` instead.
    """
    normalized_url = as_column(normalized_url)
    site_name = trim_white_space(substring_index(normalized_url, ".", 1))
    is_hcp_page = normalized_url.contains("hcp") & normalized_url.rlike(_HCP_WORD)
    brand_matches = [
        when(normalized_url.contains(brand), brand) for brand in hcp_brands
    ]
    return when(
        is_hcp_page, concat(coalesce(*brand_matches, site_name), lit("/hcp"))
    ).otherwise(site_name)


def extract_url_root(
    url: Column | str, hcp_brands: Sequence[str] = HCP_BRANDS
) -> Column:
    """Normalize a raw URL and apply :func:`extract_site_root`."""
    return extract_site_root(normalize_url(url), hcp_brands)


def extract_site_section(normalized_url: Column | str) -> Column:
    """Extract ``/<first path segment>`` from a normalized URL, or the host if there is no path."""
    normalized_url = as_column(normalized_url)
    segment = substring_index(substring_index(normalized_url, "/", 2), "/", -1)
    return when(normalized_url.contains("/"), concat(lit("/"), segment)).otherwise(
        normalized_url
    )


def urls_match(left_url: Column | str, right_url: Column | str) -> Column:
    """Check whether two normalized URLs are equal or share their first path segment, regardless of host."""
    return extract_site_section(left_url) == extract_site_section(right_url)
