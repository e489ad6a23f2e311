"""Clean and classify page URLs. Input URLs are not trimmed, decoded or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from clickpath.settings import Shop


def page_type(url: Column, shop: Shop) -> Column:
    """Return the page type of the first matching rule, or ``other`` for unmatched or null URLs."""
    case_expr = when(url.rlike(shop.home_pattern), "home")
    for substring, type_name in shop.page_rules:
        case_expr = case_expr.when(url.contains(substring), type_name)
    return case_expr.otherwise("other")


def is_own_referrer(referrer: Column, shop: Shop) -> Column:
    """Return whether the referrer contains the shop's name; false if it is null."""
    return coalesce(referrer.contains(shop.name), lit(False))


def variant_id(url: Column) -> Column:
    """Extract the digits after ``variant=`` in a product URL as a string, or null if absent."""
    return when(url.contains("/products/"), _extract_first_group(url, r"variant=(\d+)"))


def clean_url(url: Column) -> Column:
    """Strip the query string and fragment, keeping product variants as separate pages."""
    base_url = substring_index(substring_index(url, "?", 1), "#", 1)
    suffix = concat(lit("?variant_id = "), variant_id(url))
    return concat(base_url, coalesce(suffix, lit("")))


def host(url: Column) -> Column:
    """Extract the lowercased host without its port, or null if the URL has no host."""
    return lower(_extract_first_group(url, r"://([^/?#:]*)"))


def checkout_token(url: Column) -> Column:
    """Extract the token shared by all pages of a checkout, or null for other pages."""
    return _extract_first_group(url, r"/checkouts/cn/([^/?#]*)")


def _extract_first_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
