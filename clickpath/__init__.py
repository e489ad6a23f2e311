"""Spark jobs that build clickstream models and reports from a web shop's analytics export."""

from clickpath.settings import DEFAULT_SHOP, Shop

__all__ = ["DEFAULT_SHOP", "Shop"]
