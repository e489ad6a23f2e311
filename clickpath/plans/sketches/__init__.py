"""Approximate aggregations using bounded-size sketches."""

from clickpath.plans.sketches.audiences import (
    approx_active_users,
    approx_audience_overlap,
)
from clickpath.plans.sketches.pages import (
    approx_time_on_page_quantiles,
    approx_top_pages,
)

__all__ = [
    "approx_active_users",
    "approx_audience_overlap",
    "approx_time_on_page_quantiles",
    "approx_top_pages",
]
