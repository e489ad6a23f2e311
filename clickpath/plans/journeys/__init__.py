"""Visitor journey reports."""

from clickpath.plans.journeys.pages import (
    landing_page_performance,
    page_exit_rates,
    page_transitions,
    page_type_traffic,
)
from clickpath.plans.journeys.paths import frequent_page_sequences, top_session_paths
from clickpath.plans.journeys.visits import (
    missing_page_views,
    repeat_page_events,
    time_on_page,
)

__all__ = [
    "frequent_page_sequences",
    "landing_page_performance",
    "missing_page_views",
    "page_exit_rates",
    "page_transitions",
    "page_type_traffic",
    "repeat_page_events",
    "time_on_page",
    "top_session_paths",
]
