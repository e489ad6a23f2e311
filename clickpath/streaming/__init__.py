"""Structured Streaming jobs. Each processes all available input, stops and returns its table.

Late data is never dropped, which rules out watermarks. To avoid unbounded streaming state, the
jobs store state in time-partitioned tables, and each micro-batch reads and rewrites only the
affected dates. Rerun a job with the same ``out_dir`` to resume it.
"""

from clickpath.streaming.commerce import stream_cart_to_purchase, stream_product_revenue
from clickpath.streaming.events import (
    stream_deduplicate,
    stream_events_load,
    stream_traffic_windows,
)
from clickpath.streaming.sessions import (
    stream_inactivity_sessions,
    stream_page_visits,
    stream_sessions,
)

__all__ = [
    "stream_cart_to_purchase",
    "stream_deduplicate",
    "stream_events_load",
    "stream_inactivity_sessions",
    "stream_page_visits",
    "stream_product_revenue",
    "stream_sessions",
    "stream_traffic_windows",
]
