"""The base models: events, page path, page visits, sessions and users."""

from clickpath.plans.models.build import build_all_models
from clickpath.plans.models.events import event_details, event_items, events_all
from clickpath.plans.models.pages import (
    all_pages,
    events_mapped,
    unique_pages,
    unique_pages_by_time,
)
from clickpath.plans.models.sessions import (
    new_sessions,
    session_details,
    session_first_event,
    session_key_events,
    user_details,
)

__all__ = [
    "all_pages",
    "build_all_models",
    "event_details",
    "event_items",
    "events_all",
    "events_mapped",
    "new_sessions",
    "session_details",
    "session_first_event",
    "session_key_events",
    "unique_pages",
    "unique_pages_by_time",
    "user_details",
]
