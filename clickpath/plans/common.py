"""Shared loaders that read from the export or a stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath import schemas
from clickpath.functions.times import ALL_DATES, DateRange
from clickpath.functions.values import is_event
from clickpath.operators.events import explode_items, build_typed_events
from clickpath.operators.ordering import Step, apply_by_visitor
from clickpath.operators.pages import PAGE_EVENT_COLUMNS, timed_visits
from clickpath.operators.sessions import merge_sessions, build_session_facts
from clickpath.schemas import SESSION_KEY
from clickpath.settings import Shop
from clickpath.sources.inputs import read_export, read_input, read_stored_model

# Spark config key that limits events to a date range, such as "2025-03-04..2025-03-06".
DAYS_SETTING = "spark.clickpath.days"


def load_events(
    spark: SparkSession, data_dir: str, shop: Shop, days: DateRange = ALL_DATES
) -> DataFrame:
    """Load tracked, typed events within both ``days`` and the ``DAYS_SETTING`` date range.

    Events are numbered only when read from a stored ``events_all`` table.
    """
    allowed_days = DateRange.parse(spark.conf.get(DAYS_SETTING, ""))
    if (stored := read_stored_model(spark, data_dir, "events_all")) is not None:
        schemas.enforce_schema(stored, schemas.EVENTS, "event table")
        return stored.filter(days.hold("date_ist") & allowed_days.hold("date_ist"))
    events = build_typed_events(
        read_export(spark, data_dir, allowed_days if days == ALL_DATES else days), shop
    )
    is_requested, is_allowed = (
        date_range.hold_instant("event_ts", shop) for date_range in (days, allowed_days)
    )
    return events.filter(is_requested & is_allowed)


def load_visits(
    spark: SparkSession, data_dir: str, shop: Shop, *steps: Step
) -> DataFrame:
    """Load page visits in chronological order. Additional ``steps`` reuse the same shuffle."""
    events = load_events(spark, data_dir, shop).select(*PAGE_EVENT_COLUMNS)
    return apply_by_visitor(events, timed_visits, *steps)


def load_sessions(
    spark: SparkSession, data_dir: str, shop: Shop, *first_event_cols: str
) -> DataFrame:
    """Load the export's sessions with the given columns from each session's first event."""
    return build_session_facts(
        load_events(spark, data_dir, shop), shop, *first_event_cols
    )


def load_session_history(
    spark: SparkSession, data_dir: str, shop: Shop, *first_event_cols: str
) -> DataFrame:
    """Merge the result of ``load_sessions`` with all stored sessions."""
    new_sessions = load_sessions(spark, data_dir, shop, *first_event_cols).drop(
        "event", "landing_page"
    )
    return merge_sessions(new_sessions, read_input(spark, data_dir, "stored_sessions"))


def load_item_lines(
    spark: SparkSession, data_dir: str, shop: Shop, *event_names: str
) -> DataFrame:
    """Load one row per line item for the given event names."""
    events = load_events(spark, data_dir, shop).filter(is_event(*event_names))
    return explode_items(
        events.select(
            *SESSION_KEY, "date_ist", "event", "event_ts", "items", "ecommerce"
        )
    )
