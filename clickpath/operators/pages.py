"""Page path and page visit transformations, used as steps in ``apply_by_visitor``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickpath import schemas
from clickpath.functions.urls import clean_url, variant_id
from clickpath.functions.values import to_flag, is_event
from clickpath.operators import scans
from clickpath.operators.events import NUMBERING_COLUMNS
from clickpath.operators.filters import filter_session_events
from clickpath.operators.ordering import OrderedGroups, Sort, apply_by_visitor
from clickpath.schemas import SESSION_KEY

# Typed event columns required to build the page tables.
PAGE_EVENT_COLUMNS = [*NUMBERING_COLUMNS, "page_type"]

# The model tables order a session by the daily counter, which interleaves the days of a
# session that crosses midnight. ``ORDER_BY_TIME`` keeps them in chronological order.
ORDER_BY_COUNTER = ("event_counter", "event_ts")
ORDER_BY_TIME = ("event_ts", "event_counter")

# The published columns of ``timed_visits``.
TIMED_VISIT_COLUMNS = [
    *SESSION_KEY,
    "visit_num",
    "page_location",
    "page_type",
    "variant_id",
    "page_referrer",
    "page_load_ts",
    "last_event_ts",
    "events",
    "next_page_location",
    "time_on_page_micros",
]


def page_path(
    events: DataFrame,
    sort: Sort,
    order: Sequence[str] = ORDER_BY_COUNTER,
    strict_flags: bool = False,
) -> DataFrame:
    """Return each event with cleaned URLs, its previous and next page, and navigation flags.

    Landings and exits are rows with no previous or next page, so an event with a null URL
    produces an exit and a landing mid-session. With ``strict_flags``, only a session's first
    and last rows are flagged as such.
    """
    required_schema = schemas.subset(
        schemas.EVENTS, [*PAGE_EVENT_COLUMNS, "event_counter"]
    )
    cleaned = _with_clean_location(
        schemas.enforce_schema(events, required_schema, "event table")
    )
    boundary_column = "event_ts" if strict_flags else "page_location"
    with_adjacent_pages = sort(cleaned, SESSION_KEY, order).scan(
        prev_page=scans.lag("page_location"),
        next_page=scans.lead("page_location"),
        _before=scans.lag(boundary_column),
        _after=scans.lead(boundary_column),
    )
    return with_adjacent_pages.rows.withColumns(
        {
            "variant_id": variant_id(col("page_location_og")),
            "page_referrer": clean_url(col("page_referrer_og")),
            "variant_id_page_referrer": variant_id(col("page_referrer_og")),
            "new_page": to_flag(is_visit_boundary("prev_page")),
            "landing_page": to_flag(col("_before").isNull()),
            "exit_page": to_flag(col("_after").isNull()),
        }
    ).select(*schemas.PAGE_PATH)


def map_to_visits(
    path: DataFrame, sort: Sort, order: Sequence[str] = ORDER_BY_COUNTER
) -> DataFrame:
    """Add the visit number and the visit's start and end attributes to each page path event.

    ``order`` must match the order used to build the path. Values are forward-filled from the
    visit's first row and backward-filled from its last, which avoids grouping by visit.
    """
    visit_start = struct(
        "date_ist",
        col("event").alias("first_event"),
        col("event_ts").alias("first_event_ts"),
        col("page_referrer").alias("first_page_ref"),
        "new_page",
        "landing_page",
    )
    visit_end = struct(
        col("event_ts").alias("last_event_ts"),
        col("next_page").alias("next_page_location"),
        "exit_page",
    )
    event_columns = [
        "event_ts",
        "event",
        "page_type",
        "page_location",
        "page_referrer",
        "event_counter",
    ]
    with_boundaries = schemas.enforce_schema(
        path, schemas.PAGE_PATH, "page path table"
    ).select(
        *SESSION_KEY,
        *event_columns,
        "new_page",
        when(col("new_page") == 1, visit_start).alias("opens"),
        when(is_visit_boundary("next_page"), visit_end).alias("closes"),
    )
    mapped = sort(with_boundaries, SESSION_KEY, order).scan(
        page_num=scans.cumulative_agg(scans.SUM, "new_page"),
        opening=scans.forward_fill(col("opens")),
        closing=scans.backward_fill(col("closes")),
    )
    return mapped.rows.select(
        *SESSION_KEY, *event_columns, "page_num", "opening.*", "closing.*"
    )


def page_visits(
    mapped: DataFrame, sort: Sort | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per visit, taken from its first mapped event. No sort is required.

    ``within`` lists extra grouping columns that are constant within a visit and by which the
    events are already partitioned.
    """
    group_key = [*SESSION_KEY, "page_num", *within]
    excluded_columns = (
        *group_key,
        "event_counter",
        "page_referrer",
        "first_event",
        "first_event_ts",
    )
    value_columns = [
        name for name in schemas.MAPPED_EVENTS if name not in excluded_columns
    ]
    return (
        schemas.enforce_schema(mapped, schemas.MAPPED_EVENTS, "mapped event table")
        .filter(col("event_ts") == col("first_event_ts"))
        .filter(col("event") == col("first_event"))
        .groupBy(*group_key)
        .agg(F.min(struct("event_counter", *value_columns)).alias("first"))
        .select(*group_key, "first.*")
        .withColumnsRenamed(
            {
                "event_ts": "page_load_ts",
                "first_page_ref": "page_referrer",
                "page_num": "unique_page_num",
            }
        )
        .select(*schemas.PAGE_VISITS)
    )


def build_page_visits_by_day(mapped: DataFrame) -> DataFrame:
    """Build ``page_visits`` partitioned by day, avoiding a second shuffle on write.

    Every mapped event carries its visit's start date, so no visit is split across partitions.
    """

    def partition_by_day(df: DataFrame, num_partitions: int) -> DataFrame:
        return df.repartitionByRange(num_partitions, "date_ist", "user_id")

    return apply_by_visitor(
        mapped, partial(page_visits, within=["date_ist"]), deal=partition_by_day
    )


def timed_visits(events: DataFrame, sort: Sort) -> DataFrame:
    """Build visits in chronological order from events that have a visitor, a session and a URL.

    Returns ``TIMED_VISIT_COLUMNS`` plus the visit's ``prev_page_type``, ``next_page_type`` and
    ``has_cart_addition``, and the session's ``last_purchase_ts``. Each visit is represented by
    its last row, with values forward-filled from its first, so only one sort is needed and
    ``event_counter`` is not required.
    """
    has_page = col("page_location").isNotNull()
    page = when(has_page, struct("page_location", "page_type", "event_ts"))
    purchase_ts = when(is_event("purchase"), col("event_ts"))
    is_visit_start = has_page & is_visit_boundary("before.page_location")
    visit_start = struct(
        "position",
        "event_ts",
        "page_type",
        "page_location_og",
        "page_referrer_og",
        col("before.page_type").alias("prev_page_type"),
    )
    cart_add_position = when(is_event("add_to_cart"), col("position")).otherwise(0)
    visit_end_rows = (
        _sort_by_time(events, sort)
        .scan(
            position=scans.row_number(),
            before=scans.lag(page),
            after=scans.lead(page),
            last_purchase_ts=scans.partition_agg(scans.MAX, purchase_ts),
        )
        .scan(
            visit_num=scans.cumulative_agg(scans.SUM, to_flag(is_visit_start)),
            first=scans.forward_fill(when(is_visit_start, visit_start)),
            latest_addition=scans.cumulative_agg(scans.MAX, cart_add_position),
        )
        .rows.filter(has_page & is_visit_boundary("after.page_location"))
    )
    start_position = col("first.position")
    end_ts = coalesce("after.event_ts", "event_ts")
    return visit_end_rows.select(
        *SESSION_KEY,
        "visit_num",
        "page_location",
        "first.page_type",
        variant_id(col("first.page_location_og")).alias("variant_id"),
        clean_url(col("first.page_referrer_og")).alias("page_referrer"),
        col("first.event_ts").alias("page_load_ts"),
        col("event_ts").alias("last_event_ts"),
        (col("position") - start_position + 1).alias("events"),
        col("after.page_location").alias("next_page_location"),
        (end_ts - col("first.event_ts")).alias("time_on_page_micros"),
        "first.prev_page_type",
        col("after.page_type").alias("next_page_type"),
        (col("latest_addition") >= start_position).alias("has_cart_addition"),
        "last_purchase_ts",
    )


def is_visit_boundary(adjacent_page_column: str) -> Column:
    """Return whether this row's page differs from an adjacent one. Nulls always differ."""
    return coalesce(col("page_location") != col(adjacent_page_column), lit(True))


def _sort_by_time(events: DataFrame, sort: Sort) -> OrderedGroups:
    """Sort each session as ``ORDER_BY_TIME`` would, using the columns that determine the counter.

    Events without a URL sort first, so their purchases still count but they never split a visit.
    """
    cleaned = _with_clean_location(
        filter_session_events(events).select(*PAGE_EVENT_COLUMNS).drop("date_ist")
    )
    page_ts = when(col("page_location").isNotNull(), col("event_ts"))
    order = ["page_ts", "event", "page_location_og", "page_referrer_og"]
    return sort(cleaned.withColumn("page_ts", page_ts), SESSION_KEY, order)


def _with_clean_location(events: DataFrame) -> DataFrame:
    column_mapping = {
        "page_location": "page_location_og",
        "page_referrer": "page_referrer_og",
    }
    renamed = events.withColumnsRenamed(column_mapping)
    return renamed.withColumn("page_location", clean_url(col("page_location_og")))
