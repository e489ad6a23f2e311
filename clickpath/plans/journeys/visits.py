"""Reports on chronological page visits and the events that start them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when

from clickpath import schemas
from clickpath.functions.values import to_flag, has_session_keys, is_event
from clickpath.operators import scans
from clickpath.operators.ordering import Sort
from clickpath.operators.pages import (
    ORDER_BY_TIME,
    TIMED_VISIT_COLUMNS,
    is_visit_boundary,
    page_path,
)
from clickpath.plans.common import load_visits
from clickpath.plans.models.pages import run_page_steps
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.tables import publish


def time_on_page(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """List page visits in chronological order, with the time spent on each.

    A visit ends when the next page loads. A session's last visit ends at its own last event.
    """
    return load_visits(spark, data_dir, shop).select(*TIMED_VISIT_COLUMNS)


def repeat_page_events(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Count new-page, repeat and landing events per page type and event name."""
    path = run_page_steps(spark, data_dir, shop, page_path)
    return path.groupBy("page_type", "event").agg(
        count_if(col("new_page") == 1).alias("new_page_events"),
        count_if(col("new_page") == 0).alias("repeat_events"),
        count_if(col("landing_page") == 1).alias("landing_events"),
    )


def missing_page_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Add a synthetic page view to every visit that lacks one, and return the added rows.

    The stored table contains the full page path, with synthetic rows flagged by ``is_added``.
    """
    completed_path = run_page_steps(
        spark, data_dir, shop, page_path, add_missing_page_views
    )
    stored = publish(completed_path, out_dir, "completed_page_path")
    return stored.filter("is_added").select(
        *SESSION_KEY,
        "visit_num",
        "date_ist",
        "event",
        "event_ts",
        "page_type",
        "page_location",
        "trigger_event",
        "prev_page",
    )


def add_missing_page_views(path: DataFrame, sort: Sort) -> DataFrame:
    """Insert missing page views and assign the same ``visit_num`` as ``time_on_page``.

    Each synthetic row is copied from its visit's first row and immediately precedes it. Page
    flags are set only on the original rows, so their sums do not change.
    """
    in_visit = has_session_keys() & col("page_location").isNotNull()
    is_visit_start = is_visit_boundary("page_before")
    is_visit_end = is_visit_boundary("page_after")
    view_flag = to_flag(is_event("page_view"))
    events = (
        sort(
            path.withColumn("visited", in_visit),
            [*SESSION_KEY, "visited"],
            ORDER_BY_TIME,
        )
        .scan(
            page_before=scans.lag("page_location"),
            page_after=scans.lead("page_location"),
            views_so_far=scans.cumulative_agg(scans.SUM, view_flag),
        )
        .scan(
            visits_so_far=scans.cumulative_agg(scans.SUM, to_flag(is_visit_start)),
            views_at_close=scans.backward_fill(when(is_visit_end, col("views_so_far"))),
        )
        .rows
    )
    is_missing_view = (
        in_visit
        & is_visit_start
        & (col("views_at_close") == col("views_so_far") - view_flag)
    )
    exploded = events.withColumn(
        "is_added",
        explode(when(is_missing_view, lit([True, False])).otherwise(lit([False]))),
    )
    is_added = col("is_added")
    overrides = {
        "event": "page_view",
        "prev_page": col("page_before"),
        "next_page": col("page_location"),
        **dict.fromkeys(["new_page", "landing_page", "exit_page"], 0),
    }
    return exploded.withColumns(
        {
            "visit_num": when(in_visit, col("visits_so_far")),
            "trigger_event": when(is_added, col("event")),
            **{
                name: when(is_added, value).otherwise(col(name))
                for name, value in overrides.items()
            },
        }
    ).select(*schemas.PAGE_PATH, "visit_num", "is_added", "trigger_event")
