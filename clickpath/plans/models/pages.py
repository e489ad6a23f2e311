"""The three page tables, each built from a stored upstream table or in one pass from the export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators.events import number_events
from clickpath.operators.ordering import Step, apply_by_visitor
from clickpath.operators.pages import (
    ORDER_BY_TIME,
    PAGE_EVENT_COLUMNS,
    map_to_visits,
    page_path,
    page_visits,
)
from clickpath.plans.common import DAYS_SETTING, load_events
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_stored_model
from clickpath.sources.tables import publish

# Page tables in dependency order, mapped to the step that builds each from the previous one.
PAGE_STEPS = {
    "all_pages": page_path,
    "events_mapped": map_to_visits,
    "unique_pages": page_visits,
}


def all_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the page path: every event with cleaned URLs, adjacent pages and page flags."""
    return publish(
        run_page_steps(spark, data_dir, shop, page_path), out_dir, "all_pages"
    )


def events_mapped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Map every event to its page visit, with that visit's first and last values."""
    return publish(
        _build_page_table(spark, data_dir, shop, "events_mapped"),
        out_dir,
        "events_mapped",
    )


def unique_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the page visit table: one row per run of consecutive events on the same page."""
    visits = _build_page_table(spark, data_dir, shop, "unique_pages")
    return publish(visits, out_dir, "unique_pages", ["date_ist"])


def unique_pages_by_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the page visit table in time order, with one landing and one exit per session.

    The schema matches ``unique_pages``, but there are no spurious visits from sessions that
    cross midnight and no spurious landings after events without a URL.
    """
    path_step = partial(page_path, order=ORDER_BY_TIME, strict_flags=True)
    mapping_step = partial(map_to_visits, order=ORDER_BY_TIME)
    visits = run_page_steps(spark, data_dir, shop, path_step, mapping_step, page_visits)
    return publish(visits, out_dir, "unique_pages_by_time", ["date_ist"])


def run_page_steps(
    spark: SparkSession, data_dir: str, shop: Shop, *steps: Step
) -> DataFrame:
    """Add ``event_counter`` if it is missing and apply the page ``steps``, using one shuffle."""
    events = load_events(spark, data_dir, shop)
    if "event_counter" in events.columns:
        return apply_by_visitor(
            events.select(*PAGE_EVENT_COLUMNS, "event_counter"), *steps
        )
    return apply_by_visitor(events.select(*PAGE_EVENT_COLUMNS), number_events, *steps)


def _build_page_table(
    spark: SparkSession, data_dir: str, shop: Shop, table_name: str
) -> DataFrame:
    """Build a page table from the nearest stored upstream table, falling back to the events.

    Stored page tables cannot be reused when a date range is set, because it truncates sessions.
    """
    table_names = list(PAGE_STEPS)
    steps = list(PAGE_STEPS.values())
    end = table_names.index(table_name) + 1
    for start in range(0 if spark.conf.get(DAYS_SETTING, "") else end - 1, 0, -1):
        if (
            stored := read_stored_model(spark, data_dir, table_names[start - 1])
        ) is not None:
            return apply_by_visitor(stored, *steps[start:end])
    return run_page_steps(spark, data_dir, shop, *steps[:end])
