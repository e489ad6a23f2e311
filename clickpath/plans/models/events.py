"""The event table and its flattened views."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickpath import schemas
from clickpath.operators.events import (
    NUMBERING_COLUMNS,
    detail_columns,
    explode_items,
    number_by_day,
    number_events,
    tiebreak_columns,
    tiebreak_order_through,
)
from clickpath.operators.ordering import apply_by_visitor
from clickpath.plans.common import load_events
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import resolve_output_folder
from clickpath.sources.tables import Table, publish


def events_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the event table: tracked events with typed parameters, date, page type and counter.

    The stored table keeps the export's nested columns; the returned DataFrame drops them.
    """
    table = event_table(spark, f"{resolve_output_folder(spark, out_dir)}/events_all")
    events = load_events(spark, data_dir, shop).drop("shard_date", "event_counter")
    table.overwrite(number_by_day(events, shop))
    return table.read().drop(*schemas.NESTED_COLUMNS)


def event_table(spark: SparkSession, path: str, **options) -> Table:
    """Return a date-partitioned table for the output of ``number_by_day``."""
    return Table(spark, path, ["date_ist"], rebalance=False, **options)


def event_details(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Flatten the device, geo, attribution and value fields of every event that has parameters.

    Events without parameters still increment ``event_counter``, so the sequence can have gaps.
    """
    numbered = _build_numbered_events(
        load_events(spark, data_dir, shop), shop, "has_params"
    ).filter("has_params")
    flattened = numbered.withColumnRenamed("page_location", "landing_page")
    detail_cols = [
        col(name.removeprefix("geo_")).alias(name) for name in detail_columns(shop)
    ]
    return flattened.select(
        *SESSION_KEY, "event", "event_counter", "event_ts", *detail_cols
    )


def event_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the item table: one row per line item of an event."""
    numbered = _build_numbered_events(
        load_events(spark, data_dir, shop), shop, "ecommerce"
    ).select(
        "date_ist",
        *SESSION_KEY,
        "event",
        "event_ts",
        "event_counter",
        "items",
        "ecommerce",
    )
    return publish(explode_items(numbered), out_dir, "event_items", ["date_ist"])


def _build_numbered_events(
    events: DataFrame, shop: Shop, last_output_col: str
) -> DataFrame:
    """Return events with ``event_counter`` and flattened columns through ``last_output_col``."""
    tiebreakers = tiebreak_order_through(last_output_col)
    flattened = events.withColumns(tiebreak_columns(shop))
    if "event_counter" in events.columns:
        return flattened
    return apply_by_visitor(
        flattened.select(*NUMBERING_COLUMNS, *tiebreakers),
        partial(number_events, ties=tiebreakers),
    )
