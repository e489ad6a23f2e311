"""Incrementally load export shards into the event and page visit tables.

A load commits after each shard in ``publish_after``, and again when it finishes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from clickpath import schemas
from clickpath.functions.times import local_date, to_date_ranges
from clickpath.functions.values import any_of
from clickpath.operators.events import number_by_day, build_typed_events
from clickpath.operators.filters import build_range_filter
from clickpath.operators.joins import semi_join
from clickpath.operators.ordering import apply_by_visitor
from clickpath.operators.pages import (
    PAGE_EVENT_COLUMNS,
    map_to_visits,
    page_path,
    page_visits,
)
from clickpath.operators.sessions import session_bucket
from clickpath.plans.models.events import event_table
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_export
from clickpath.sources.scratch import resolve_output_folder, stage, temporary_stages
from clickpath.sources.tables import Table

UNNUMBERED_EVENT_COLUMNS = [name for name in schemas.EVENTS if name != "event_counter"]


def events_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    publish_after: Sequence[date] = (),
) -> DataFrame:
    """Load new shards into the event table and renumber the events on the affected days."""
    table = event_table(spark, f"{resolve_output_folder(spark, out_dir)}/events")
    for export in iter_cumulative_exports(read_export(spark, data_dir), publish_after):
        load_new_shards(table, export, shop)
    return table.read().drop(*schemas.NESTED_COLUMNS)


def page_visits_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    publish_after: Sequence[date] = (),
) -> DataFrame:
    """Load new shards into the page visit table, rebuilding only the affected sessions.

    A narrow event table is maintained alongside it to avoid rereading old shards.
    """
    folder = resolve_output_folder(spark, out_dir)
    events = event_table(spark, f"{folder}/page_events", sort_by=["ga_session_id"])
    visits = Table(spark, f"{folder}/page_visits", ["session_bucket"])
    for export in iter_cumulative_exports(read_export(spark, data_dir), publish_after):
        load_new_shards(events, export, shop, [*PAGE_EVENT_COLUMNS, "shard_date"])
        refresh_visits(visits, events)
    return visits.read().drop("session_bucket")


def iter_cumulative_exports(
    export: DataFrame, publish_after: Sequence[date]
) -> Iterator[DataFrame]:
    """Yield the export up to and including each given shard date, then the full export."""
    for day in sorted(publish_after):
        yield export.filter(col("shard_date") <= day)
    yield export


def filter_unloaded_shards(export: DataFrame, table: Table) -> DataFrame:
    """Return rows from shards not listed in the table metadata. The scan prunes loaded shards."""
    return export.filter(
        ~any_of(
            date_range.hold("shard_date")
            for date_range in to_date_ranges(_get_loaded_shards(table))
        )
    )


def merge_loaded_shards(table: Table, shards: Sequence[date]) -> list[str]:
    """Return the union of the table's loaded shards and ``shards`` as sorted ISO dates."""
    return sorted({day.isoformat() for day in [*_get_loaded_shards(table), *shards]})


def find_new_shards_and_days(
    export: DataFrame, table: Table, shop: Shop
) -> tuple[list[date], list[date]]:
    """Return the unloaded shard dates and the local dates of their tracked events."""
    is_tracked = col("event_name").isin(*shop.tracked_events)
    event_date = when(is_tracked, local_date(col("event_timestamp"), shop))
    # Only distinct dates are collected to the driver, so the result stays small.
    unloaded = filter_unloaded_shards(export, table)
    shards, days = unloaded.agg(
        collect_set("shard_date"), collect_set(event_date)
    ).first()
    return sorted(shards), sorted(days)


@temporary_stages()
def load_new_shards(
    table: Table,
    export: DataFrame,
    shop: Shop,
    columns: Sequence[str] = UNNUMBERED_EVENT_COLUMNS,
) -> None:
    """Load new shards into an event table, rewriting only the affected date partitions."""
    shards, days = find_new_shards_and_days(export, table, shop)
    if table.exists and not shards:
        return
    partitions = {f"date_ist={day}" for day in days}
    events = build_typed_events(
        export.filter(col("shard_date").isin(shards)), shop
    ).select(*columns)
    if table.exists:
        events = events.unionByName(table.read(partitions).select(*columns))
    table.swap(
        partitions,
        number_by_day(events, shop),
        shards=merge_loaded_shards(table, shards),
    )


def read_unprocessed_events(table: Table, events: Table) -> DataFrame:
    """Read the stored events from shards that the downstream ``table`` has not processed."""
    pending_shards = set(_get_loaded_shards(events)) - set(_get_loaded_shards(table))
    return events.read().filter(col("shard_date").isin(sorted(pending_shards)))


def read_changed_session_events(table: Table, events: Table) -> DataFrame:
    """Read all stored events for the sessions that a page table needs to rebuild.

    A new row renumbers all of its visitor's events that day, so each of their sessions on that
    day is rebuilt in full, including events on other days. Pending work is derived from both
    tables' metadata, so an interruption between their commits is safe.
    """
    visitor_days = read_unprocessed_events(table, events).select("user_id", "date_ist")
    sessions = stage(events.lookup(visitor_days).select(*SESSION_KEY).distinct())
    # Files are sorted by session id and ids increase over time, so the scan skips most old data.
    candidates = events.read().filter(
        build_range_filter(sessions, "ga_session_id", session_bucket())
    )
    return stage(
        semi_join(candidates, sessions).select(*PAGE_EVENT_COLUMNS, "event_counter")
    )


@temporary_stages()
def refresh_visits(visits: Table, events: Table) -> None:
    """Update a visit table to cover all shards loaded into its event table."""

    def build_visits(df: DataFrame) -> DataFrame:
        return apply_by_visitor(df, page_path, map_to_visits, page_visits).select(
            "*", session_bucket()
        )

    shards = events.notes["shards"]
    if not visits.exists:
        visits.overwrite(build_visits(events.read()), shards=shards)
    elif visits.notes["shards"] != shards:
        session_events = read_changed_session_events(visits, events)
        visits.replace(
            session_events.select(*SESSION_KEY, session_bucket()),
            build_visits(session_events),
            shards=shards,
        )


def _get_loaded_shards(table: Table) -> list[date]:
    return [date.fromisoformat(day) for day in table.notes.get("shards", [])]
