"""Nightly job that incrementally updates all six model tables directly from the shard folders.

Each table records its processed shards and run dates in its metadata and catches up with its
upstream tables, so a run can safely be interrupted between any two table updates.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clickpath.functions.times import DateRange, today
from clickpath.operators.joins import attach
from clickpath.operators.ordering import apply_by_visitor
from clickpath.operators.sessions import build_sessions, in_session_ranges
from clickpath.operators.users import (
    merge_first_contacts,
    aggregate_first_contacts,
    build_users_from_contacts,
)
from clickpath.plans.models.events import event_table
from clickpath.plans.models.pages import PAGE_STEPS
from clickpath.plans.upkeep.loads import (
    UNNUMBERED_EVENT_COLUMNS,
    read_changed_session_events,
    read_unprocessed_events,
    load_new_shards,
)
from clickpath.plans.upkeep.upserts import (
    SESSION_PARTITION_COLUMNS,
    apply_daily_runs,
    merge_into,
    with_session_bucket,
    with_user_bucket,
    get_rebuild_days,
)
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import get_export_shards
from clickpath.sources.scratch import resolve_output_folder, stage, temporary_stages
from clickpath.sources.shards import read_shards
from clickpath.sources.tables import Table


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    run_date: date | None = None,
    first_shard: date | None = None,
    last_shard: date | None = None,
) -> DataFrame:
    """Load new shards dated before the run date and refresh all six model tables.

    The run date defaults to today in UTC. Event and page tables accept late-arriving rows of any
    age; sessions follow ``sessions_daily_upsert``, so very late rows require a backfill. Returns
    every session in the event table, joined with its details from the other tables.
    """
    shard_range = DateRange(first_shard, last_shard)
    shards = {
        day: path
        for day, path in get_export_shards(spark, data_dir).items()
        if day in shard_range
    }
    models = NightlyModels(spark, resolve_output_folder(spark, out_dir), shop)
    models.run(shards, run_date or today())
    return models.overview()


class NightlyModels:
    """The model tables stored in one folder.

    In addition to the six models, ``first_contacts`` tracks each visitor's lowest session id, first
    touch and first-visit flag, so the user table can be refreshed without reading old events.
    """

    def __init__(self, spark: SparkSession, folder: str, shop: Shop = DEFAULT_SHOP):
        self.shop = shop
        self.events = event_table(
            spark, f"{folder}/events_all", sort_by=["ga_session_id"]
        )
        self.pages = {
            name: Table(spark, f"{folder}/{name}", SESSION_PARTITION_COLUMNS)
            for name in PAGE_STEPS
        }
        self.sessions = Table(
            spark, f"{folder}/session_details", SESSION_PARTITION_COLUMNS, SESSION_KEY
        )
        self.contacts = Table(
            spark, f"{folder}/first_contacts", ["session_bucket"], ["user_id"]
        )
        self.users = Table(
            spark, f"{folder}/user_details", ["session_bucket"], ["user_id"]
        )
        if self.events.exists and "shards" not in self.events.notes:
            raise ValueError(
                f"{folder} holds tables of another job, which lack a record of shards"
            )

    def run(self, shards: dict[date, str], run_date: date) -> None:
        """Run one nightly update. An invalid shard schema fails before any table is modified."""
        loaded = self.events.notes.get("shards", [])
        new_shards = {
            day: shards[day]
            for day in shards
            if day < run_date and str(day) not in loaded
        }
        export = read_shards(self.events.spark, new_shards)
        load_new_shards(
            self.events, export, self.shop, [*UNNUMBERED_EVENT_COLUMNS, "shard_date"]
        )
        self._refresh_pages()
        self._refresh_sessions(run_date)
        self._refresh_contacts()
        self._refresh_users()

    def overview(self) -> DataFrame:
        """Return each session key in the event table with its details from the other tables."""

        def count_per_session(table: Table, count_column: str) -> DataFrame:
            return (
                table.read().groupBy(*SESSION_KEY).agg(count("*").alias(count_column))
            )

        session_columns = [
            "landing_page",
            "session_start_ts",
            "session_end_ts",
            "session_with_purchase",
        ]
        join_inputs = [
            count_per_session(self.events, "events"),
            count_per_session(self.pages["unique_pages"], "page_visits"),
            self.sessions.read().select(*SESSION_KEY, *session_columns),
            self.users.read().select(*SESSION_KEY, lit(True).alias("in_user_table")),
        ]
        joined = reduce(
            lambda acc, df: attach(acc, df, SESSION_KEY, "left"), join_inputs
        )
        return joined.fillna({"page_visits": 0, "in_user_table": False})

    @temporary_stages()
    def _refresh_pages(self) -> None:
        shards = self.events.notes["shards"]
        source = self.events
        events_cache = {}
        for name, step in PAGE_STEPS.items():
            table = self.pages[name]
            # The initial build is already clustered by partition; incremental updates are not.
            table.rebalance = table.exists
            if not table.exists:
                df = apply_by_visitor(source.read(), step, deal=in_session_ranges)
                table.overwrite(with_session_bucket(df), shards=shards)
            elif (loaded := tuple(table.notes["shards"])) != tuple(shards):
                if loaded not in events_cache:
                    events_cache[loaded] = with_session_bucket(
                        read_changed_session_events(table, self.events)
                    )
                affected_keys = events_cache[loaded].select(
                    *SESSION_KEY, *SESSION_PARTITION_COLUMNS
                )
                df = (
                    events_cache[loaded]
                    if source is self.events
                    else stage(source.lookup(affected_keys))
                )
                table.replace(
                    affected_keys,
                    with_session_bucket(apply_by_visitor(df, step)),
                    shards=shards,
                )
            source = table

    @temporary_stages()
    def _refresh_sessions(self, run_date: date) -> None:
        runs = sorted({*self.sessions.notes.get("runs", []), str(run_date)})
        progress = {"shards": self.events.notes["shards"], "runs": runs}
        events = self.events.read()
        if not self.sessions.exists:
            self.sessions.overwrite(
                with_session_bucket(build_sessions(events, self.shop)), **progress
            )
        elif _get_progress(self.sessions) != progress:
            recent = events.filter(
                get_rebuild_days(run_date, run_date).hold("date_ist")
            )
            apply_daily_runs(
                self.sessions, recent, self.shop, run_date, run_date, **progress
            )

    def _refresh_contacts(self) -> None:
        def merge(new: DataFrame, stored: DataFrame) -> DataFrame:
            return with_user_bucket(
                merge_first_contacts(new.unionByName(stored.select(new.columns)))
            )

        if self.contacts.notes.get("shards") != (shards := self.events.notes["shards"]):
            new = aggregate_first_contacts(
                read_unprocessed_events(self.contacts, self.events)
            )
            merge_into(
                self.contacts,
                new,
                ["user_id"],
                lambda: new.limit(0),
                merge,
                shards=shards,
            )

    @temporary_stages()
    def _refresh_users(self) -> None:
        progress = _get_progress(self.sessions)
        if not self.users.exists:
            users = build_users_from_contacts(
                self.contacts.read(), self.sessions.read()
            )
            self.users.overwrite(with_user_bucket(users), **progress)
        elif _get_progress(self.users) != progress:
            stale_visitors = stage(self._visitors_behind(progress["runs"]))
            contacts = stage(self.contacts.lookup(stale_visitors))
            sessions = self.sessions.lookup(
                with_session_bucket(contacts.select(*SESSION_KEY))
            )
            rebuilt = stage(
                with_user_bucket(build_users_from_contacts(contacts, sessions))
            )
            stored = stage(self.users.lookup(stale_visitors))
            self.users.replace(
                stored.subtract(rebuilt), rebuilt.subtract(stored), **progress
            )

    def _visitors_behind(self, runs: list[str]) -> DataFrame:
        """Return visitors with events loaded or on days rebuilt since the last user refresh."""
        pending_runs = {*runs} - {*self.users.notes["runs"]} | {
            self.sessions.notes["last_run_date"]
        }
        days = get_rebuild_days(
            date.fromisoformat(min(pending_runs)), date.fromisoformat(max(pending_runs))
        )
        recent = self.events.read().filter(days.hold("date_ist"))
        return (
            recent.union(read_unprocessed_events(self.users, self.events))
            .select("user_id")
            .distinct()
        )


def _get_progress(table: Table) -> dict:
    return {name: table.notes[name] for name in ("shards", "runs")}
