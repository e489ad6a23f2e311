"""Incremental upserts for the session and user tables.

Each job initializes its table from the stored input table, then upserts into it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from clickpath import schemas
from clickpath.functions.times import DAY, DateRange, to_date_ranges, today
from clickpath.functions.values import any_of
from clickpath.operators.events import build_typed_events
from clickpath.operators.filters import filter_without_pushdown
from clickpath.operators.joins import anti_join
from clickpath.operators.sessions import (
    CARRY_OVER_COLUMNS,
    LOOKBACK_DAYS,
    REBUILD_DAYS,
    build_sessions,
    merge_session_summaries,
    enrich_sessions,
    session_duration,
    merge_sessions,
    build_numbered_summaries,
    session_bucket,
)
from clickpath.operators.users import merge_users, build_users_from_events
from clickpath.plans.common import load_events
from clickpath.plans.upkeep.loads import find_new_shards_and_days, merge_loaded_shards
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import compute_run_fingerprint, read_export, read_input
from clickpath.sources.scratch import resolve_output_folder, stage, temporary_stages
from clickpath.sources.tables import Table

# Session tables are partitioned by date for downstream queries, and by the week of the session id
# so that a key lookup scans only the dates on which ids from that week occur.
SESSION_PARTITION_COLUMNS = ["date_ist", "session_bucket"]
_SESSION_BUCKET_SPAN = 7 * DAY
_USER_BUCKET_SPAN = 30 * DAY


def with_session_bucket(df: DataFrame) -> DataFrame:
    """Add ``session_bucket`` for a table partitioned by ``SESSION_PARTITION_COLUMNS``."""
    return df.withColumn("session_bucket", session_bucket(_SESSION_BUCKET_SPAN))


def with_user_bucket(df: DataFrame) -> DataFrame:
    """Add the ``session_bucket`` partition column for a user table, colocating new visitors."""
    return df.withColumn("session_bucket", session_bucket(_USER_BUCKET_SPAN))


def sessions_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild and upsert the sessions from the three days before the run date.

    A session that began before that window keeps its stored start, as in ``session_details``.
    """
    table = _init_session_table(spark, data_dir, out_dir)
    day = run_date or today()
    events = load_events(spark, data_dir, shop, get_rebuild_days(day, day))
    apply_daily_runs(table, events, shop, day, day, series=None)
    return table.read().drop("session_bucket")


def sessions_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    first_run: date | None = None,
    last_run: date | None = None,
    runs_per_commit: int = 31,
) -> DataFrame:
    """Backfill missed daily runs in order, each building on the previous one.

    The result is the same as running once per day, but each batch of ``runs_per_commit`` dates
    shares one event scan and one write. If restarted with the same first run date and input files,
    the job resumes after the last completed date. If the input has changed, it starts over to pick
    up late-arriving rows. The range defaults to the day after the table's last run through today.
    """
    if runs_per_commit < 1:
        raise ValueError("runs_per_commit must be at least 1")
    table = _init_session_table(spark, data_dir, out_dir)
    last_run = last_run or today()
    last_completed = table.notes.get("last_run_date")
    next_run = (
        date.fromisoformat(last_completed) + timedelta(1)
        if last_completed
        else last_run
    )
    start = first_run or next_run
    input_events = load_events(spark, data_dir, shop, get_rebuild_days(start, None))
    fingerprint = compute_run_fingerprint((start, shop), input_events)
    if table.notes.get("series") == fingerprint:
        start = next_run
    while start <= last_run:
        end = min(last_run, start + timedelta(runs_per_commit - 1))
        events = load_events(spark, data_dir, shop, get_rebuild_days(start, end))
        apply_daily_runs(table, events, shop, start, end, series=fingerprint)
        start = end + timedelta(1)
    return table.read().drop("session_bucket")


def get_rebuild_days(first_run: date, last_run: date | None) -> DateRange:
    """Return the range of event dates read by a series of daily runs."""
    return DateRange(
        first_run - timedelta(REBUILD_DAYS), last_run and last_run - timedelta(1)
    )


@temporary_stages()
def apply_daily_runs(
    table: Table, events: DataFrame, shop: Shop, first: date, last: date, **notes
) -> None:
    """Upsert the sessions changed by the daily runs from ``first`` through ``last``.

    ``events`` must hold the events in the ``get_rebuild_days`` range for those runs.
    """
    in_lookback = col("date_ist").between(first - timedelta(LOOKBACK_DAYS), last)
    changed = compute_session_changes(
        events, table.read().filter(in_lookback), shop, first, last
    )
    changed = stage(with_session_bucket(changed))
    affected_keys = changed.select(*SESSION_KEY, "session_bucket")
    table.replace(affected_keys, changed, last_run_date=str(last), **notes)


def compute_session_changes(
    events: DataFrame, stored: DataFrame, shop: Shop, first: date, last: date
) -> DataFrame:
    """Return the sessions that are new or differ from ``stored`` after a series of daily runs.

    Runs depend on each other only within a session, through the carry-over columns, so each
    session's rebuilt rows (at most one per run date) are reduced in date order.
    """
    aggregate_runs = partial(
        _aggregate_runs_per_session, shop=shop, first=first, last=last
    )
    runs = build_numbered_summaries(
        events, shop, by=[*SESSION_KEY, "date_ist"], then=aggregate_runs
    )

    def apply_run(acc: Column, run: Column) -> Column:
        age_days = datediff(run["run_date"], acc["date_ist"])
        return when(age_days.between(REBUILD_DAYS, LOOKBACK_DAYS), acc).otherwise(
            run["own"]
        )

    row_struct = struct(*schemas.SESSIONS)
    existing = stored.select(
        *SESSION_KEY, struct(*CARRY_OVER_COLUMNS).alias("kept"), row_struct.alias("old")
    )
    updated = (
        runs.join(existing, SESSION_KEY, "left")
        .withColumn("carried", aggregate("runs", "kept", apply_run))
        .select(*SESSION_KEY, "renewed.*", "carried.*", "old")
        .withColumn("session_duration_micros", session_duration())
    )
    return filter_without_pushdown(updated, ~row_struct.eqNullSafe(col("old"))).select(
        *schemas.SESSIONS
    )


def _aggregate_runs_per_session(
    days: DataFrame, shop: Shop, first: date, last: date
) -> DataFrame:
    """Aggregate daily session summaries into one row per session.

    ``runs`` holds each run's carry-over columns; ``renewed`` holds the latest run's other columns.
    """
    run_dates = sequence(
        greatest(date_add("date_ist", 1), lit(first)),
        least(date_add("date_ist", REBUILD_DAYS), lit(last)),
    )
    per_run = days.withColumn("run_date", explode(run_dates))
    rebuilt = enrich_sessions(
        merge_session_summaries(per_run, [*SESSION_KEY, "run_date"]), shop
    )
    update_columns = [
        name
        for name in schemas.SESSIONS
        if name not in (*SESSION_KEY, *CARRY_OVER_COLUMNS)
    ]
    run_struct = struct("run_date", struct(*CARRY_OVER_COLUMNS).alias("own"))
    return rebuilt.groupBy(*SESSION_KEY).agg(
        sort_array(collect_list(run_struct)).alias("runs"),
        max_by(struct(*update_columns), "run_date").alias("renewed"),
    )


def _init_session_table(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Table:
    """Return the session table, initializing it from ``stored_sessions`` if it does not exist.

    The input is deduplicated by session key, preferring the latest end, then the earliest start.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/sessions"
    table = Table(spark, path, SESSION_PARTITION_COLUMNS, SESSION_KEY)
    if not table.exists:
        inverted_start = bitwise_not("session_start_ts")
        sort_key = struct(
            "session_end_ts", inverted_start, struct(*schemas.SESSIONS).alias("row")
        )
        stored = read_input(spark, data_dir, "stored_sessions")
        deduplicated = stored.groupBy(*SESSION_KEY).agg(F.max(sort_key).alias("best"))
        table.overwrite(with_session_bucket(deduplicated.select("best.row.*")))
    return table


def sessions_merge_combined(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Merge stored and new partial sessions losslessly, so purchases after midnight are counted.

    Later runs read only the days with events in new shards. Those days are read in full because
    the event counter requires complete days.
    """
    folder = resolve_output_folder(spark, out_dir)
    table = Table(
        spark, f"{folder}/sessions_combined", SESSION_PARTITION_COLUMNS, SESSION_KEY
    )
    export = read_export(spark, data_dir)
    shards, days = find_new_shards_and_days(export, table, shop)
    on_affected_day = any_of(
        date_range.hold_instant("event_timestamp", shop)
        for date_range in to_date_ranges(days)
    )

    def merge(new: DataFrame, stored: DataFrame) -> DataFrame:
        return with_session_bucket(merge_sessions(new, stored))

    if shards or not table.exists:
        new = with_session_bucket(
            build_sessions(
                build_typed_events(export.filter(on_affected_day), shop), shop
            )
        )
        read_initial = partial(read_input, spark, data_dir, "stored_sessions")
        keys = [*SESSION_KEY, "session_bucket"]
        merge_into(
            table,
            new,
            keys,
            read_initial,
            merge,
            shards=merge_loaded_shards(table, shards),
        )
    return table.read().drop("session_bucket")


def users_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Upsert visitors from new shards into the user table."""

    def merge(new: DataFrame, stored: DataFrame) -> DataFrame:
        return with_user_bucket(merge_users(new, stored.select(*schemas.USERS)))

    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/users",
        ["session_bucket"],
        ["user_id"],
    )
    export = read_export(spark, data_dir)
    shards, _ = find_new_shards_and_days(export, table, shop)
    if shards or not table.exists:
        events = build_typed_events(export.filter(col("shard_date").isin(shards)), shop)
        new = build_users_from_events(events, shop)
        read_initial = partial(read_input, spark, data_dir, "stored_users")
        merge_into(
            table,
            new,
            ["user_id"],
            read_initial,
            merge,
            shards=merge_loaded_shards(table, shards),
        )
    return table.read().drop("session_bucket")


@temporary_stages()
def merge_into(
    table: Table,
    new: DataFrame,
    keys: Sequence[str],
    initial: Callable[[], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    **notes,
) -> None:
    """Merge ``new`` with the existing rows that match on ``keys``, and upsert the changed rows.

    A single lookup finds the matching rows, which determine the partitions to rewrite. If the
    table does not exist, it is created from ``new`` and the rows returned by ``initial``.
    """
    if not table.exists:
        table.overwrite(merge(new, initial()), **notes)
        return
    new = stage(new)
    existing = stage(table.lookup(new.select(*keys)))
    changed = stage(anti_join(merge(new, existing), existing))
    stale_keys = existing.join(changed, table.key, "semi").select(
        *table.key, *table.partition_by
    )
    table.replace(stale_keys, changed, **notes)
