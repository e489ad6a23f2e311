"""The session and user tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode, lit, sequence

from clickpath import schemas
from clickpath.functions.times import today
from clickpath.operators.sessions import (
    FIRST_EVENT_COLUMNS,
    LOOKBACK_DAYS,
    OUTCOME_COLUMNS,
    REBUILD_DAYS,
    build_sessions,
    carry_over_columns,
    filter_lookback_sessions,
)
from clickpath.operators.users import build_users_from_events
from clickpath.plans.common import load_events, load_sessions
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_input
from clickpath.sources.scratch import stage
from clickpath.sources.tables import publish


def session_first_event(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Return the name, URLs, device, geo and traffic sources of each session's first event."""
    output_cols = [
        "session_start_ts",
        "event",
        "landing_page",
        "page_referrer",
        *FIRST_EVENT_COLUMNS,
    ]
    return load_sessions(spark, data_dir, shop, *FIRST_EVENT_COLUMNS).select(
        *SESSION_KEY, *output_cols
    )


def session_key_events(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Return each session's end timestamp, key event flags and maximum key event values."""
    return load_sessions(spark, data_dir, shop).select(
        *SESSION_KEY, "session_end_ts", *OUTCOME_COLUMNS
    )


def new_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the session table from scratch: first-event details, key events and duration."""
    sessions = build_sessions(load_events(spark, data_dir, shop), shop)
    return publish(sessions, out_dir, "new_sessions", ["date_ist"], SESSION_KEY)


def session_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    run_date: date | None = None,
    oldest_days: int = LOOKBACK_DAYS,
    newest_days: int = REBUILD_DAYS,
) -> DataFrame:
    """Merge new sessions with stored ones, preserving the start of sessions that cross midnight.

    The lookback covers stored sessions that began ``oldest_days`` to ``newest_days`` before the
    run date. Their flags and values take precedence, so a purchase after midnight is lost;
    ``sessions_merge_combined`` preserves it. Stored sessions without new events are not returned.
    """
    stored = read_input(spark, data_dir, "stored_sessions")
    incoming = stage(build_sessions(load_events(spark, data_dir, shop), shop))
    merged = carry_over_columns(
        incoming,
        filter_lookback_sessions(stored, run_date or today(), oldest_days, newest_days),
    )
    return publish(merged, out_dir, "session_details", ["date_ist"])


def user_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    run_date: date | None = None,
) -> DataFrame:
    """Build the user table: first touch, first-visit flag and earliest session's start attributes.

    Visitors without any session id are excluded. A visitor whose earliest session is duplicated
    in ``session_details`` is also duplicated here.
    """
    users = build_users_from_events(load_events(spark, data_dir, shop), shop)
    stored = filter_lookback_sessions(
        read_input(spark, data_dir, "stored_sessions"), run_date or today()
    )
    # Stored rows supply none of these columns for a continued session; they only cause fan-out.
    joined = users.join(stored.groupBy(*SESSION_KEY).count(), SESSION_KEY, "left")
    copy_index = explode(sequence(lit(1), coalesce("count", lit(1))))
    exploded = joined.withColumn("count", copy_index)
    return publish(exploded.select(*schemas.USERS), out_dir, "user_details")
