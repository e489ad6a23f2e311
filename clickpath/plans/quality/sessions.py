"""Session data quality checks and repair of missing session ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    struct,
    when,
)

from clickpath.functions.times import DAY, MINUTE, period_index
from clickpath.functions.urls import clean_url
from clickpath.functions.values import is_event, matching_names
from clickpath.operators import scans
from clickpath.operators.events import NUMBERING_COLUMNS, number_events
from clickpath.operators.filters import filter_session_events
from clickpath.operators.ordering import Sort, apply_by_visitor
from clickpath.operators.pages import ORDER_BY_COUNTER, ORDER_BY_TIME, is_visit_boundary
from clickpath.operators.sessions import session_duration
from clickpath.plans.common import load_events
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage
from clickpath.sources.tables import publish

# Inactivity gap after which the collector should start a new session.
SESSION_TIMEOUT = 30 * MINUTE


def session_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Validate session starts and durations, and write one row per session and failed check.

    The checks are ``no_start_event``, ``repeated_start``, ``events_before_start``,
    ``zero_duration``, ``over_one_day``, ``long_pause`` and ``overlaps_session``.
    """
    sessions = stage(compute_session_times(load_events(spark, data_dir, shop)))
    return publish(apply_by_visitor(sessions, find_problems), out_dir, "session_audit")


def find_problems(times: DataFrame, sort: Sort) -> DataFrame:
    """Return one row per session and failed check, given ``compute_session_times`` output.

    With sessions ordered by start time, a session overlaps another if an earlier one ends at or
    after its start, or the next one starts at or before its end. This avoids a self-join.
    """
    start = col("session_start_ts")
    end = col("session_end_ts")
    sessions = sort(times, ["user_id"], ["session_start_ts", "ga_session_id"]).scan(
        earlier_end=scans.preceding_agg(scans.MAX, end), next_start=scans.lead(start)
    )
    failed_checks = matching_names(
        no_start_event=col("first_start_event").isNull(),
        repeated_start=col("first_start_event") < col("last_start_event"),
        events_before_start=col("first_start_event") > start,
        zero_duration=session_duration() == 0,
        over_one_day=session_duration() > DAY,
        long_pause=col("longest_pause") > SESSION_TIMEOUT,
        overlaps_session=(col("earlier_end") >= start) | (col("next_start") <= end),
    )
    return sessions.rows.select(
        *SESSION_KEY,
        explode(failed_checks).alias("problem"),
        start,
        session_duration().alias("session_duration_micros"),
    )


def compute_session_times(events: DataFrame) -> DataFrame:
    """Compute each session's start, end, ``session_start`` event times and longest gap.

    A gap longer than the timeout can only occur between 30-minute buckets, not within one, so
    events are pre-aggregated and the window processes one row per session and bucket.
    """
    start_event_ts = when(is_event("session_start"), col("event_ts"))
    time_buckets = (
        filter_session_events(events)
        .groupBy(*SESSION_KEY, period_index(col("event_ts"), SESSION_TIMEOUT))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.min(start_event_ts).alias("first_start_event"),
            F.max(start_event_ts).alias("last_start_event"),
        )
    )
    prev_last_ts = lag("last_ts").over(
        Window.partitionBy(*SESSION_KEY).orderBy("first_ts")
    )
    return (
        time_buckets.withColumn("pause", col("first_ts") - prev_last_ts)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("first_ts").alias("session_start_ts"),
            F.max("last_ts").alias("session_end_ts"),
            F.min("first_start_event").alias("first_start_event"),
            F.max("last_start_event").alias("last_start_event"),
            F.max("pause").alias("longest_pause"),
        )
    )


def session_id_repair(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Impute missing session ids from the same visitor's nearest event that has one.

    Only events within the session timeout are considered. Ties are broken by earliest timestamp,
    then by lowest session id.
    """
    events = load_events(spark, data_dir, shop).filter(col("user_id").isNotNull())
    return apply_by_visitor(
        events.select(*NUMBERING_COLUMNS), number_events, nearest_sessions
    )


def nearest_sessions(events: DataFrame, sort: Sort) -> DataFrame:
    """Impute missing session ids in numbered events with a bidirectional as-of lookup."""
    event_ts = col("event_ts")
    session_id = col("ga_session_id")
    event_cols = ["user_id", "event_ts", "event_counter", "event"]
    anchor = when(
        session_id.isNotNull(), struct(event_ts, bitwise_not(session_id), session_id)
    )
    # Null session ids sort first, so the forward lookup also finds matches at the same timestamp.
    timeline = sort(
        events.select(*event_cols, session_id),
        ["user_id"],
        ["event_ts", "ga_session_id"],
    )
    orphan_events = timeline.scan(
        earlier=scans.preceding_agg(scans.MAX, anchor),
        later=scans.backward_fill(anchor),
    ).rows.filter(session_id.isNull())

    def build_candidate(direction: str) -> Column:
        candidate_ts = col(f"{direction}.event_ts")
        distance = F.abs(candidate_ts - event_ts)
        candidate = struct(
            distance.alias("distance"), candidate_ts, f"{direction}.ga_session_id"
        )
        return when(distance <= SESSION_TIMEOUT, candidate)

    nearest = least(build_candidate("earlier"), build_candidate("later"))
    return orphan_events.select(
        *event_cols,
        nearest["ga_session_id"].alias("repaired_session_id"),
        nearest["distance"].alias("distance_micros"),
    )


def midnight_session_audit(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """List sessions that cross midnight, with their number of page visits counted three ways.

    ``visits_by_counter`` matches the page tables, ``visits_by_time`` is the true count in
    event-time order, and ``visits_by_day`` is the total that separate daily runs would produce.
    """
    events = load_events(spark, data_dir, shop).filter(col("user_id").isNotNull())
    return apply_by_visitor(
        events.select(*NUMBERING_COLUMNS), number_events, count_visits_across_midnight
    )


def count_visits_across_midnight(events: DataFrame, sort: Sort) -> DataFrame:
    """Aggregate numbered events into page visit counts for sessions that cross midnight."""
    page = clean_url(col("page_location")).alias("page_location")
    pages = filter_session_events(events).select(
        *SESSION_KEY, "date_ist", *ORDER_BY_TIME, page
    )
    cross_midnight_events = (
        sort(pages, SESSION_KEY, ORDER_BY_TIME)
        .scan(
            first_date=scans.partition_agg(scans.MIN, "date_ist"),
            last_date=scans.partition_agg(scans.MAX, "date_ist"),
            date_before=scans.lag("date_ist"),
            page_before=scans.lag("page_location"),
        )
        .rows.filter(col("first_date") < col("last_date"))
    )
    with_lags = sort(cross_midnight_events, SESSION_KEY, ORDER_BY_COUNTER).scan(
        prev_page=scans.lag("page_location")
    )
    is_new_day = col("date_ist") != col("date_before")
    return with_lags.rows.groupBy(*SESSION_KEY, "first_date", "last_date").agg(
        count("*").alias("events"),
        count_if(is_visit_boundary("prev_page")).alias("visits_by_counter"),
        count_if(is_visit_boundary("page_before")).alias("visits_by_time"),
        count_if(is_visit_boundary("page_before") | is_new_day).alias("visits_by_day"),
    )
