"""Streaming jobs that maintain sessions and page visits from out-of-order events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from clickpath import schemas
from clickpath.functions.times import MINUTE, period_index
from clickpath.functions.values import has_session_keys, is_event
from clickpath.operators.events import EVENT_ORDER, build_typed_events
from clickpath.operators.joins import attach
from clickpath.operators.ordering import apply_by_visitor, in_whole_groups
from clickpath.operators.pages import (
    PAGE_EVENT_COLUMNS,
    TIMED_VISIT_COLUMNS,
    timed_visits,
)
from clickpath.operators.sessions import (
    FIRST_EVENT_COLUMNS,
    merge_session_summaries,
    enrich_sessions,
    session_bucket,
    prepare_session_events,
    aggregate_sessions,
)
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import resolve_output_folder, stage
from clickpath.streaming.feed import (
    ACTION_COLUMNS,
    DEFAULT_BATCHES,
    is_batch_applied,
    open_feed,
)

_BUCKETED_SESSION_KEY = ["session_bucket", *SESSION_KEY]


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the session table, without ``event_counter``, from a stream of events.

    Each session stores its first event in the ``first`` column. This is the only extra state
    needed to merge in a micro-batch, even one that changes the session's start time.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_sessions"
    feed = open_feed(spark, data_dir, "ga4_events", folder, batches)
    columns = [name for name in schemas.SESSIONS if name != "event_counter"]
    events = (
        prepare_session_events(build_typed_events(feed.rows, shop), shop)
        .select("user_id", *EVENT_ORDER, "value", *FIRST_EVENT_COLUMNS)
        .withColumn("session_bucket", session_bucket(feed.span))
    )

    def summarize_events(df: DataFrame) -> DataFrame:
        return aggregate_sessions(df, FIRST_EVENT_COLUMNS, by=_BUCKETED_SESSION_KEY)

    def to_sessions(summaries: DataFrame) -> DataFrame:
        enriched = enrich_sessions(summaries.withColumn("kept", col("first")), shop)
        return enriched.select(*columns, "session_bucket", col("kept").alias("first"))

    table = feed.table("sessions", ["session_bucket"]).create(
        to_sessions(summarize_events(events)).schema
    )

    def upsert_sessions(updates: DataFrame, batch_id: int) -> None:
        def merge_with_existing(existing: DataFrame) -> DataFrame:
            partial_summaries = updates.union(existing.select(*updates.columns))
            return to_sessions(
                merge_session_summaries(partial_summaries, _BUCKETED_SESSION_KEY)
            )

        if not is_batch_applied(table, batch_id):
            table.update(
                updates.select(*_BUCKETED_SESSION_KEY),
                merge_with_existing,
                batch=batch_id,
            )

    feed.for_each_batch(events, upsert_sessions, condense=summarize_events)
    return table.read().select(*columns)


def stream_page_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain page visits and time on page from the intraday feed.

    A late event can split any visit, so page events are also stored and used to rebuild the
    visits of every session in a micro-batch.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_page_visits"
    feed = open_feed(spark, data_dir, "ga4_intraday", folder, batches)
    events = (
        build_typed_events(feed.rows, shop)
        .filter(has_session_keys() & col("page_location").isNotNull())
        .select(*PAGE_EVENT_COLUMNS, session_bucket(feed.span))
    )

    def with_session_bucket(df: DataFrame) -> DataFrame:
        return df.select(*TIMED_VISIT_COLUMNS, session_bucket(feed.span))

    history = feed.table("page_events", ["session_bucket"])
    visits = feed.table("page_visits", ["session_bucket"])
    visits.create(with_session_bucket(timed_visits(events, in_whole_groups)).schema)

    def rebuild_visits(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(history, batch_id):
            history.append(batch_df, batch=batch_id)
        if not is_batch_applied(visits, batch_id):
            session_keys = batch_df.select(*_BUCKETED_SESSION_KEY)
            rebuilt_visits = apply_by_visitor(
                history.lookup(session_keys), timed_visits
            )
            visits.replace(
                session_keys, with_session_bucket(rebuilt_visits), batch=batch_id
            )

    feed.for_each_batch(events, rebuild_visits)
    return visits.read().drop(
        "session_bucket", "page_type", "variant_id", "page_referrer"
    )


def stream_inactivity_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    batches: int = DEFAULT_BATCHES,
    pause_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of sessions split by inactivity gaps, ignoring session IDs.

    Each micro-batch is merged with its visitors' stored sessions that fall within the gap, so a
    late event can merge two sessions into one.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_inactivity_sessions"
    feed = open_feed(spark, data_dir, "ga4_events", folder, batches, ACTION_COLUMNS)
    pause = pause_minutes * MINUTE
    is_tracked = col("user_id").isNotNull() & is_event(*shop.tracked_events)
    events = feed.rows.withColumnsRenamed(ACTION_COLUMNS).filter(is_tracked)

    def to_sessions(spans: DataFrame) -> DataFrame:
        end_period = period_index(col("session_end_ts"), feed.span)
        return merge_spans(spans, pause).withColumn("end_period", end_period)

    table = feed.table("sessions", ["end_period"])
    table.create(to_sessions(active_spans(events, pause)).schema)

    def upsert_sessions(spans: DataFrame, batch_id: int) -> None:
        def merge_with_existing(existing: DataFrame) -> DataFrame:
            return to_sessions(spans.unionByName(existing.drop("end_period")))

        if not is_batch_applied(table, batch_id):
            candidate_keys = stage(
                _find_merge_candidates(table.read(), spans, pause, feed.span)
            )
            table.update(candidate_keys, merge_with_existing, batch=batch_id)

    feed.for_each_batch(
        events, upsert_sessions, condense=partial(active_spans, pause=pause)
    )
    return table.read().drop("end_period")


def _find_merge_candidates(
    sessions: DataFrame, spans: DataFrame, pause: int, partition_span: int
) -> DataFrame:
    """Return the end period and user ID of each stored session that the new spans could extend."""
    min_ts = F.min("session_start_ts") - pause
    max_ts = F.max("session_end_ts") + pause
    recent_sessions = sessions.filter(
        col("end_period") >= spans.agg(period_index(min_ts, partition_span)).first()[0]
    )
    user_bounds = spans.groupBy("user_id").agg(
        min_ts.alias("since"), max_ts.alias("until")
    )
    candidates = attach(recent_sessions, user_bounds, ["user_id"]).filter(
        "session_end_ts >= since"
    )
    return candidates.filter("session_start_ts <= until").select(
        "end_period", "user_id"
    )


def active_spans(events: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate each visitor's events into periods of length ``pause``.

    Events in the same period are less than ``pause`` apart, so they belong to the same session.
    """
    return (
        events.groupBy("user_id", period_index(col("event_ts"), pause).alias("period"))
        .agg(
            F.min("event_ts").alias("session_start_ts"),
            F.max("event_ts").alias("session_end_ts"),
            count("*").alias("events"),
            count_if(is_event("page_view")).alias("page_views"),
            bool_or(is_event("purchase")).alias("has_purchase"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, pause: int) -> DataFrame:
    """Merge each visitor's spans that are at most ``pause`` apart.

    A visitor has at most one new span and one stored session per period, so the window partition
    size is bounded by the time range rather than by event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start_ts")
    previous_max_end = F.max("session_end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("session_start_ts") - previous_max_end > pause
        )
        .withColumn("number", count_if("after_pause").over(user_window))
        .groupBy("user_id", "number")
        .agg(
            F.min("session_start_ts").alias("session_start_ts"),
            F.max("session_end_ts").alias("session_end_ts"),
            F.sum("events").alias("events"),
            F.sum("page_views").alias("page_views"),
            bool_or("has_purchase").alias("has_purchase"),
        )
        .drop("number")
    )
