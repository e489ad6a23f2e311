"""Build sessions from events and merge them with stored sessions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnotnull, lit, pmod, struct, when

from clickpath import schemas
from clickpath.functions.channels import session_type
from clickpath.functions.times import DAY, SECOND, local_date, period_index
from clickpath.functions.values import extract_fields, to_flag, is_event, total
from clickpath.operators.events import (
    NUMBERING_COLUMNS,
    number_events,
    tiebreak_columns,
    tiebreak_order_through,
)
from clickpath.operators.filters import filter_session_events
from clickpath.operators.joins import anti_join
from clickpath.operators.ordering import apply_by_visitor
from clickpath.schemas import SESSION_KEY
from clickpath.settings import Shop

# Maps each key event to its session columns: (occurrence flag, maximum value).
KEY_EVENTS = {
    "view_item": ("session_with_item_view", None),
    "purchase": ("session_with_purchase", "purchase_value"),
    "add_to_cart": ("session_with_adds_to_cart", "add_to_cart_value"),
    "begin_checkout": ("session_with_checkouts", "checkout_value"),
}
OUTCOME_COLUMNS = [name for columns in KEY_EVENTS.values() for name in columns if name]

# Session columns taken from the first event, in addition to its name, URL and counter.
CAMPAIGN_COLUMNS = ["ep_source", "ep_medium"]
FIRST_EVENT_COLUMNS = [
    "device_category",
    "device_web_info_browser",
    "country",
    "city",
    "region",
    "traffic_source",
    "traffic_medium",
    "traffic_name",
    *CAMPAIGN_COLUMNS,
    "ep_campaign",
    "ep_campaign_id",
]

# Columns that a continued session retains from its stored row.
CARRY_OVER_COLUMNS = ["session_start_ts", "date_ist", *OUTCOME_COLUMNS]

# A daily run rebuilds this many days, and carries over sessions stored for the earliest of
# them and the day before.
REBUILD_DAYS = 3
LOOKBACK_DAYS = 4

_FIRST_EVENT_ORDER = ["event_ts", "event", "page_location", "page_referrer"]
_EVENT_COLUMNS = [*NUMBERING_COLUMNS, "event_params", "device", "geo", "traffic_source"]


def prepare_session_events(events: DataFrame, shop: Shop) -> DataFrame:
    """Validate typed events and extract their attributes into the columns that sessions use."""
    schemas.enforce_schema(
        events, schemas.subset(schemas.EVENTS, _EVENT_COLUMNS), "event table"
    )
    return events.withColumns(tiebreak_columns(shop))


def aggregate_sessions(
    session_events: DataFrame,
    first_event_columns: Sequence[str] = (),
    *measures: Column,
    by: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Compute each session's start, end, outcomes and any additional ``measures``.

    Expects the output of ``prepare_session_events``. The ``first`` struct holds the first
    event's ``first_event_columns`` and tiebreak columns. This is a single aggregation with
    partial aggregation before the shuffle, so even a very large session shuffles one row per task.
    """
    aggregates = [
        F.min("event_ts").alias("session_start_ts"),
        F.max("event_ts").alias("session_end_ts"),
    ]
    for event, (flag_column, value_column) in KEY_EVENTS.items():
        aggregates.append(F.max(to_flag(is_event(event))).alias(flag_column))
        if value_column:
            aggregates.append(
                F.max(when(is_event(event), col("value"))).alias(value_column)
            )
    if first_event_columns:
        struct_fields = dict.fromkeys(
            [
                *_FIRST_EVENT_ORDER,
                *tiebreak_order_through(*first_event_columns),
                *first_event_columns,
            ]
        )
        aggregates.append(F.min(struct(*struct_fields)).alias("first"))
    return (
        filter_session_events(session_events).groupBy(*by).agg(*aggregates, *measures)
    )


def merge_session_summaries(
    partial_summaries: DataFrame, by: Sequence[str] = SESSION_KEY, *measures: Column
) -> DataFrame:
    """Merge a session's partial summaries into one summary covering all their events."""
    return partial_summaries.groupBy(*by).agg(
        F.min("session_start_ts").alias("session_start_ts"),
        *(F.max(name).alias(name) for name in ["session_end_ts", *OUTCOME_COLUMNS]),
        F.min("first").alias("first"),
        *measures,
    )


def enrich_sessions(summaries: DataFrame, shop: Shop) -> DataFrame:
    """Flatten summaries and add date, duration and, if campaign columns exist, channel type."""
    sessions = summaries.withColumns(
        {
            "date_ist": local_date(col("session_start_ts"), shop),
            "session_duration_micros": session_duration(),
        }
    )
    if "first" in sessions.columns:
        sessions = sessions.select("*", "first.*").drop("first", "event_ts")
        sessions = sessions.withColumnRenamed("page_location", "landing_page")
    if set(CAMPAIGN_COLUMNS) <= set(sessions.columns):
        sessions = sessions.withColumn(
            "session_type", session_type(*map(col, CAMPAIGN_COLUMNS), shop)
        )
    return sessions


def session_duration() -> Column:
    """Return the microseconds between a session's first and last events."""
    return col("session_end_ts") - col("session_start_ts")


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for the number of purchasing sessions and their revenue."""
    return [
        F.sum("session_with_purchase").alias("purchase_sessions"),
        total("purchase_value").alias("revenue"),
    ]


def build_session_facts(
    events: DataFrame, shop: Shop, *first_event_columns: str
) -> DataFrame:
    """Build sessions for reports with only the requested first-event attributes.

    The event counter is omitted because it would require a sort.
    """
    return enrich_sessions(
        aggregate_sessions(prepare_session_events(events, shop), first_event_columns),
        shop,
    )


def build_numbered_summaries(
    events: DataFrame,
    shop: Shop,
    by: Sequence[str] = SESSION_KEY,
    then: Callable[[DataFrame], DataFrame] = lambda summaries: summaries,
) -> DataFrame:
    """Build session summaries with all first-event attributes, including the counter.

    Events without a counter are numbered first, which requires complete days for each visitor.
    ``then`` is a per-session transformation applied to the summaries in their existing partitions.
    """
    session_events = prepare_session_events(events, shop)
    first_event_columns = ["event_counter", *FIRST_EVENT_COLUMNS]
    if "event_counter" in events.columns:
        return then(aggregate_sessions(session_events, first_event_columns, by=by))
    return apply_by_visitor(
        session_events.filter(isnotnull("user_id")).select(
            *NUMBERING_COLUMNS, "value", *FIRST_EVENT_COLUMNS
        ),
        partial(number_events, ties=tiebreak_order_through(*first_event_columns)),
        lambda numbered, sort: then(
            aggregate_sessions(numbered, first_event_columns, by=by)
        ),
    )


def build_sessions(events: DataFrame, shop: Shop) -> DataFrame:
    """Build the session table from typed events, with or without ``event_counter``."""
    return enrich_sessions(build_numbered_summaries(events, shop), shop).select(
        *schemas.SESSIONS
    )


def filter_lookback_sessions(
    stored: DataFrame,
    run_date: date,
    max_age_days: int = LOOKBACK_DAYS,
    min_age_days: int = REBUILD_DAYS,
) -> DataFrame:
    """Return stored sessions that began ``min_age_days`` to ``max_age_days`` before the run date."""
    start_date = run_date - timedelta(max_age_days)
    end_date = run_date - timedelta(min_age_days)
    return stored.filter(col("date_ist").between(start_date, end_date))


def carry_over_columns(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new sessions, taking ``CARRY_OVER_COLUMNS`` from ``existing`` where the key matches.

    Duplicate keys in ``existing`` produce duplicates in the result. ``new`` is read twice because
    an inner join can split skewed partitions on either side, which an outer join cannot.
    """
    stored = schemas.enforce_schema(existing, schemas.SESSIONS, "stored session table")
    matched = new.drop(*CARRY_OVER_COLUMNS).join(
        stored.select(*SESSION_KEY, *CARRY_OVER_COLUMNS), SESSION_KEY
    )
    unmatched = anti_join(new, stored.select(*SESSION_KEY))
    return unmatched.unionByName(
        matched.withColumn("session_duration_micros", session_duration())
    )


def merge_sessions(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new and stored sessions into one row per session key.

    Attributes come from the earliest row and outcomes are aggregated across all rows. Only the
    session columns present in ``new`` are used. Ties on start time prefer a new row, then the
    latest end time. The merge is idempotent.
    """
    columns = [name for name in schemas.SESSIONS if name in new.columns]
    max_agg_columns = ["session_end_ts", *OUTCOME_COLUMNS]
    excluded_columns = {
        *SESSION_KEY,
        *max_agg_columns,
        "session_start_ts",
        "session_duration_micros",
    }
    # Break remaining ties on report columns first, so reports and the table pick the same row.
    tiebreak_order = dict.fromkeys(
        ["date_ist", *CAMPAIGN_COLUMNS, "session_type", *columns]
    )
    attributes = [
        name
        for name in tiebreak_order
        if name in columns and name not in excluded_columns
    ]
    combined = new.select(*columns, lit(0).alias("age")).unionByName(
        stored.select(*columns, lit(1).alias("age"))
    )
    end_ts_desc = bitwise_not("session_end_ts").alias("ends_last")
    merged = combined.groupBy(*SESSION_KEY).agg(
        F.min(struct("session_start_ts", "age", end_ts_desc, *attributes)).alias(
            "earliest"
        ),
        *(F.max(name).alias(name) for name in max_agg_columns),
    )
    flattened = merged.select(
        *SESSION_KEY,
        *max_agg_columns,
        *extract_fields("earliest", "session_start_ts", *attributes),
    )
    return flattened.withColumn("session_duration_micros", session_duration()).select(
        *columns
    )


def in_session_ranges(rows: DataFrame, tasks: int) -> DataFrame:
    """Range-partition by session key so that each task holds few ``session_bucket`` values.

    Use as the ``Partitioner`` for per-session steps.
    """
    return rows.repartitionByRange(tasks, "ga_session_id", "user_id")


def session_bucket(bucket_micros: int = DAY) -> Column:
    """Derive a partition value from the session key alone, so a session never changes partition.

    Session ids are start times in seconds, so each bucket covers ``bucket_micros`` microseconds
    of session starts and recent sessions are co-located. Other ids also work, producing at most
    4,096 partitions plus one for null.
    """
    bucket = pmod(
        period_index(col("ga_session_id"), bucket_micros // SECOND), lit(4096)
    )
    return bucket.cast("int").alias("session_bucket")
