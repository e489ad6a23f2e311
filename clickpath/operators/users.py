"""Build the user table from events and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from clickpath import schemas
from clickpath.functions.values import (
    extract_fields,
    to_flag,
    is_event,
    nulls_last_sort_fields,
)
from clickpath.operators.events import EVENT_ORDER, tiebreak_order_through
from clickpath.operators.sessions import prepare_session_events
from clickpath.schemas import SESSION_KEY
from clickpath.settings import Shop

# User columns taken from the visitor's earliest session.
ACQUISITION_COLUMNS = [
    "traffic_source",
    "traffic_medium",
    "traffic_name",
    "device_category",
]


def first_contact_aggregates() -> list[Column]:
    """Return aggregate expressions for a visitor's first-touch timestamp and first-visit flag."""
    return [
        F.min("user_first_touch_timestamp").alias("first_touch_ts"),
        F.max(to_flag(is_event("first_visit"))).alias("first_visit_event_flag"),
    ]


def aggregate_first_contacts(events: DataFrame) -> DataFrame:
    """Compute each visitor's lowest session id and ``first_contact_aggregates``."""
    required_schema = schemas.subset(
        schemas.EVENTS, [*SESSION_KEY, "event", "user_first_touch_timestamp"]
    )
    return (
        schemas.enforce_schema(events, required_schema, "event table")
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("ga_session_id").alias("ga_session_id"), *first_contact_aggregates())
    )


def merge_first_contacts(partial_contacts: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_first_contacts`` results into one row per visitor."""
    return partial_contacts.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in ("ga_session_id", "first_touch_ts")),
        F.max("first_visit_event_flag").alias("first_visit_event_flag"),
    )


def build_users_from_contacts(contacts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the user table, with one row per ``sessions`` row with a visitor's lowest session id."""
    required_schema = schemas.subset(
        schemas.SESSIONS, [*SESSION_KEY, *ACQUISITION_COLUMNS]
    )
    first_sessions = schemas.enforce_schema(
        sessions, required_schema, "session table"
    ).join(contacts, SESSION_KEY)
    return first_sessions.select(*schemas.USERS)


def build_users(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the user table from an event table and a session table."""
    return build_users_from_contacts(aggregate_first_contacts(events), sessions)


def build_users_from_events(events: DataFrame, shop: Shop) -> DataFrame:
    """Build the user table in a single aggregation, without building sessions first.

    Equivalent to ``build_users`` with sessions derived from the same events.
    """
    order = dict.fromkeys(
        ["ga_session_id", *EVENT_ORDER, *tiebreak_order_through(*ACQUISITION_COLUMNS)]
    )
    sort_key = when(col("ga_session_id").isNotNull(), struct(*order))
    return (
        prepare_session_events(events, shop)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("first"), *first_contact_aggregates())
        .filter(col("first").isNotNull())
        .select("*", "first.*")
        .select(*schemas.USERS)
    )


def merge_users(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new and stored users into one row per visitor.

    Attributes come from the row with the lowest session id. Ties prefer a stored row, then
    the lexicographically smallest attributes, with nulls last.
    """
    combined = stored.withColumn("is_new", lit(0)).unionByName(
        new.withColumn("is_new", lit(1))
    )
    merged = combined.groupBy("user_id").agg(
        F.min("first_touch_ts").alias("first_touch_ts"),
        F.max("first_visit_event_flag").alias("first_visit_event_flag"),
        F.min(
            struct(
                "ga_session_id", "is_new", *nulls_last_sort_fields(*ACQUISITION_COLUMNS)
            )
        ).alias("earliest"),
    )
    flattened = merged.select(
        "*", *extract_fields("earliest", "ga_session_id", *ACQUISITION_COLUMNS)
    )
    return flattened.select(*schemas.USERS)
