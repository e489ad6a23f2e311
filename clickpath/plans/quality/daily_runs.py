"""Checks for data missed by the daily incremental load of the session table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    struct,
)

from clickpath.functions.times import today
from clickpath.functions.values import is_event
from clickpath.operators.sessions import (
    KEY_EVENTS,
    REBUILD_DAYS,
    filter_lookback_sessions,
)
from clickpath.plans.common import load_events, load_sessions
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_input


def late_arrivals(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Count each shard's events, visitors and purchases by arrival delay in days.

    ``is_missed`` flags events dated outside the rebuild window of the next daily run. They reach
    the session table only through a backfill.
    """
    days_late = datediff("shard_date", "date_ist").alias("days_late")
    return (
        load_events(spark, data_dir, shop)
        .groupBy("shard_date", days_late)
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            count_if(is_event("purchase")).alias("purchases"),
        )
        .withColumn("is_missed", col("days_late") >= REBUILD_DAYS)
    )


def carry_over_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    run_date: date | None = None,
) -> DataFrame:
    """Return the key events that ``session_details`` drops because stored flags take precedence.

    The result has one row per session and event type, with the maximum value lost.
    """
    incoming = load_sessions(spark, data_dir, shop)
    stored = filter_lookback_sessions(
        read_input(spark, data_dir, "stored_sessions"), run_date or today()
    )
    missing_in_stored = (
        _unpivot_key_events(stored)
        .filter(col("happened") == 0)
        .select(*SESSION_KEY, "event")
    )
    observed = (
        _unpivot_key_events(incoming).filter(col("happened") == 1).drop("happened")
    )
    return observed.join(
        missing_in_stored.distinct(), missing_in_stored.columns, "semi"
    )


def _unpivot_key_events(sessions: DataFrame) -> DataFrame:
    event_structs = [
        struct(
            lit(event).alias("event"),
            col(flag_col).alias("happened"),
            (col(value_col) if value_col else lit(None)).alias("value"),
        )
        for event, (flag_col, value_col) in KEY_EVENTS.items()
    ]
    return sessions.select(*SESSION_KEY, inline(array(*event_structs)))
