"""Visitor data quality checks: first-visit consistency and bot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clickpath.functions.times import HOUR, MINUTE, local_date
from clickpath.functions.values import is_event
from clickpath.operators import scans
from clickpath.operators.ordering import Sort, apply_by_visitor
from clickpath.operators.sessions import build_session_facts
from clickpath.plans.common import load_events
from clickpath.settings import DEFAULT_SHOP, Shop


def user_first_visit_cases(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Classify visitors by comparing their ``first_visit`` event and first touch timestamp."""
    touch_ts = col("first_touch_ts")
    visit_ts = col("first_visit_ts")
    first_visit_times = when(is_event("first_visit"), col("event_ts"))
    user_case = (
        when(touch_ts.isNull() & visit_ts.isNull(), "missing_both")
        .when(visit_ts.isNull(), "missing_first_visit")
        .when(touch_ts.isNull(), "missing_first_touch")
        .when(
            local_date(touch_ts, shop) < local_date(visit_ts, shop), "older_first_touch"
        )
        .when((col("first_visits") == 1) & (touch_ts == visit_ts), "good")
        .otherwise("mismatch")
    )
    return (
        load_events(spark, data_dir, shop)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("user_first_touch_timestamp").alias("first_touch_ts"),
            F.min(first_visit_times).alias("first_visit_ts"),
            count_distinct(first_visit_times).alias("first_visits"),
        )
        .withColumn("user_case", user_case)
    )


def robot_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    max_per_minute: int = 60,
    max_session_hours: int = 12,
) -> DataFrame:
    """Flag visitors as bots if their peak event rate or longest session exceeds its threshold."""
    events = load_events(spark, data_dir, shop).filter(col("user_id").isNotNull())
    event_rates = apply_by_visitor(
        events.select("user_id", "event", "event_ts"), measure_pace
    )
    max_durations = (
        build_session_facts(events, shop)
        .groupBy("user_id")
        .agg(F.max("session_duration_micros").alias("longest_session_micros"))
    )
    exceeds_rate = col("peak_per_minute") > max_per_minute
    exceeds_duration = (
        coalesce("longest_session_micros", lit(0)) > max_session_hours * HOUR
    )
    return event_rates.join(max_durations, "user_id", "left").withColumn(
        "is_robot", exceeds_rate | exceeds_duration
    )


def measure_pace(events: DataFrame, sort: Sort) -> DataFrame:
    """Count each visitor's distinct events, in total and in their peak one-minute window.

    Each event emits +1 at its timestamp and -1 a minute later. The running sum gives the
    sliding window count in linear time, regardless of event density.
    """
    event_ts = col("event_ts")
    increment = struct(event_ts.alias("ts"), lit(1).alias("change"))
    decrement = struct((event_ts + MINUTE).alias("ts"), lit(-1).alias("change"))
    changes = events.distinct().select("user_id", inline(array(increment, decrement)))
    running_counts = sort(changes, ["user_id"], ["ts", "change"]).scan(
        in_last_minute=scans.cumulative_agg(scans.SUM, "change")
    )
    return running_counts.rows.groupBy("user_id").agg(
        count_if(col("change") == 1).alias("actions"),
        F.max("in_last_minute").alias("peak_per_minute"),
    )
