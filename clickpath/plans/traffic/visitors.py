"""Visitor activity, new vs. returning classification and cohort retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from clickpath.functions.times import day_start, today
from clickpath.functions.values import total
from clickpath.operators.users import first_contact_aggregates, build_users_from_events
from clickpath.plans.common import load_events, load_session_history
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_input
from clickpath.sources.scratch import stage
from clickpath.sources.tables import publish

ACTIVE_WINDOWS = (1, 7, 28)


def user_activity(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Summarise each visitor, including those the user table omits. Null ids form one group."""
    session_days = (
        load_events(spark, data_dir, shop)
        .groupBy(*SESSION_KEY, "date_ist")
        .agg(
            *first_contact_aggregates(),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("events"),
        )
    )
    return session_days.groupBy("user_id").agg(
        count_distinct("ga_session_id").alias("total_sessions"),
        F.min("ga_session_id").alias("min_session_id"),
        F.min("first_touch_ts").alias("first_touch_ts"),
        F.max("first_visit_event_flag").alias("first_visit_event_flag"),
        count_distinct("date_ist").alias("active_days"),
        F.max("last_ts").alias("last_event_ts"),
        F.sum("events").alias("events"),
    )


def new_and_returning_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    period_start: date | None = None,
) -> DataFrame:
    """Classify visitors as new or returning, and write the new ones to the acquisition table.

    A visitor is returning if they are in the stored user table or their first touch precedes the
    period. Otherwise they are new if they have a ``first_visit`` event or, as a fallback, a first
    touch timestamp. ``period_start`` defaults to four weeks ago.
    """
    period_start = period_start or today() - timedelta(weeks=4)
    stored_users = read_input(spark, data_dir, "stored_users")
    known_users = stored_users.select("user_id", lit(True).alias("is_known")).distinct()
    first_touch = col("first_touch_ts")
    user_type = (
        when(col("is_known"), "returning_known")
        .when(first_touch < day_start(lit(period_start), shop), "returning_unseen")
        .when(col("first_visit_event_flag") == 1, "new_by_first_visit")
        .when(first_touch.isNotNull(), "new_by_first_touch")
        .otherwise("unknown")
    )
    visitors = build_users_from_events(load_events(spark, data_dir, shop), shop)
    classified_users = stage(
        visitors.join(known_users, "user_id", "left").select(
            "user_id",
            user_type.alias("user_type"),
            first_touch,
            "first_visit_event_flag",
            "ga_session_id",
            "traffic_source",
            "traffic_medium",
            "device_category",
        )
    )
    publish(
        classified_users.filter(col("user_type").startswith("new_")),
        out_dir,
        "new_users",
    )
    return classified_users


def rolling_active_users(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active visitor counts for every day.

    Each active day is forward-filled until the visitor's next one, so a visitor is counted once
    per day without a distinct count. The window processes one row per visitor and active day.
    """
    day = col("date_ist")
    max_window_days = max(ACTIVE_WINDOWS)
    events = load_events(spark, data_dir, shop).filter(col("user_id").isNotNull())
    next_active_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    interval_counts = stage(
        events.select("user_id", day)
        .distinct()
        .select(
            day,
            least(datediff(next_active_day, day), lit(max_window_days)).alias(
                "stands_for"
            ),
        )
        .groupBy(day, "stands_for")
        .count()
    )
    interval_days = interval_counts.withColumn(
        "age", explode(sequence(lit(0), col("stands_for") - 1))
    )
    calendar = interval_counts.agg(sequence(F.min(day), F.max(day)).alias("days"))
    return (
        calendar.select(explode("days").alias("date_ist"))
        .join(
            interval_days.withColumn("date_ist", date_add(day, "age")),
            "date_ist",
            "left",
        )
        .groupBy(day)
        .agg(
            *(
                total(when(col("age") < days, col("count"))).alias(f"users_{days}d")
                for days in ACTIVE_WINDOWS
            )
        )
        .withColumn("stickiness", try_divide("users_1d", "users_28d"))
    )


def weekly_retention(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report retention, buyers and revenue per weekly visitor cohort and week offset.

    Stored sessions are included. Sessions are pre-aggregated to one row per visitor and week
    before a window function finds the visitor's cohort week.
    """
    cohort, week = col("cohort_week"), col("week")

    def get_week_offset(target_week: Column) -> Column:
        return (datediff(target_week, cohort) / 7).cast("int")

    activity = stage(
        load_session_history(spark, data_dir, shop)
        .groupBy("user_id", trunc("date_ist", "week").alias("week"))
        .agg(
            F.max("session_with_purchase").alias("bought"),
            F.sum("purchase_value").alias("spent"),
        )
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy("user_id")))
        .groupBy(cohort, week, get_week_offset(week).alias("week_offset"))
        .agg(
            count("*").alias("active_users"),
            F.sum("bought").alias("buyers"),
            F.sum("spent").alias("revenue"),
        )
    )
    cohort_grid = (
        activity.filter(col("week_offset") == 0)
        .withColumn("last_week", activity.agg(F.max(week)).scalar())
        .select(
            cohort,
            explode(sequence(lit(0), get_week_offset(col("last_week")))).alias(
                "week_offset"
            ),
            col("active_users").alias("cohort_users"),
        )
    )
    zero_filled = cohort_grid.join(
        activity.drop("week"), ["cohort_week", "week_offset"], "left"
    ).fillna(0)
    return zero_filled.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )
