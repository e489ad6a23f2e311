"""Reports aggregated by page, page type or page transition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clickpath.functions.times import SECOND
from clickpath.functions.urls import clean_url
from clickpath.functions.values import is_event
from clickpath.operators import scans
from clickpath.operators.joins import attach
from clickpath.operators.ordering import Sort, apply_by_key
from clickpath.operators.sessions import (
    CAMPAIGN_COLUMNS,
    enrich_sessions,
    sales_aggregates,
    prepare_session_events,
    aggregate_sessions,
)
from clickpath.plans.common import load_events, load_visits
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage


def page_type_traffic(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report each page type's events, page views, self-referrals and visitors per day."""
    return (
        load_events(spark, data_dir, shop)
        .groupBy("date_ist", "page_type")
        .agg(
            count("*").alias("events"),
            count_if(is_event("page_view")).alias("page_views"),
            count_if("external_page_referral").alias("own_referrals"),
            count_distinct("user_id").alias("users"),
        )
    )


def page_exit_rates(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report each page's visits, entrances, exits, time spent and how often a purchase follows."""
    exits = count_if(col("next_page_location").isNull())
    precedes_purchase = col("page_load_ts") <= col("last_purchase_ts")
    return (
        load_visits(spark, data_dir, shop)
        .groupBy("page_location")
        .agg(
            count("*").alias("visits"),
            count_distinct("user_id").alias("users"),
            count_if(col("visit_num") == 1).alias("entrances"),
            exits.alias("exits"),
            (exits / count("*")).alias("exit_rate"),
            (avg("time_on_page_micros") / SECOND).alias("mean_seconds"),
            count_if(precedes_purchase).alias("visits_before_purchase"),
        )
    )


def page_transitions(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Count page transitions. Entrances have a null ``from_page`` and exits a null ``to_page``."""
    transitions = stage(
        count_transitions(load_visits(spark, data_dir, shop, session_moves))
    )
    # Use a join instead of a window because of skew: one page can lead to every checkout URL.
    outgoing_totals = transitions.groupBy("from_page").agg(F.sum("moves").alias("out"))
    share = (col("moves") / col("out")).alias("share")
    return attach(transitions, outgoing_totals, ["from_page"]).select(
        *transitions.columns, share
    )


def session_moves(visits: DataFrame, sort: Sort) -> DataFrame:
    """Count each session's transitions by ``from_page`` and ``to_page``."""
    page = col("page_location")
    outgoing = struct(
        page.alias("from_page"), col("next_page_location").alias("to_page")
    )
    entrance = struct(
        lit(None).cast("string").alias("from_page"), page.alias("to_page")
    )
    transitions = when(col("visit_num") == 1, array(entrance, outgoing)).otherwise(
        array(outgoing)
    )
    exploded = visits.select(*SESSION_KEY, inline(transitions))
    return exploded.groupBy(*SESSION_KEY, "from_page", "to_page").count()


def count_transitions(session_transitions: DataFrame) -> DataFrame:
    """Aggregate ``session_moves`` output into transition and session counts per page pair."""
    return session_transitions.groupBy("from_page", "to_page").agg(
        F.sum("count").alias("moves"), count("*").alias("sessions")
    )


def landing_page_performance(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Compare landing pages by bounces, purchases and median session duration, per channel type.

    A bounce is a session with at most one page visit, i.e. at most one distinct cleaned URL.
    """
    events = prepare_session_events(load_events(spark, data_dir, shop), shop)
    events = events.withColumn("page", clean_url(col("page_location")))
    bounced = F.min("page").eqNullSafe(F.max("page")).alias("bounced")
    sessions = enrich_sessions(
        aggregate_sessions(events, CAMPAIGN_COLUMNS, bounced), shop
    ).select(
        clean_url(col("landing_page")).alias("landing_url"),
        "session_type",
        "bounced",
        "session_with_purchase",
        "purchase_value",
        "session_duration_micros",
    )
    return apply_by_key(stage(sessions), "landing_url", _compute_landing_page_metrics)


def _compute_landing_page_metrics(sessions: DataFrame, sort: Sort) -> DataFrame:
    """Aggregate session metrics by landing URL and session type.

    The exact median is computed from ranks because Spark's built-in holds a whole group in memory.
    """
    group_cols = ["landing_url", "session_type"]
    ranked = sort(sessions, group_cols, ["session_duration_micros"]).scan(
        rank=scans.row_number(), size=scans.partition_agg(scans.SUM, lit(1))
    )
    is_median_row = F.abs(2 * col("rank") - 1 - col("size")) <= 1
    return ranked.rows.groupBy(*group_cols).agg(
        count("*").alias("sessions"),
        count_if("bounced").alias("bounces"),
        (count_if("bounced") / count("*")).alias("bounce_rate"),
        *sales_aggregates(),
        avg(when(is_median_row, col("session_duration_micros"))).alias(
            "median_duration_micros"
        ),
    )
