"""Purchase funnel, cart abandonment, site search and video engagement reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
)

from clickpath.functions.channels import session_type
from clickpath.functions.params import int_param, string_param
from clickpath.functions.times import HOUR, SECOND
from clickpath.functions.values import has_session_keys, is_event, is_valid_id
from clickpath.operators import scans
from clickpath.operators.ordering import Sort, apply_by_visitor
from clickpath.operators.sessions import (
    CAMPAIGN_COLUMNS,
    prepare_session_events,
    aggregate_sessions,
)
from clickpath.plans.common import load_events, load_item_lines
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage

FUNNEL_STEPS = ["view_item", "add_to_cart", "begin_checkout", "purchase"]


def purchase_funnel(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Count, per channel type, the sessions that reach each step of the funnel in order."""
    session_events = prepare_session_events(load_events(spark, data_dir, shop), shop)
    sessions = apply_by_visitor(
        stage(extract_funnel_events(session_events)), time_funnel_steps
    )
    timestamps = [col("first.event_ts"), *map(col, FUNNEL_STEPS)]
    step_metrics = [
        struct(
            lit(step).alias("step"),
            lit(event).alias("event"),
            count(step_ts).alias("sessions"),
            try_divide(count(step_ts), count(prev_ts)).alias("step_rate"),
            (avg(step_ts - prev_ts) / SECOND).alias("mean_seconds"),
        )
        for step, (event, prev_ts, step_ts) in enumerate(
            zip(FUNNEL_STEPS, timestamps, timestamps[1:]), 1
        )
    ]
    channel_type = session_type(col("first.ep_source"), col("first.ep_medium"), shop)
    channel_metrics = sessions.groupBy(channel_type.alias("session_type")).agg(
        array(*step_metrics).alias("steps")
    )
    return channel_metrics.select("session_type", inline("steps"))


def extract_funnel_events(session_events: DataFrame) -> DataFrame:
    """Reduce each session to the events the funnel needs, labelled with their ``step``.

    Keeps the earliest non-funnel event as step 0, the earliest event of step 1, and one event
    per timestamp for each later step.
    """
    labelled = session_events.withColumn(
        "step", array_position(lit(FUNNEL_STEPS), col("event"))
    )
    labelled = labelled.withColumn("at", when(col("step") > 1, col("event_ts")))
    funnel_events = aggregate_sessions(
        labelled, CAMPAIGN_COLUMNS, by=[*SESSION_KEY, "step", "at"]
    )
    return funnel_events.select(*SESSION_KEY, "step", "first.event_ts", "first")


def time_funnel_steps(moments: DataFrame, sort: Sort) -> DataFrame:
    """Aggregate funnel events into one row per session, with the time each step was reached."""
    sessions = sort(moments, SESSION_KEY, ["event_ts", "step"])
    prev_step_reached = lit(True)
    for step, event in enumerate(FUNNEL_STEPS, 1):
        step_ts = when(prev_step_reached & (col("step") == step), col("event_ts"))
        sessions = sessions.scan(**{event: scans.cumulative_agg(scans.MIN, step_ts)})
        prev_step_reached = col(event).isNotNull()
    min_aggregates = (F.min(name).alias(name) for name in ["first", *FUNNEL_STEPS])
    return sessions.rows.groupBy(*SESSION_KEY).agg(*min_aggregates)


def cart_abandonment(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    within_hours: int = 168,
) -> DataFrame:
    """Classify each cart item as purchased in the same session, recovered later or abandoned."""
    lines = load_item_lines(spark, data_dir, shop, "add_to_cart", "purchase")
    valid_lines = lines.filter(col("user_id").isNotNull() & is_valid_id("item_id"))
    return apply_by_visitor(
        valid_lines.select(*SESSION_KEY, "item_id", "event", "event_ts"),
        partial(settle_additions, within=within_hours * HOUR),
    )


def settle_additions(lines: DataFrame, sort: Sort, within: int) -> DataFrame:
    """Classify each cart addition by the item's next purchase in the same or any session."""
    event_ts = col("event_ts")
    purchase_ts = when(is_event("purchase"), event_ts)
    # Per session and item, deduplicate purchases by timestamp and keep the first cart addition.
    timeline = (
        lines.groupBy(*SESSION_KEY, "item_id", "event", purchase_ts.alias("bought"))
        .agg(F.min(event_ts).alias("event_ts"))
        .drop("bought")
    )
    for name, group_key in [
        ("any_purchase", ["user_id"]),
        ("own_purchase", SESSION_KEY),
    ]:
        ordered = sort(timeline, [*group_key, "item_id"], ["event_ts", "event"])
        timeline = ordered.scan(**{name: scans.backward_fill(purchase_ts)}).rows

    def is_in_conversion_window(purchase_column: str) -> Column:
        return col(purchase_column) - event_ts <= within

    outcome = (
        when(is_in_conversion_window("own_purchase"), "same_session")
        .when(is_in_conversion_window("any_purchase"), "recovered")
        .otherwise("abandoned")
    )
    return timeline.filter(is_event("add_to_cart") & has_session_keys()).select(
        *SESSION_KEY,
        "item_id",
        event_ts.alias("added_ts"),
        when(is_in_conversion_window("any_purchase"), col("any_purchase")).alias(
            "purchased_ts"
        ),
        outcome.alias("outcome"),
    )


def site_search_terms(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report each search term's usage and the sessions with a later cart addition or purchase."""
    search_event_names = ("search", "view_search_results")
    normalised_term = regexp_replace(lower(string_param("search_term")), r"\s+", " ")
    term = when(is_event(*search_event_names), trim(normalised_term)).alias("term")
    is_relevant = is_event(*search_event_names, "add_to_cart", "purchase")
    events = load_events(spark, data_dir, shop).filter(is_relevant)
    session_terms = apply_by_visitor(
        events.select(*SESSION_KEY, "event", "event_ts", term),
        _get_session_search_terms,
    )
    return session_terms.groupBy("term").agg(
        F.sum("searches").alias("search_events"),
        count("*").alias("sessions"),
        count_distinct("user_id").alias("users"),
        count_if(col("last_addition") > col("first_ts")).alias("cart_sessions"),
        count_if(col("last_purchase") > col("first_ts")).alias("purchase_sessions"),
    )


def _get_session_search_terms(events: DataFrame, sort: Sort) -> DataFrame:
    """Return each session's search terms with its last cart addition and purchase timestamps."""
    event_ts = col("event_ts")
    terms = (
        events.filter(has_session_keys())
        .groupBy(*SESSION_KEY, "term")
        .agg(
            count("*").alias("searches"),
            F.min(event_ts).alias("first_ts"),
            F.max(when(is_event("add_to_cart"), event_ts)).alias("added_ts"),
            F.max(when(is_event("purchase"), event_ts)).alias("purchased_ts"),
        )
    )
    enriched = sort(terms, SESSION_KEY, ["term"]).scan(
        last_addition=scans.partition_agg(scans.MAX, "added_ts"),
        last_purchase=scans.partition_agg(scans.MAX, "purchased_ts"),
    )
    return enriched.rows.filter(col("term") != "")


def video_engagement(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report watch progress per video. A viewing is one session's events for one title."""
    completed = bool_or(is_event("video_complete"))
    progress = when(completed, 100).otherwise(coalesce(F.max("percent"), lit(0)))
    viewings = (
        load_events(spark, data_dir, shop)
        .filter(
            is_event("video_start", "video_progress", "video_complete")
            & has_session_keys()
        )
        .withColumn("percent", int_param("video_percent"))
        .groupBy(*SESSION_KEY, string_param("video_title").alias("video_title"))
        .agg(completed.alias("completed"), progress.alias("progress"))
    )
    return viewings.groupBy("video_title").agg(
        count("*").alias("viewings"),
        count_if(col("progress") >= 50).alias("half_viewings"),
        count_if("completed").alias("completions"),
        avg("progress").alias("mean_progress"),
    )
