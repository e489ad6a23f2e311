"""Propensity models for purchases and return visits."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from clickpath.functions.values import to_flag, is_event, total
from clickpath.operators import scans
from clickpath.operators.events import EVENT_ORDER, tiebreak_order_through
from clickpath.operators.ordering import Sort, apply_by_visitor
from clickpath.operators.sessions import (
    CAMPAIGN_COLUMNS,
    enrich_sessions,
    prepare_session_events,
    aggregate_sessions,
)
from clickpath.plans.common import load_events
from clickpath.plans.learning.fitting import (
    default_cutoff,
    fit_classifier,
    load_model,
    save_model,
    with_score,
)
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import resolve_output_folder, stage

# Features available at session start: first-event attributes and the visitor's prior event counts.
FIRST_EVENT_FEATURES = ["page_type", "device_category", "country", *CAMPAIGN_COLUMNS]
HISTORY_FEATURES = {
    "earlier_sessions": "session_start",
    "earlier_item_views": "view_item",
    "earlier_additions": "add_to_cart",
    "earlier_purchases": "purchase",
}

RETURN_DAYS = 7


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    cutoff: date | None = None,
) -> DataFrame:
    """Train a purchase classifier on pre-cutoff sessions and score later ones as of their start."""
    cutoff = cutoff or default_cutoff()
    examples = stage(build_session_examples(load_events(spark, data_dir, shop), shop))
    feature_cols = [
        c for c in examples.columns if c not in (*SESSION_KEY, "date_ist", "label")
    ]
    is_train = col("date_ist") < cutoff
    model_dir = f"{resolve_output_folder(spark, out_dir)}/purchase_model"
    save_model(
        spark, fit_classifier(examples.filter(is_train), feature_cols), model_dir
    )
    scored = with_score(load_model(spark, model_dir), examples.filter(~is_train))
    return scored.select(*SESSION_KEY, "label", "score")


def build_session_examples(events: DataFrame, shop: Shop) -> DataFrame:
    """Build each session's date, label and features. Features use no data after its first event."""
    first_event_cols = dict.fromkeys(
        [*tiebreak_order_through(*FIRST_EVENT_FEATURES), *FIRST_EVENT_FEATURES]
    )
    details = prepare_session_events(events, shop).select(
        "user_id", *EVENT_ORDER, *first_event_cols, "ga_session_number", "value"
    )
    smoothed_session_count = col("earlier_sessions") + 2
    return enrich_sessions(
        apply_by_visitor(details, _with_history_features), shop
    ).select(
        *SESSION_KEY,
        "date_ist",
        col("session_with_purchase").alias("label"),
        "event",
        *FIRST_EVENT_FEATURES,
        *(
            _log_scale(col(name)).alias(name)
            for name in [*HISTORY_FEATURES, "ga_session_number"]
        ),
        _log_scale(col("earlier_purchases") / smoothed_session_count).alias(
            "purchase_rate"
        ),
        _log_scale(col("earlier_additions") / smoothed_session_count).alias(
            "addition_rate"
        ),
    )


def _with_history_features(details: DataFrame, sort: Sort) -> DataFrame:
    prior_counts = {
        name: scans.preceding_agg(scans.SUM, to_flag(is_event(event)))
        for name, event in HISTORY_FEATURES.items()
    }
    with_history = sort(details, ["user_id"], EVENT_ORDER).scan(**prior_counts)
    return aggregate_sessions(
        with_history.rows,
        [*HISTORY_FEATURES, *FIRST_EVENT_FEATURES, "ga_session_number"],
    )


def return_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    cutoff: date | None = None,
) -> DataFrame:
    """Score each existing visitor's probability of returning in the week starting at the cutoff.

    The model trains on a snapshot from one week earlier, so no events on or after the cutoff
    leak into the training labels. ``label`` holds the actual outcome.
    """
    cutoff = cutoff or default_cutoff()
    train_date = cutoff - timedelta(RETURN_DAYS)
    examples = stage(
        build_visitor_examples(load_events(spark, data_dir, shop), [train_date, cutoff])
    )
    output_cols = ["user_id", "days_since_last", "label"]
    feature_cols = [
        name for name in examples.columns if name not in (*output_cols, "as_of")
    ]
    is_train = col("as_of") < cutoff
    model_dir = f"{resolve_output_folder(spark, out_dir)}/return_model"
    save_model(
        spark, fit_classifier(examples.filter(is_train), feature_cols), model_dir
    )
    return with_score(load_model(spark, model_dir), examples.filter(~is_train)).select(
        *output_cols, "score"
    )


def build_visitor_examples(events: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Build visitor features as of the start of each date, labelled by return within a week."""
    daily_activity = (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id", "date_ist")
        .agg(
            F.count("*").alias("events"),
            count_if(is_event("purchase")).alias("purchases"),
        )
        .withColumn("as_of", explode(lit(as_of_dates)))
    )
    days_ago = datediff("as_of", "date_ist")
    is_past = days_ago > 0
    days_since_last = F.min(when(is_past, days_ago))
    days_since_first = F.max(days_ago)
    return (
        daily_activity.groupBy("user_id", "as_of")
        .agg(
            days_since_last.alias("days_since_last"),
            F.max(to_flag(~is_past & (days_ago > -RETURN_DAYS))).alias("label"),
            _log_scale(days_since_last).alias("absence"),
            _log_scale(days_since_first).alias("tenure"),
            _log_scale(count_if(is_past)).alias("active_days"),
            _log_scale(count_if(is_past & (days_ago <= RETURN_DAYS))).alias(
                "recent_days"
            ),
            _log_scale(total(when(is_past, col("events")))).alias("events"),
            _log_scale(total(when(is_past, col("purchases")))).alias("purchases"),
            try_divide(count_if(is_past), days_since_first).alias("regularity"),
        )
        .filter(col("days_since_last").isNotNull())
    )


def _log_scale(count: Column) -> Column:
    """Apply log1p to a count so that bots do not dominate. Nulls are treated as 0."""
    return log1p(greatest(count, lit(0)))
