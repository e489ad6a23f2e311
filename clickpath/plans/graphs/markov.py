"""Markov chain attribution of traffic mediums using removal effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    nullif,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickpath.operators import scans
from clickpath.operators.markov import (
    FAILURE,
    START,
    SUCCESS,
    compute_removal_probabilities,
)
from clickpath.operators.ordering import Sort, apply_by_visitor
from clickpath.plans.common import load_sessions
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage

NO_MEDIUM = "(none)"


def markov_attribution(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Compute each medium's removal effect on the probability of a first purchase.

    Visitors' sessions up to their first purchase form a Markov chain over mediums. The removal
    effect is the relative drop in probability when a medium is redirected to the failure state.
    """
    # Lowercase the channels so they cannot collide with the chain's reserved uppercase states.
    channel = coalesce(nullif(lower("ep_medium"), lit("")), lit(NO_MEDIUM))
    sessions = load_sessions(spark, data_dir, shop, "ep_medium").select(
        *SESSION_KEY,
        "session_start_ts",
        "session_with_purchase",
        channel.alias("channel"),
    )
    transitions = apply_by_visitor(stage(sessions), journey_steps)
    chain = stage(
        transitions.groupBy("origin", "target").agg(count("*").alias("steps"))
    )
    touches = chain.groupBy(col("origin").alias("state")).agg(
        F.sum("steps").alias("touches")
    )
    base_probability = col("without") + col("through")
    return touches.join(compute_removal_probabilities(chain), "state").select(
        col("state").alias("channel"),
        "touches",
        base_probability.alias("base_probability"),
        col("without").alias("probability_without"),
        zeroifnull(try_divide("through", base_probability)).alias("removal_effect"),
    )


def journey_steps(sessions: DataFrame, sort: Sort) -> DataFrame:
    """Convert each visitor's sessions into state transitions from ``origin`` to ``target``."""
    channel = col("channel")
    has_purchase = col("session_with_purchase") == 1
    journeys = sort(sessions, ["user_id"], ["session_start_ts", "ga_session_id"]).scan(
        bought_before=scans.preceding_agg(scans.MAX, has_purchase),
        next_channel=scans.lead(channel),
    )

    def build_transition(origin: Column, target: Column) -> Column:
        return struct(origin.alias("origin"), target.alias("target"))

    outgoing = build_transition(
        channel,
        when(has_purchase, SUCCESS).otherwise(coalesce("next_channel", lit(FAILURE))),
    )
    is_first = col("bought_before").isNull()
    transitions = when(
        is_first, array(build_transition(lit(START), channel), outgoing)
    ).when(~col("bought_before"), array(outgoing))
    return journeys.rows.select(inline(transitions))
