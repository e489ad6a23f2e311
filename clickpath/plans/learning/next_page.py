"""Prediction of the next page type a visitor opens."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    transform,
    when,
    zip_with,
)

from clickpath.functions.times import day_start
from clickpath.functions.values import total
from clickpath.plans.common import load_visits
from clickpath.plans.learning.fitting import default_cutoff
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage
from clickpath.sources.tables import publish

EXIT = "exit"

# Weight of the lower-order prior, expressed as a pseudocount of visits.
SMOOTHING_VISITS = 20


def next_page_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    cutoff: date | None = None,
) -> DataFrame:
    """Train on visits before the cutoff and predict the next page type for later visits.

    The model is a second-order Markov chain over page types. Rare contexts are smoothed towards
    first-order and then overall frequencies, so every outcome has a nonzero probability.
    """
    cutoff = cutoff or default_cutoff()
    outcomes = [*shop.page_types, EXIT]
    visits = stage(
        load_visits(spark, data_dir, shop).select(
            *SESSION_KEY,
            "visit_num",
            coalesce("next_page_type", lit(EXIT)).alias("actual"),
            array("page_type", coalesce("prev_page_type", lit(""))).alias("context"),
            (col("page_load_ts") < day_start(lit(cutoff), shop)).alias("is_past"),
        )
    )
    model = publish(
        fit_markov_chain(visits.filter("is_past"), outcomes), out_dir, "next_page_model"
    )
    return predict(model, visits.filter(~col("is_past")), outcomes).drop(
        "context", "is_past"
    )


def fit_markov_chain(visits: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Estimate transition probabilities (``chances``) per observed ``context`` of length 0 to 2."""
    counts = visits.groupBy("context", "actual").count()
    prefixes = transform(lit([0, 1, 2]), lambda length: F.slice("context", 1, length))
    outcome_counts = [
        total(when(col("actual") == name, col("count"))) for name in outcomes
    ]
    context_counts = stage(
        counts.withColumn("context", explode(prefixes))
        .groupBy("context")
        .agg(array(*outcome_counts).alias("seen"), F.sum("count").alias("visits"))
    )
    smoothed = zip_with(
        "seen",
        "prior",
        lambda n, prior: (n + SMOOTHING_VISITS * prior)
        / (col("visits") + SMOOTHING_VISITS),
    )
    uniform = lit([1 / len(outcomes)] * len(outcomes))
    model = transitions = (
        context_counts.filter(size("context") == 0)
        .withColumn("prior", uniform)
        .select("context", smoothed.alias("chances"))
    )
    for length in (1, 2):
        transitions = (
            context_counts.filter(size("context") == length)
            .withColumn("shorter", F.slice("context", 1, length - 1))
            .join(transitions.toDF("shorter", "prior"), "shorter")
            .select("context", smoothed.alias("chances"))
        )
        model = model.union(transitions)
    return model.withColumn("chances", map_from_arrays(lit(list(outcomes)), "chances"))


def predict(model: DataFrame, visits: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Add ``predicted`` and ``actual_probability`` using each visit's longest matching context."""
    joined = visits
    # Broadcast to avoid skew: contexts are page types, so all are hot keys.
    # The shop's page type rules bound the model's size.
    for length in (2, 1, 0):
        transitions = model.filter(size("context") == length).toDF(
            "prefix", f"chances_{length}"
        )
        joined = joined.withColumn("prefix", F.slice("context", 1, length)).join(
            broadcast(transitions), "prefix", "left"
        )
    uniform = map_from_arrays(
        lit(list(outcomes)), lit([1 / len(outcomes)] * len(outcomes))
    )
    probs = coalesce("chances_2", "chances_1", "chances_0", uniform)
    argmax = array_position(map_values(probs), array_max(map_values(probs)))
    return joined.select(
        *visits.columns,
        element_at(map_keys(probs), argmax.cast("int")).alias("predicted"),
        element_at(probs, col("actual")).alias("actual_probability"),
    )
