"""Personalised product recommendations.

Visitors tend to browse only a few categories, so a product's score is the visitor's category
affinity, smoothed towards the global distribution, times the product's share of that category.
The ranking within a category is therefore the same for all visitors, so only the top products
of a few ranked lists need scoring, rather than every visitor-product pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    mode,
    sequence,
    trim,
    when,
    zeroifnull,
)

from clickpath.functions.values import is_valid_id
from clickpath.operators import scans
from clickpath.operators.ordering import Sort, apply_by_key, top_n_per_group
from clickpath.plans.common import load_item_lines
from clickpath.plans.learning.fitting import default_cutoff
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import resolve_output_folder, stage
from clickpath.sources.tables import publish

# Weight of the global popularity prior, expressed as a pseudocount of the visitor's products.
SMOOTHING_ITEMS = 2

# Key of the global ranking. Categories are lowercased, so it cannot collide with one.
_ALL_CATEGORIES = "ALL"


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    cutoff: date | None = None,
    top: int = 10,
) -> DataFrame:
    """Recommend unseen products to each visitor based on views, cart additions and purchases."""
    cutoff = cutoff or default_cutoff()
    folder = resolve_output_folder(spark, out_dir)
    line_items = load_item_lines(
        spark, data_dir, shop, "view_item", "add_to_cart", "purchase"
    )
    interactions = stage(
        line_items.filter(col("user_id").isNotNull() & is_valid_id("item_id"))
        .filter(col("date_ist") < cutoff)
        .groupBy("user_id", "item_id")
        .agg(F.min(lower(trim("item_category"))).alias("category"))
    )
    model = publish(fit_popularity_model(interactions), folder, "recommendation_model")
    return publish(
        recommend(model, interactions.drop("category"), top), folder, "recommendations"
    )


def fit_popularity_model(interactions: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and ``share``, within its category and globally."""
    items = interactions.groupBy("item_id").agg(
        coalesce(mode("category", deterministic=True), lit("")).alias("category"),
        count("*").alias("visitors"),
    )
    listed = items.withColumn("list", explode(array("category", lit(_ALL_CATEGORIES))))
    return apply_by_key(stage(listed), "list", _rank_items)


def _rank_items(listed: DataFrame, sort: Sort) -> DataFrame:
    ordered = sort(
        listed.withColumn("rarity", -col("visitors")), ["list"], ["rarity", "item_id"]
    )
    ranked = ordered.scan(
        place=scans.row_number(), everyone=scans.partition_agg(scans.SUM, "visitors")
    ).rows
    share = (col("visitors") / col("everyone")).alias("share")
    return ranked.select("list", "place", "item_id", "category", share)


def recommend(model: DataFrame, interactions: DataFrame, top: int) -> DataFrame:
    """Return each visitor's ``top`` products by score, excluding those already interacted with."""
    is_global = col("list") == _ALL_CATEGORIES
    item_shares = model.groupBy("item_id", "category").agg(
        F.max(when(is_global, col("share"))).alias("of_all"),
        F.max(when(~is_global, col("share"))).alias("of_category"),
    )
    interaction_counts = stage(
        interactions.join(model, "item_id").groupBy("user_id", "list").count()
    )
    # Fetch ``top`` plus the number of seen products per list, since the anti join drops seen ones.
    candidates = (
        interaction_counts.withColumn(
            "place", explode(sequence(lit(1), col("count") + top))
        )
        .join(model, ["list", "place"])
        .select("user_id", "item_id")
        .distinct()
        .join(interactions, ["user_id", "item_id"], "anti")
        .join(item_shares, "item_id")
        .join(
            interaction_counts.toDF("user_id", "category", "own"),
            ["user_id", "category"],
            "left",
        )
    )
    weight = zeroifnull("own") * col("of_category") + SMOOTHING_ITEMS * col("of_all")
    weighted = candidates.withColumn("weight", weight)
    top_items = top_n_per_group(
        weighted, top, ["user_id"], [desc("weight"), "item_id"], "item_rank"
    )
    score = col("weight") / (col("count") + SMOOTHING_ITEMS)
    return top_items.join(interaction_counts.filter(is_global), "user_id").select(
        "user_id", "item_rank", "item_id", score.alias("score")
    )
