"""Approximate distinct visitor counts using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from clickpath.operators.ordering import number_rows
from clickpath.plans.common import load_events, load_item_lines
from clickpath.session import estimate_num_tasks
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage
from clickpath.sources.tables import publish

# Log2 of the number of buckets or entries per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

_PAIRS_PER_TASK = 5_000


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Write a HyperLogLog sketch per day and page type, and estimate daily and 7-day visitors."""
    sketches = (
        load_events(spark, data_dir, shop)
        .filter(col("user_id").isNotNull())
        .groupBy("date_ist", "page_type")
        .agg(
            count("*").alias("events"),
            # Hash the id first: sketches ignore the empty string, which is a valid id.
            hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("visitors"),
        )
    )
    return estimate_weekly_visitors(
        publish(sketches, out_dir, "daily_visitor_sketches")
    )


def estimate_weekly_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct visitors using only the daily sketches."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("date_ist", "age").alias("date_ist"), "page_type")
        .agg(
            F.max(when(is_same_day, col("events"))).alias("events"),
            F.max(when(is_same_day, hll_sketch_estimate("visitors"))).alias("users_1d"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("users_7d"),
        )
        .filter(col("events").isNotNull())
        .withColumn("users_7d", greatest("users_1d", "users_7d"))
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of product categories.

    Each category's viewers are aggregated into one theta sketch first, so pairing produces only
    the output rows.
    """
    audiences = (
        load_item_lines(spark, data_dir, shop, "view_item")
        .dropna(subset=["user_id", "item_category"])
        .groupBy("item_category")
        .agg(theta_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("audience"))
    )
    indexed_audiences = stage(number_rows(audiences, ["item_category"], "number"))
    num_tasks = estimate_num_tasks(
        spark, math.comb(indexed_audiences.count(), 2), _PAIRS_PER_TASK
    )
    # Repartition the index pairs before joining the sketches to balance the work across tasks.
    pairs = (
        indexed_audiences.filter(col("number") > 1)
        .select(col("number").alias("b"))
        .repartition(num_tasks, "b")
        .withColumn("a", explode(sequence(lit(1), col("b") - 1)))
        .repartition(num_tasks, "a", "b")
    )
    # Spark underestimates the size of the exploded pairs; a left join prevents broadcasting them.
    for side in "ab":
        pairs = pairs.join(
            indexed_audiences.toDF(f"category_{side}", f"of_{side}", side), side, "left"
        )
    union_size = theta_sketch_estimate(theta_union("of_a", "of_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("of_a", "of_b"))
    estimates = [
        union_size.alias("users_either"),
        least(intersection_size, union_size).alias("users_both"),
    ]
    return pairs.select("category_a", "category_b", *estimates)
