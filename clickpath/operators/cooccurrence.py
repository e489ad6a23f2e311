"""Exact top-N item co-occurrence that scales even when a bot's group contains every item.

Pairs are enumerated only within small groups. Large-group membership is stored as a bitmap per
item, so one operation compares 64 groups, and items with identical bitmaps form an equivalence
class. If a pair shares no small group, its count is bounded by the smaller bitmap cardinality, so
it is evaluated only if that bound could reach an item's top N, and then only once per pair of
classes. A group containing the whole catalog thus costs a few rows per item rather than a quadratic
number of pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from clickpath.functions.values import total
from clickpath.operators.joins import attach
from clickpath.operators.ordering import number_rows, top_n_per_group
from clickpath.session import estimate_num_tasks
from clickpath.sources.scratch import stage

MAX_SMALL_GROUP = 64
PAIRS_PER_TASK = 5_000_000

_SALTS_PER_TASK = 4


def top_cooccurring_items(
    df: DataFrame, top_n: int, max_small_group: int = MAX_SMALL_GROUP
) -> DataFrame:
    """Return each item's ``top_n`` co-occurring items from ``group`` and ``item`` rows.

    The output columns are ``item``, ``rank``, ``other``, ``shared`` and ``lift``. Co-occurring
    items are ranked by the number of shared groups, with ties broken by name.
    """
    df = stage(df.distinct())
    large_groups = stage(
        df.groupBy("group").count().filter(col("count") > max_small_group)
    )
    pairs = _small_group_pairs(df.join(large_groups, "group", "anti"))
    if not large_groups.isEmpty():
        indexed_groups = number_rows(large_groups.select("group"), ["group"], "number")
        pairs = _add_large_groups(pairs, attach(df, indexed_groups, ["group"]), top_n)
    top_pairs = top_n_per_group(pairs, top_n, ["item"], [desc("shared"), "other"])
    item_counts = df.groupBy("item").agg(count("*").cast("double").alias("own"))
    num_groups = df.agg(count_distinct("group").cast("double")).scalar()
    lift = col("shared") * num_groups / (col("own") * col("others"))
    joined = top_pairs.join(item_counts, "item").join(
        item_counts.toDF("other", "others"), "other"
    )
    return joined.select("item", "rank", "other", "shared", lift.alias("lift"))


def _small_group_pairs(group_items: DataFrame) -> DataFrame:
    return (
        group_items.groupBy("group")
        .agg(collect_list("item").alias("items"))
        .select("items", explode("items").alias("item"))
        .select("item", explode(array_remove("items", col("item"))).alias("other"))
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )


def _add_large_groups(pairs: DataFrame, members: DataFrame, top_n: int) -> DataFrame:
    """Add large-group counts to ``pairs`` and include other pairs that could reach the top N."""
    # Identify each class by a 192-bit digest of its groups to avoid collecting the group set.
    digest = array(*(bit_xor(xxhash64(lit(seed), "number")) for seed in range(3)))
    digests = stage(
        members.groupBy("item").agg(digest.alias("digest"), count("*").alias("bits"))
    )
    class_ids = digests.groupBy("digest").agg(F.min("item").alias("class"))
    classes = stage(attach(digests, class_ids, ["digest"]).drop("digest"))
    other_classes = classes.select("item", "class").toDF("other", "other_class")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("number") % 64).cast("int")
    )
    bitmaps = stage(
        members.groupBy("item", floor(col("number") / 64).alias("word")).agg(
            bit_or(bit).alias("mask")
        )
    )
    totals = stage(
        pairs.join(bitmaps, "item", "left")
        .join(bitmaps.toDF("other", "word", "other_mask"), ["other", "word"], "left")
        .groupBy("item", "other")
        .agg((F.max("shared") + _count_common_bits()).alias("shared"))
    )
    nth_pairs = top_n_per_group(totals, top_n, ["item"], [desc("shared")]).filter(
        col("rank") == top_n
    )
    thresholds = (
        classes.join(nth_pairs, "item", "left")
        .groupBy(col("class").alias("item"), "bits")
        .agg(F.min(zeroifnull("shared")).alias("bar"))
    )
    class_pairs = _class_pairs(stage(bitmaps.join(thresholds, "item")), top_n + 1)
    # Keep ``top_n + 1`` at each step because one of the candidates may be the item itself.
    top_members = top_n_per_group(
        other_classes, top_n + 1, ["other_class"], ["other"]
    ).drop("rank")
    class_candidates = class_pairs.join(top_members, "other_class")
    candidates = (
        top_n_per_group(
            class_candidates, top_n + 1, ["class"], [desc("common"), "other"]
        )
        .join(classes, "class")
        .filter(col("item") != col("other"))
        .select("item", "other", "common")
    )
    return (
        totals.union(candidates)
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _class_pairs(bitmaps: DataFrame, top_n: int) -> DataFrame:
    """Return each class's ``top_n`` classes by ``common`` groups that meet its ``bar`` threshold.

    A class is identified by its smallest item. The task count is derived from the number of pairs,
    and salting distributes even a single bitmap word across all tasks.
    """
    eligible = bitmaps.filter(col("bits") >= col("bar"))
    pairs_per_word = bitmaps.groupBy("word").agg(
        (count_if(col("bits") >= col("bar")).cast("double") * count("*")).alias("pairs")
    )
    num_pairs, max_pairs = pairs_per_word.agg(total("pairs"), F.max("pairs")).first()
    num_tasks = estimate_num_tasks(bitmaps.sparkSession, num_pairs, PAIRS_PER_TASK)
    num_salts = (
        math.ceil(_SALTS_PER_TASK * num_tasks * max_pairs / num_pairs)
        if num_pairs
        else 1
    )
    left = eligible.select(
        col("item").alias("class"), "word", "mask", "bar"
    ).withColumn("salt", pmod(F.hash("class"), lit(num_salts)))
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    # Hint a sort-merge join so Spark does not broadcast the side repartitioned for parallelism.
    right = bitmaps.select("item", "word", "mask", "bits", all_salts).hint("merge")
    counts = (
        left.repartition(num_tasks, "word", "salt")
        .join(
            right.toDF("other_class", "word", "other_mask", "bits", "salt"),
            ["word", "salt"],
        )
        .filter(col("bits") >= col("bar"))
        .filter(col("mask").bitwiseAND(col("other_mask")) != 0)
        .groupBy("class", "other_class", "bar")
        .agg(_count_common_bits().alias("common"))
        .filter(col("common") >= col("bar"))
    )
    return top_n_per_group(
        counts, top_n, ["class"], [desc("common"), "other_class"]
    ).drop("rank")


def _count_common_bits() -> Column:
    return total(bit_count(col("mask").bitwiseAND(col("other_mask"))))
