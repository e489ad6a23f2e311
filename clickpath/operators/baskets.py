"""Apriori-style association rule mining over itemsets of size two and three.

Spark's FP-growth has no maximum itemset size, so a few wholesale baskets that share dozens of items
would make it enumerate all their subsets. Here baskets are pruned to their frequent items, whose
number is at most the mean basket size divided by the support, and a triple is counted only if its
smallest item forms a frequent pair with both others. Baskets are exploded and partitioned by that
smallest item, which spreads a very large basket across many tasks, and pairs and triples are
pre-aggregated map-side.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
)

from clickpath.functions.values import total
from clickpath.operators.joins import attach
from clickpath.session import estimate_num_tasks
from clickpath.sources.scratch import stage

_SETS_PER_TASK = 20_000_000
# The itemset estimate is an upper bound and can be far too high when most pairs are infrequent.
_MAX_TASKS = 20_000


def mine_association_rules(
    df: DataFrame, min_support: float, min_baskets: int
) -> DataFrame:
    """Return one rule per frequent itemset and consequent from ``basket`` and ``item`` rows.

    The output columns are ``antecedent`` (a sorted array), ``consequent``, ``baskets``,
    ``confidence`` and ``lift``.
    """
    df = stage(df.distinct())
    num_baskets = df.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))
    is_frequent = col("baskets") >= min_count

    def count_frequent(candidates: DataFrame, *cols: str) -> DataFrame:
        return (
            candidates.groupBy(*cols)
            .agg(F.sum("weight").alias("baskets"))
            .filter(is_frequent)
        )

    singles = count_frequent(df.withColumn("weight", lit(1)), "item")
    baskets = stage(
        attach(df, singles, ["item"], "semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    size = F.size("items").cast("double")
    max_pairs, max_triples = baskets.agg(total(size**2 / 2), total(size**3 / 6)).first()
    suffixes = _build_item_suffixes(baskets, max_pairs)
    pairs = stage(count_frequent(suffixes.withColumn("b", explode("items")), "a", "b"))
    neighbors = pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    suffixes = _build_item_suffixes(baskets, max_triples, neighbors)
    triples = count_frequent(
        _explode_with_suffix(suffixes, "b").withColumn("c", explode("items")),
        "a",
        "b",
        "c",
    )

    def to_itemsets(counts: DataFrame) -> DataFrame:
        return counts.select(array(*counts.columns[:-1]).alias("set"), "baskets")

    rules = (
        to_itemsets(pairs)
        .union(to_itemsets(triples))
        .withColumn("consequent", explode("set"))
        .withColumn("antecedent", array_remove("set", col("consequent")))
        .join(
            to_itemsets(singles).union(to_itemsets(pairs)).toDF("antecedent", "given"),
            "antecedent",
        )
        .join(singles.toDF("consequent", "anyway"), "consequent")
    )
    confidence = col("baskets") / col("given")
    lift = confidence / (col("anyway") / num_baskets)
    return rules.select(
        "antecedent",
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _build_item_suffixes(
    baskets: DataFrame, num_itemsets: float, neighbors: DataFrame | None = None
) -> DataFrame:
    """Pair each basket item ``a`` with the ``items`` after it, limited to its neighbors if given."""
    num_tasks = estimate_num_tasks(baskets.sparkSession, num_itemsets, _SETS_PER_TASK)
    suffixes = _explode_with_suffix(baskets, "a")
    if neighbors is not None:
        # Spark underestimates the size of exploded rows; a left join prevents broadcasting them.
        joined = attach(suffixes, neighbors, ["a"], "left")
        suffixes = joined.withColumn(
            "items", array_intersect("items", "partners")
        ).drop("partners")
    return suffixes.repartition(min(num_tasks, _MAX_TASKS), "a", "items")


def _explode_with_suffix(df: DataFrame, name: str) -> DataFrame:
    """Explode sorted ``items`` into column ``name``, keeping only later elements in ``items``."""
    suffix = F.slice("items", col("at") + 2, F.size("items"))
    exploded = df.select("*", posexplode("items").alias("at", name))
    return exploded.withColumn("items", suffix).drop("at")
