"""Navigation trees that capture session branching from tabs and the back button."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from clickpath.functions.times import period_index
from clickpath.operators import scans
from clickpath.operators.ordering import Sort
from clickpath.plans.common import load_visits
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import RollingStage, stage

# A visit's furthest known ``ancestor``, which is ``depth`` levels up and may be the root.
_TRAIL_SCHEMA = "struct<ancestor:bigint,depth:bigint,is_root:boolean>"


def navigation_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    block_length: int = 1024,
) -> DataFrame:
    """Compute each visit's parent, root and depth by following referrers.

    A visit's parent is the session's most recent prior visit to its referrer. Visits are traced
    within blocks of ``block_length``, which resolves nearly every session in one pass; only trails
    that cross a block boundary need joins. The block length does not affect the result.
    """
    trace = partial(trace_within_blocks, length=block_length)
    traced = stage(load_visits(spark, data_dir, shop, find_parents, trace))
    return resolve_roots_across_blocks(traced).select(
        *SESSION_KEY,
        "visit_num",
        col("parent").alias("parent_visit_num"),
        col("trail.ancestor").alias("root_visit_num"),
        "trail.depth",
    )


def find_parents(visits: DataFrame, sort: Sort) -> DataFrame:
    """Find parents by exploding visits into referrer and page rows and forward-filling per URL."""
    urls = posexplode(array("page_referrer", "page_location")).alias("is_own", "url")
    visit_urls = visits.select(*SESSION_KEY, "visit_num", urls)
    with_parents = sort(
        visit_urls, [*SESSION_KEY, "url"], ["visit_num", "is_own"]
    ).scan(parent=scans.forward_fill(when(col("is_own") == 1, col("visit_num"))))
    return with_parents.rows.filter(col("is_own") == 0).select(
        *SESSION_KEY, "visit_num", "parent"
    )


def trace_within_blocks(visits: DataFrame, sort: Sort, length: int) -> DataFrame:
    """Add a ``trail`` pointing to each visit's root or its first ancestor outside the block."""
    block_start = col("block") * length + 1

    def append_trail(trails: Column, visit: Column) -> Column:
        parent = visit["parent"]
        parent_trail = get(trails, (parent - block_start).cast("int"))
        root_trail = struct(visit["visit_num"], lit(0), lit(True)).cast(_TRAIL_SCHEMA)
        cross_block_trail = struct(parent, lit(1), lit(False)).cast(_TRAIL_SCHEMA)
        trail = (
            when(parent.isNull(), root_trail)
            .when(parent < block_start, cross_block_trail)
            .otherwise(parent_trail.withField("depth", parent_trail["depth"] + 1))
        )
        return concat(trails, array(trail))

    return (
        visits.groupBy(
            *SESSION_KEY, period_index(col("visit_num") - 1, length).alias("block")
        )
        .agg(sort_array(collect_list(struct("visit_num", "parent"))).alias("visit"))
        .withColumn(
            "trail",
            aggregate("visit", array().cast(f"array<{_TRAIL_SCHEMA}>"), append_trail),
        )
        .select(*SESSION_KEY, inline(arrays_zip("visit", "trail")))
        .select(*SESSION_KEY, "visit.*", "trail")
    )


def resolve_roots_across_blocks(visits: DataFrame) -> DataFrame:
    """Resolve cross-block trails by pointer doubling over the ancestors they reference."""
    is_unresolved = ~col("trail.is_root")
    ancestor_keys = visits.filter(is_unresolved).select(
        *SESSION_KEY, col("trail.ancestor").alias("visit_num")
    )
    # Only the few sessions longer than a block have unresolved trails; avoid shuffling the rest.
    long_sessions = stage(ancestor_keys.select(*SESSION_KEY).distinct())
    candidates = visits.join(long_sessions, SESSION_KEY, "semi")
    checkpoint = RollingStage()
    ancestors = checkpoint(
        candidates.join(ancestor_keys.distinct(), [*SESSION_KEY, "visit_num"], "semi")
    )
    while not ancestors.filter(is_unresolved).isEmpty():
        ancestors = checkpoint(_extend_trails(ancestors, ancestors))
    return _extend_trails(visits, ancestors)


def _extend_trails(visits: DataFrame, ancestors: DataFrame) -> DataFrame:
    ancestor_trails = ancestors.select(*SESSION_KEY, "visit_num", "trail").toDF(
        *SESSION_KEY, "end", "rest"
    )
    merged_trail = col("rest").withField(
        "depth", col("rest.depth") + col("trail.depth")
    )
    extended = (
        visits.filter(~col("trail.is_root"))
        .withColumn("end", col("trail.ancestor"))
        .join(ancestor_trails, [*SESSION_KEY, "end"])
        .withColumn("trail", merged_trail)
    )
    return visits.filter("trail.is_root").unionByName(extended.select(*visits.columns))
