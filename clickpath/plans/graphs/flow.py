"""Page graph analyses, with pages as nodes and observed transitions as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from clickpath.operators.graphs import find_shortest_paths, weighted_page_rank
from clickpath.plans.common import load_visits
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage


def page_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    damping: float = 0.85,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Compute each page's PageRank, in-degree and out-degree from page transitions."""
    edges = build_page_edges(load_visits(spark, data_dir, shop))
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("in_pages")
    )
    out_degrees = edges.groupBy(col("source").alias("node")).agg(
        count("target").alias("out_pages")
    )
    return (
        weighted_page_rank(edges, damping, tolerance)
        .join(in_degrees, "node", "left")
        .join(out_degrees, "node")
        .fillna(0, "in_pages")
        .withColumnRenamed("node", "page_location")
    )


def click_depth(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Find each page's shortest-path distance from a home page and its predecessor on that path.

    Both are null for unreachable pages.
    """
    edges = build_page_edges(load_visits(spark, data_dir, shop))
    pages = edges.groupBy(col("source").alias("node")).agg(
        bool_or("is_home").alias("is_home")
    )
    non_exit_edges = edges.filter(col("target").isNotNull())
    paths = find_shortest_paths(non_exit_edges, pages.filter("is_home").select("node"))
    return (
        pages.select("node")
        .join(paths, "node", "left")
        .toDF("page_location", "depth", "via_page")
    )


def build_page_edges(visits: DataFrame) -> DataFrame:
    """Build edges weighted by transition count. ``target`` is null for exits."""
    endpoints = [
        col("page_location").alias("source"),
        col("next_page_location").alias("target"),
    ]
    is_home = bool_or(col("page_type") == "home")
    return stage(
        visits.groupBy(*endpoints).agg(
            count("*").alias("weight"), is_home.alias("is_home")
        )
    )
