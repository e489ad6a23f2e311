"""Approximate page metrics in fixed memory, regardless of URL cardinality and visit volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from clickpath.functions.urls import clean_url
from clickpath.functions.values import is_event
from clickpath.plans.common import load_events, load_visits
from clickpath.settings import DEFAULT_SHOP, Shop

QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# With this many counters, the error of an estimated count is below 0.03% of all views.
TRACKED_PAGES = 10_000
_MERGE_GROUPS = 256


def approx_time_on_page_quantiles(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of time on page for each page type."""
    percentiles = percentile_approx(
        "time_on_page_micros", [*QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        load_visits(spark, data_dir, shop)
        .groupBy("page_type")
        .agg(
            count("*").alias("visits"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_top_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    min_share: float = 0.0045,
) -> DataFrame:
    """Find the pages whose estimated share of all page views is at least ``min_share``.

    Frequent-item sketches are shuffled instead of URLs and merged in a two-stage aggregation.
    """
    page = col("page_location")
    views = load_events(spark, data_dir, shop).filter(
        is_event("page_view") & page.isNotNull()
    )
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    top_k = min(TRACKED_PAGES, 2 * math.ceil(1 / min_share))
    merged = (
        views.select(clean_url(page).alias("page"), merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(page, {TRACKED_PAGES})").alias("sketch"),
            count("*").alias("views"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_PAGES})").alias("sketch"),
            F.sum("views").alias("total_views"),
        )
    )
    heavy_hitters = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    pages = merged.select(
        heavy_hitters.alias("page_location", "estimated_views"), "total_views"
    )
    return pages.filter(col("estimated_views") >= min_share * col("total_views"))
