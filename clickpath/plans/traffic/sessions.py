"""Session rollups by geography and device, and daily peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from clickpath.functions.times import day_start, local_date
from clickpath.operators import scans
from clickpath.operators.ordering import Sort, apply_by_key
from clickpath.operators.sessions import sales_aggregates
from clickpath.plans.common import load_sessions
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage

GEO_LEVELS = ["country", "region", "city"]


def device_geo_rollup(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report sessions and sales at every geographic level, overall and per device category.

    ``geo_level`` and ``by_device`` distinguish subtotal nulls from nulls in the data.
    """
    dimensions = [*GEO_LEVELS, "device_category"]
    visitor_totals = (
        load_sessions(spark, data_dir, shop, *dimensions)
        .groupBy("user_id", *dimensions)
        .agg(count("*").alias("sessions"), *sales_aggregates())
    )
    grouping_sets = [
        [*GEO_LEVELS[:depth], *device_cols]
        for depth in range(len(GEO_LEVELS) + 1)
        for device_cols in ([], ["device_category"])
    ]
    level_labels = [when(grouping(level) == 0, level) for level in reversed(GEO_LEVELS)]
    measures = ["sessions", "users", "purchase_sessions", "revenue"]
    return (
        visitor_totals.groupingSets(grouping_sets, *dimensions)
        .agg(
            coalesce(*level_labels, lit("all")).alias("geo_level"),
            (grouping("device_category") == 0).alias("by_device"),
            count_distinct("user_id").alias("users"),
            *(F.sum(name).alias(name) for name in measures if name != "users"),
        )
        .select("geo_level", "by_device", *dimensions, *measures)
    )


def peak_concurrent_sessions(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Find each day's peak number of concurrent sessions, and when it was first reached.

    For each day it spans, a session emits +1 at the later of its start and midnight, and -1 one
    microsecond after its end. The running sum within a day is the concurrent session count.
    """
    day = col("date_ist")
    end = col("session_end_ts")
    clipped_start = greatest("session_start_ts", day_start(day, shop))
    increment = struct(clipped_start.alias("ts"), lit(1).alias("change"))
    decrement = struct((end + 1).alias("ts"), lit(-1).alias("change"))
    changes = (
        load_sessions(spark, data_dir, shop)
        .withColumn("date_ist", explode(sequence(day, local_date(end, shop))))
        .select(day, inline(array(increment, decrement)))
    )
    return apply_by_key(stage(changes), "date_ist", _compute_daily_peaks)


def _compute_daily_peaks(changes: DataFrame, sort: Sort) -> DataFrame:
    running_counts = sort(changes, ["date_ist"], ["ts", "change"]).scan(
        now_open=scans.cumulative_agg(scans.SUM, "change")
    )
    peak = F.max(struct("now_open", (-col("ts")).alias("earliness")))
    return running_counts.rows.groupBy("date_ist").agg(
        count_if(col("change") == 1).alias("open_sessions"),
        peak["now_open"].alias("peak_sessions"),
        (-peak["earliness"]).alias("peak_ts"),
    )
