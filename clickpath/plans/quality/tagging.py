"""Profiling of tracking data: event parameters, URLs and derived page types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    posexplode,
    transform,
    when,
)

from clickpath.functions import urls
from clickpath.functions.params import VALUE_FIELDS, has_duplicate_keys
from clickpath.plans.common import load_events
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_export


def param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and value types per event name and parameter key."""
    key, index = col("entry.key"), col("index")
    # For events with duplicate keys, keep the full array on each row to avoid a shuffle by event.
    sibling_params = when(has_duplicate_keys(), col("event_params"))
    key_positions = array_compact(
        transform(
            "siblings", lambda p, i: when(p.isNotNull() & p["key"].eqNullSafe(key), i)
        )
    )
    entries = (
        read_export(spark, data_dir)
        .select(
            "event_name", "shard_date", "event_params", sibling_params.alias("siblings")
        )
        .select("*", posexplode("event_params").alias("index", "entry"))
        .filter(col("entry").isNotNull())
    )
    occurrence = coalesce(array_position(key_positions, index), lit(1))
    values = {name: col(f"entry.value.{name}") for name in VALUE_FIELDS}
    is_empty = least(*(value.isNull() for value in values.values()))
    return (
        entries.withColumn("occurrence", occurrence)
        .groupBy("event_name", key.alias("param_key"))
        .agg(
            count("*").alias("entries"),
            count_if(col("occurrence") == 1).alias("events"),
            count_if(col("occurrence") == 2).alias("events_repeating"),
            *(count(value).alias(f"{name}s") for name, value in values.items()),
            count_if(is_empty).alias("empty_values"),
            F.min("shard_date").alias("first_shard_date"),
            F.max("shard_date").alias("last_shard_date"),
        )
    )


def url_cleaning(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Map each raw page and referrer URL to its cleaned form and variant id, with usage counts."""
    url, role = col("url"), col("role")
    url_occurrences = load_events(spark, data_dir, shop).select(
        posexplode(array("page_location", "page_referrer")).alias("role", "url")
    )
    return (
        url_occurrences.filter(url.isNotNull())
        .groupBy(url)
        .agg(
            urls.clean_url(url).alias("clean_url"),
            urls.variant_id(url).alias("variant_id"),
            count_if(role == 0).alias("as_location"),
            count_if(role == 1).alias("as_referrer"),
        )
    )


def page_type_after_cleaning(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Compare page types of raw and cleaned URLs to find misclassification due to query strings."""
    raw_url = col("page_location")
    clean_url = col("clean_url")
    raw_url_counts = load_events(spark, data_dir, shop).groupBy(raw_url).count()
    return (
        raw_url_counts.withColumn("clean_url", urls.clean_url(raw_url))
        .groupBy(
            urls.page_type(raw_url, shop).alias("raw_page_type"),
            urls.page_type(clean_url, shop).alias("clean_page_type"),
        )
        .agg(
            F.sum("count").alias("events"),
            count(raw_url).alias("raw_urls"),
            count_distinct(clean_url).alias("clean_urls"),
        )
    )
