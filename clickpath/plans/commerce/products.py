"""Reports per catalog product and variant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from clickpath.functions.times import SECOND
from clickpath.functions.values import has_session_keys, is_event, is_valid_id, total
from clickpath.plans.common import load_item_lines, load_visits
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_input


def product_performance(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report viewing sessions, cart sessions, orders, units and revenue for every catalog product.

    Duplicate order lines are counted once.
    """
    is_purchase = is_event("purchase")

    def select_dedup_key(order_col: str, session_col: str) -> Column:
        return when(is_purchase, col(order_col)).otherwise(col(session_col))

    # Deduplicate purchases by order line and other events by session.
    # Both share one pair of key columns, so a single scan and groupBy cover both cases.
    activity = (
        load_item_lines(spark, data_dir, shop, "view_item", "add_to_cart", "purchase")
        .filter(
            when(is_purchase, is_valid_id("transaction_id")).otherwise(
                has_session_keys()
            )
        )
        .groupBy(
            "item_id",
            "event",
            select_dedup_key("transaction_id", "user_id").alias("owner"),
            select_dedup_key("item_position", "ga_session_id"),
        )
        .agg(
            F.max("quantity").alias("quantity"), F.max("line_value").alias("line_value")
        )
        .groupBy("item_id")
        .agg(
            count_if(is_event("view_item")).alias("view_sessions"),
            count_if(is_event("add_to_cart")).alias("cart_sessions"),
            count_distinct(when(is_purchase, col("owner"))).alias("orders"),
            total(when(is_purchase, col("quantity"))).alias("units"),
            total(when(is_purchase, col("line_value"))).alias("revenue"),
        )
    )
    products = (
        read_input(spark, data_dir, "product_variants")
        .groupBy("product_id")
        .agg(F.min("product_title").alias("product_title"))
        .withColumn("item_id", col("product_id").cast("string"))
    )
    return products.join(activity, "item_id", "left").drop("item_id").fillna(0)


def variant_page_visits(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Report page visits per variant ID in the URL, and whether the variant is in the catalog."""
    visit_metrics = (
        load_visits(spark, data_dir, shop)
        .filter(col("variant_id").isNotNull())
        .groupBy("variant_id")
        .agg(
            count("*").alias("visits"),
            count_distinct("user_id").alias("users"),
            count_if("has_cart_addition").alias("cart_visits"),
            (avg("time_on_page_micros") / SECOND).alias("mean_seconds"),
        )
    )
    catalog = read_input(spark, data_dir, "product_variants")
    variant_lookup = catalog.withColumn("variant_id", col("variant_id").cast("string"))
    return visit_metrics.join(variant_lookup, "variant_id", "left").select(
        "variant_id",
        col("product_id").isNotNull().alias("in_catalog"),
        "product_id",
        "variant_title",
        "list_price",
        *visit_metrics.columns[1:],
    )
