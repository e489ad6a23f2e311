"""Streaming jobs for cart conversion and product revenue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from clickpath.functions.times import MINUTE, period_index
from clickpath.functions.values import is_event, is_valid_id, total
from clickpath.operators import scans
from clickpath.operators.joins import semi_join
from clickpath.operators.ordering import Sort, apply_by_visitor, in_whole_groups
from clickpath.sources.inputs import read_input
from clickpath.sources.scratch import resolve_output_folder
from clickpath.streaming.feed import (
    ACTION_COLUMNS,
    DEFAULT_BATCHES,
    is_batch_applied,
    open_feed,
)


def stream_cart_to_purchase(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
    within_minutes: int = 60,
) -> DataFrame:
    """Track whether each add-to-cart event is followed by a purchase within the time limit.

    Add-to-cart and purchase events are partitioned by period. Each micro-batch recomputes the
    outcomes for its visitors in the affected periods, so either event may arrive first.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_cart_to_purchase"
    feed = open_feed(spark, data_dir, "ga4_events", folder, batches, ACTION_COLUMNS)
    within = within_minutes * MINUTE
    event_ts = col("event_ts")
    period = col("period")
    actions = (
        feed.rows.withColumnsRenamed(ACTION_COLUMNS)
        .filter(col("user_id").isNotNull() & is_event("add_to_cart", "purchase"))
        .withColumn("period", period_index(event_ts, feed.span))
    )
    compute_outcomes = partial(match_purchases, within=within)
    history = feed.table("cart_actions", ["period"])
    outcomes = feed.table("cart_outcomes", ["period"])
    outcomes.create(compute_outcomes(actions, in_whole_groups).schema)

    def update_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(history, batch_id):
            history.append(batch_df, batch=batch_id)
        if not is_batch_applied(outcomes, batch_id):
            lookback_periods = explode(
                sequence(period_index(event_ts - within, feed.span), period)
            )
            affected_keys = batch_df.select("user_id", lookback_periods.alias("period"))
            lookahead_periods = explode(
                sequence(period, period + 1 + within // feed.span)
            )
            stored_actions = history.lookup(
                affected_keys.withColumn("period", lookahead_periods)
            )
            updates = semi_join(
                apply_by_visitor(stored_actions, compute_outcomes), affected_keys
            )
            outcomes.replace(affected_keys, updates, batch=batch_id)

    feed.for_each_batch(actions, update_outcomes, condense=lambda df: df.distinct())
    return outcomes.read().drop("period")


def match_purchases(actions: DataFrame, sort: Sort, within: int) -> DataFrame:
    """Match each distinct add-to-cart event to the visitor's next purchase within the time limit."""
    event_ts = col("event_ts")
    timeline = sort(actions.distinct(), ["user_id"], ["event_ts", "event"]).scan(
        next_purchase=scans.backward_fill(when(is_event("purchase"), event_ts))
    )
    purchased_ts = when(col("next_purchase") - event_ts <= within, col("next_purchase"))
    return timeline.rows.filter(is_event("add_to_cart")).select(
        "user_id",
        event_ts.alias("added_ts"),
        purchased_ts.alias("purchased_ts"),
        purchased_ts.isNull().alias("abandoned"),
        "period",
    )


def stream_product_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain running order, unit and revenue totals per product from deduplicated order lines.

    Duplicate orders can arrive at any time, so previously seen lines stay in the on-disk RocksDB
    state store. Lines whose variant is not in the catalog are aggregated under a null product.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_product_revenue"
    columns = ["event_name", "ecommerce", "items"]
    feed = open_feed(spark, data_dir, "ga4_events", folder, batches, columns)
    totals = aggregate_product_totals(
        feed.rows, read_input(spark, data_dir, "product_variants")
    )
    table = feed.table("product_revenue").create(totals.schema)

    def upsert_totals(updates: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            table.replace(updates.select("product_id"), updates, batch=batch_id)

    feed.for_each_batch(totals, upsert_totals, mode="update")
    return table.read()


def aggregate_product_totals(raw_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue per product from a streaming or batch DataFrame.

    Streaming does not support distinct counts, so each order line is exploded into two rows: the
    line itself and an (order, product) marker with a null line. One pass deduplicates both.
    """
    variants = catalog.select(
        col("variant_id").cast("string").alias("variant"), "product_id"
    )
    order_items = raw_events.filter(col("event_name") == "purchase").select(
        "ecommerce.transaction_id", posexplode("items").alias("position", "item")
    )
    line = struct("position", "variant", "item.price", "item.quantity")
    return (
        order_items.filter(is_valid_id("transaction_id") & col("item").isNotNull())
        .withColumn("variant", col("item.item_variant"))
        .join(variants, "variant", "left")
        .select(
            "product_id",
            "transaction_id",
            explode(array(line, lit(None))).alias("line"),
        )
        .dropDuplicates()
        .groupBy("product_id")
        .agg(
            count_if(col("line").isNull()).alias("orders"),
            total("line.quantity").alias("units"),
            total(col("line.price") * col("line.quantity")).alias("revenue"),
        )
    )
