"""Order, checkout and buyer reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from clickpath.functions.urls import checkout_token, clean_url
from clickpath.functions.values import (
    extract_fields,
    to_flag,
    has_session_keys,
    is_event,
    is_valid_id,
    nulls_last_sort_fields,
    total,
)
from clickpath.operators import scans
from clickpath.operators.filters import filter_without_pushdown
from clickpath.operators.joins import attach
from clickpath.operators.ordering import Sort, apply_by_key
from clickpath.operators.sessions import prepare_session_events
from clickpath.plans.common import load_events, load_session_history
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import resolve_output_folder, stage
from clickpath.sources.tables import publish

CHECKOUT_STEPS = ["begin_checkout", "add_shipping_info", "add_payment_info", "purchase"]
MAX_SCORE = 5


def transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the order table, deduplicated by transaction ID.

    Purchases without a valid transaction ID are written to a quarantine table.
    """
    folder = resolve_output_folder(spark, out_dir)
    purchases = stage(extract_purchase_events(load_events(spark, data_dir, shop)))
    publish(
        purchases.filter(~is_valid_id("transaction_id")), folder, "purchase_quarantine"
    )
    return publish(deduplicate_orders(purchases), folder, "transactions", ["date_ist"])


def extract_purchase_events(events: DataFrame) -> DataFrame:
    """Return purchase events with their order totals."""
    purchases = events.filter(is_event("purchase"))
    return purchases.select(*SESSION_KEY, "date_ist", "event_ts", "ecommerce.*")


def deduplicate_orders(purchases: DataFrame) -> DataFrame:
    """Return one row per valid transaction ID, dated by its earliest purchase event."""
    first_event = F.min(
        struct("event_ts", *nulls_last_sort_fields(*SESSION_KEY), "date_ist")
    )
    return (
        purchases.filter(is_valid_id("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            first_event.alias("first"),
            F.max("purchase_revenue").alias("revenue"),
            count("*").alias("reports"),
        )
        .select(
            "transaction_id",
            *extract_fields("first", *SESSION_KEY, "date_ist"),
            col("first.event_ts").alias("purchase_ts"),
            "revenue",
            "reports",
        )
    )


def revenue_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    tolerance: float = 0.005,
) -> DataFrame:
    """Reconcile each purchasing session's revenue with its orders and classify any mismatch.

    The session table keeps only a session's largest purchase, while the order table counts each
    order once, for the session that first reported it. Only purchase events are read.
    """
    purchases = prepare_session_events(load_events(spark, data_dir, shop), shop).filter(
        is_event("purchase")
    )
    staged = stage(
        purchases.select(*SESSION_KEY, "date_ist", "event_ts", "value", "ecommerce.*")
    )
    session_revenue = col("session_revenue")
    order_revenue = col("order_revenue")
    sessions = staged.groupBy(*SESSION_KEY).agg(
        F.max(when(has_session_keys(), col("value"))).alias("session_revenue")
    )
    orders = deduplicate_orders(staged).groupBy(*SESSION_KEY)
    orders = orders.agg(
        count("*").alias("orders"), F.sum("revenue").alias("order_revenue")
    )
    difference = zeroifnull(order_revenue) - zeroifnull(session_revenue)
    status = (
        when(~has_session_keys(), "no_session")
        .when(col("orders").isNull(), "no_order")
        .when(col("orders") > 1, "several_orders")
        .when(session_revenue.isNull() | order_revenue.isNull(), "missing_value")
        .when(F.abs(difference) > tolerance, "differs")
        .otherwise("agrees")
    )
    joined = attach(sessions, orders, SESSION_KEY, "left")
    reconciled = joined.withColumns({"difference": difference, "status": status})
    return reconciled.fillna(0, ["orders", "order_revenue"])


def checkout_progress(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Aggregate events into one row per checkout, with the furthest step reached."""
    url = col("page_location")
    steps = lit(CHECKOUT_STEPS)
    max_step_position = F.max(array_position(steps, col("event"))).cast("int")
    events = load_events(spark, data_dir, shop).withColumn(
        "checkout_token", checkout_token(url)
    )
    return (
        filter_without_pushdown(events, col("checkout_token").isNotNull())
        .groupBy("checkout_token")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count_distinct(clean_url(url)).alias("pages"),
            get(steps, max_step_position - 1).alias("furthest_step"),
        )
    )


def buyer_value_scores(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is a quintile based on the number of buyers with a strictly lower value, so
    ties receive the same score.
    """
    cents = F.round(col("purchase_value") * 100).cast("long")
    buyers = stage(
        load_session_history(spark, data_dir, shop)
        .filter(col("session_with_purchase") == 1)
        .groupBy("user_id")
        .agg(
            F.max("date_ist").alias("last_purchase_date"),
            count("*").alias("purchase_sessions"),
            total(cents).alias("spend_cents"),
        )
    )
    return with_scores(
        buyers,
        recency_score=unix_date("last_purchase_date"),
        frequency_score=col("purchase_sessions"),
        spend_score=col("spend_cents"),
    )


def with_scores(df: DataFrame, **measures: Column) -> DataFrame:
    """Add a score column per measure, collecting only each score's lower bound to the driver."""
    measure_map = map_from_arrays(lit(list(measures)), array(*measures.values()))
    values = df.select(explode(measure_map).alias("measure", "value"))
    bounds = apply_by_key(
        values.groupBy("measure", "value").count(), "measure", _compute_score_bounds
    ).collect()

    def compute_score(name: str, value: Column) -> Column:
        candidates = [
            b.score * to_flag(value >= b.lowest) for b in bounds if b.measure == name
        ]
        return array_max(array(lit(1), *candidates))

    return df.withColumns(
        {name: compute_score(name, value) for name, value in measures.items()}
    )


def _compute_score_bounds(counts: DataFrame, sort: Sort) -> DataFrame:
    ranked = sort(counts, ["measure"], ["value"]).scan(
        so_far=scans.cumulative_agg(scans.SUM, "count"),
        everyone=scans.partition_agg(scans.SUM, "count"),
    )
    score = expr(f"1 + {MAX_SCORE} * (so_far - count) div everyone").alias("score")
    return ranked.rows.groupBy("measure", score).agg(F.min("value").alias("lowest"))
