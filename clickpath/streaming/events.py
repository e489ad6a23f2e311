"""Streaming jobs that ingest, deduplicate and aggregate events from the intraday feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
)

from clickpath import schemas
from clickpath.functions.times import MINUTE, period_index
from clickpath.functions.values import is_event
from clickpath.operators.events import (
    EVENT_KEY_COLUMNS,
    build_typed_events,
    with_event_keys,
)
from clickpath.operators.filters import build_range_filter
from clickpath.operators.joins import semi_join, anti_join
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import resolve_output_folder
from clickpath.streaming.feed import DEFAULT_BATCHES, is_batch_applied, open_feed

# Windows slide by one pane and span PANES_PER_WINDOW panes.
PANE_DURATION = 10 * MINUTE
PANES_PER_WINDOW = 3


def stream_events_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append the intraday feed to a typed event table partitioned by event date.

    The output omits ``event_counter``, which can still change while rows are arriving.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_events_load"
    feed = open_feed(spark, data_dir, "ga4_intraday", folder, batches)
    events = build_typed_events(feed.rows, shop).drop("shard_date")
    path = f"{feed.folder}/events"
    feed.drain(
        events.writeStream.format("parquet")
        .partitionBy("date_ist")
        .option("path", path)
    )
    stored_events = spark.read.schema(events.schema).parquet(path)
    return stored_events.select(*events.columns).drop(*schemas.NESTED_COLUMNS)


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate the intraday feed into a table, regardless of how late duplicates arrive.

    Duplicates share a timestamp, so a micro-batch is checked only against the partitions it affects.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_deduplicate"
    feed = open_feed(spark, data_dir, "ga4_intraday", folder, batches)
    events = with_event_keys(feed.rows, shop)
    events = events.withColumn(
        "period", period_index(col("event_timestamp"), feed.span)
    )
    table = feed.table("events", ["period"]).create(events.schema)

    def append_new_events(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            range_filter = build_range_filter(
                batch_df, "event_timestamp", col("period")
            )
            candidates = table.lookup(
                batch_df.select("period", "event_timestamp")
            ).filter(range_filter)
            existing_keys = candidates.select(*EVENT_KEY_COLUMNS)
            table.append(
                anti_join(batch_df.dropDuplicates(EVENT_KEY_COLUMNS), existing_keys),
                batch=batch_id,
            )

    feed.for_each_batch(events, append_new_events)
    return table.read().select(*EVENT_KEY_COLUMNS, "date_ist")


def stream_traffic_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain exact event, page view, purchase and visitor counts per 30-minute sliding window.

    Each micro-batch is pre-aggregated by visitor and ten-minute pane and appended to a pane table.
    The affected windows are then recomputed from their panes.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_traffic_windows"
    feed = open_feed(spark, data_dir, "ga4_intraday", folder, batches)
    pane = period_index(col("event_ts"), PANE_DURATION).alias("pane")
    events = build_typed_events(feed.rows, shop).select(pane, "user_id", "event")
    panes = feed.table("panes", ["period"])
    windows = feed.table("windows", ["period"])

    def with_period(df: DataFrame, pane_column: str) -> DataFrame:
        return df.withColumn(
            "period", period_index(col(pane_column), feed.span // PANE_DURATION)
        )

    def update_windows(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(panes, batch_id):
            panes.append(with_period(batch_df, "pane"), batch=batch_id)
        if not is_batch_applied(windows, batch_id):
            affected_windows = _assign_windows(
                batch_df.select("pane").distinct()
            ).select("window")
            required_panes = affected_windows.select(
                _explode_pane_range("window", 0, PANES_PER_WINDOW - 1).alias("pane")
            )
            stored_panes = panes.read(
                panes.partitions_of(with_period(required_panes, "pane"))
            )
            counts = _aggregate_windows(
                semi_join(_assign_windows(stored_panes), affected_windows)
            )
            windows.replace(
                with_period(affected_windows, "window"),
                with_period(counts, "window"),
                batch=batch_id,
            )

    windows.create(
        with_period(
            _aggregate_windows(_assign_windows(_aggregate_panes(events))), "window"
        ).schema
    )
    feed.for_each_batch(events, update_windows, condense=_aggregate_panes)
    window_start = (col("window") * PANE_DURATION).alias("window_start_ts")
    return windows.read().select(
        window_start, "events", "page_views", "purchases", "users"
    )


def _aggregate_panes(events: DataFrame) -> DataFrame:
    return events.groupBy("pane", "user_id").agg(
        count("*").alias("events"),
        count_if(is_event("page_view")).alias("page_views"),
        count_if(is_event("purchase")).alias("purchases"),
    )


def _assign_windows(panes: DataFrame) -> DataFrame:
    """Emit each row once per window containing its pane. Windows are keyed by their first pane."""
    return panes.withColumn(
        "window", _explode_pane_range("pane", 1 - PANES_PER_WINDOW, 0)
    )


def _aggregate_windows(df: DataFrame) -> DataFrame:
    return df.groupBy("window").agg(
        *(F.sum(name).alias(name) for name in ("events", "page_views", "purchases")),
        count_distinct("user_id").alias("users"),
    )


def _explode_pane_range(pane_column: str, first: int, last: int) -> Column:
    return explode(sequence(col(pane_column) + first, col(pane_column) + last))
