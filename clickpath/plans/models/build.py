"""Pipeline that builds all six model tables, each from its materialised upstream tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, count_if, lit

from clickpath.functions.times import today
from clickpath.functions.values import has_session_keys, total
from clickpath.operators.events import build_base_events, reorder_columns_for_shuffle
from clickpath.operators.ordering import apply_by_visitor
from clickpath.operators.pages import map_to_visits, page_path, build_page_visits_by_day
from clickpath.operators.sessions import (
    build_sessions,
    carry_over_columns,
    filter_lookback_sessions,
)
from clickpath.operators.users import build_users
from clickpath.plans.models.events import event_table
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import compute_run_fingerprint, read_export, read_input
from clickpath.sources.scratch import resolve_output_folder, stage, temporary_stages
from clickpath.sources.tables import Table


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    run_date: date | None = None,
) -> DataFrame:
    """Build and write the six model tables, and return row, user and session counts for each.

    A run is fingerprinted by its date, settings and input files. A rerun with the same
    fingerprint skips completed tables; any other run rebuilds them all.
    """
    tables = build_models(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir),
        shop,
        run_date or today(),
    )
    return reduce(
        DataFrame.union,
        (_compute_model_stats(name, table.read()) for name, table in tables),
    )


def build_models(
    spark: SparkSession, data_dir: str, out_dir: str, shop: Shop, run_date: date
) -> Iterator[tuple[str, Table]]:
    """Build the models in dependency order, yielding each as soon as it is published."""
    export = read_export(spark, data_dir)
    stored = read_input(spark, data_dir, "stored_sessions")
    fingerprint = compute_run_fingerprint((run_date, shop), export, stored)
    built: dict[str, DataFrame] = {}

    def prepare_for_shuffle(name: str) -> DataFrame:
        return reorder_columns_for_shuffle(built[name])

    def build_session_details() -> DataFrame:
        incoming = stage(build_sessions(built["events_all"], shop))
        # Stage the lookback days, or Spark plans the joins using the full history's size estimate.
        return carry_over_columns(
            incoming, stage(filter_lookback_sessions(stored, run_date))
        )

    daily_table = partial(Table, partition_by=["date_ist"])
    daily_table_no_rebalance = partial(daily_table, rebalance=False)
    models: list[tuple[str, Callable[..., Table], Callable[[], DataFrame]]] = [
        ("events_all", event_table, lambda: build_base_events(export, shop)),
        (
            "all_pages",
            Table,
            lambda: apply_by_visitor(prepare_for_shuffle("events_all"), page_path),
        ),
        (
            "events_mapped",
            Table,
            lambda: apply_by_visitor(prepare_for_shuffle("all_pages"), map_to_visits),
        ),
        (
            "unique_pages",
            daily_table_no_rebalance,
            lambda: build_page_visits_by_day(built["events_mapped"]),
        ),
        ("session_details", daily_table, build_session_details),
        (
            "user_details",
            Table,
            lambda: build_users(built["events_all"], built["session_details"]),
        ),
    ]
    for name, open_table, build_df in models:
        table = open_table(spark, f"{out_dir}/{name}")
        if table.notes.get("run") != fingerprint:
            with temporary_stages():
                table.overwrite(build_df(), run=fingerprint)
        built[name] = table.read()
        yield name, table


def _compute_model_stats(model_name: str, df: DataFrame) -> DataFrame:
    sessions = df.groupBy(*SESSION_KEY).count()
    return sessions.agg(
        lit(model_name).alias("model"),
        total("count").alias("row_count"),
        count_distinct("user_id").alias("users"),
        count_if(has_session_keys()).alias("sessions"),
    )
