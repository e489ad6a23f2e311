"""Physical plan properties that job performance depends on."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit

from clickpath import DEFAULT_SHOP
from clickpath.functions.times import DAY, SECOND
from clickpath.operators.filters import build_range_filter
from clickpath.operators.joins import attach
from clickpath.operators.ordering import top_n_per_group
from clickpath.operators.pages import map_to_visits, page_path, page_visits
from clickpath.operators.sessions import (
    build_sessions,
    filter_lookback_sessions,
    session_bucket,
)
from clickpath.plans import demo, journeys, models, quality, traffic, upkeep
from clickpath.plans.common import load_events
from clickpath.plans.models.pages import run_page_steps
from clickpath.plans.upkeep.upserts import with_session_bucket, get_rebuild_days
from clickpath.sources.scratch import stage
from clickpath.sources.tables import Table
from tests.made_up import NOON, event


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_page_pipeline_uses_one_scan_and_one_shuffle(spark, small_data, plan):
    steps = [page_path, map_to_visits, page_visits]
    plan_text = plan(run_page_steps(spark, small_data, DEFAULT_SHOP, *steps))
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 1)
    assert "Join" not in plan_text and "Python" not in plan_text
    assert "PushedFilters: [In(event_name" in plan_text


def test_build_sessions_uses_one_scan_and_one_shuffle(spark, small_data, plan):
    plan_text = plan(
        build_sessions(load_events(spark, small_data, DEFAULT_SHOP), DEFAULT_SHOP)
    )
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 1)
    (read_schema,) = re.findall("ReadSchema: .*", plan_text)
    assert "items" not in read_schema and "operating_system" not in read_schema


def test_time_on_page_uses_one_shuffle_and_one_sort(spark, small_data, plan):
    plan_text = plan(journeys.time_on_page(spark, small_data))
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "Sort"),
    ) == (1, 1)


def test_session_reports_partially_aggregate_before_shuffle(spark, small_data, plan):
    plan_text = plan(traffic.session_type_mapping(spark, small_data))
    assert count_plan_nodes(plan_text, "Window") == 0
    assert plan_text.index("partial_min") < plan_text.index("hashpartitioning")


def test_unused_event_params_column_is_pruned(spark, small_data, plan):
    assert "event_params" not in plan(quality.user_first_visit_cases(spark, small_data))


@pytest.mark.parametrize("job", [traffic.user_activity, models.session_key_events])
def test_string_values_are_pruned_for_numeric_params(spark, small_data, plan, job):
    (read_schema,) = re.findall("ReadSchema: .*", plan(job(spark, small_data)))
    assert "int_value" in read_schema and "string_value" not in read_schema


def test_lookback_filter_prunes_partitions(spark, odd_data, plan):
    plan_text = plan(
        filter_lookback_sessions(models.new_sessions(spark, odd_data), date(2025, 3, 6))
    )
    assert re.search(r"PartitionFilters: .*2025-03-02.*2025-03-03", plan_text)


def test_daily_run_prunes_event_scan_and_key_lookup(spark, inputs, out, plan):
    daily_events = [
        event(NOON + day * DAY, session=NOON // SECOND + day * 86_400)
        for day in range(28)
    ]
    upkeep.export_ingest(spark, inputs(ga4_events=daily_events), out)
    run_date = date(2025, 3, 20)
    events_df = load_events(
        spark, f"{out}/accepted", DEFAULT_SHOP, get_rebuild_days(run_date, run_date)
    )
    assert re.search(r"PartitionFilters: .*2025-03-15.*2025-03-21", plan(events_df))
    assert events_df.count() == 3

    demo.sessions_backfill(spark, inputs(ga4_events=daily_events), out)
    table = Table.open(spark, f"{out}/sessions")
    key_df = with_session_bucket(
        stage(events_df.select("user_id", "ga_session_id").limit(1))
    )
    scanned_files = [
        path for path in table.lookup(key_df).inputFiles() if "/sessions/" in path
    ]
    assert len(scanned_files) == 7 and table.lookup(key_df).count() == 1


def test_outlier_id_does_not_widen_range_filter(spark, plan):
    stored_df = stage(spark.range(0, 10**9, 10**6).toDF("ga_session_id"))
    keys_df = stored_df.filter("ga_session_id = 0 OR ga_session_id >= 950e6")
    filtered_df = stored_df.filter(
        build_range_filter(keys_df, "ga_session_id", session_bucket())
    )
    assert filtered_df.count() == keys_df.count() and "PushedFilters: [Or(" in plan(
        filtered_df
    )


def test_hot_keys_require_three_export_scans(spark, odd_data, max_group_rows, plan):
    scan_counts = []

    def track_scans(action, get_df=lambda df: df):
        def wrapper(self, *args):
            plan_text = plan(get_df(self))
            scan_counts.append(
                len(re.findall("^Location: .*ga4_events", plan_text, re.MULTILINE))
            )
            return action(self, *args)

        return wrapper

    df_class = type(spark.range(0))
    tracked_write = track_scans(DataFrameWriter.parquet, lambda writer: writer._df)
    max_group_rows(60)
    with (
        mock.patch.multiple(
            df_class,
            collect=track_scans(df_class.collect),
            isEmpty=track_scans(df_class.isEmpty),
        ),
        mock.patch.object(DataFrameWriter, "parquet", tracked_write),
    ):
        models.new_sessions(spark, odd_data)
    assert sum(scan_counts) == 3


@pytest.mark.parametrize("partitions", [8, 2500])
def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, plan, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = stage(
        session.range(50_000, numPartitions=8).withColumn("key", least("id", lit(99)))
    )
    joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "SortMergeJoin(skew=true)" in plan(joined_df)


def test_top_n_applies_partial_limit_before_shuffle(spark, plan):
    plan_text = plan(
        top_n_per_group(
            spark.range(100).withColumn("key", col("id") % 2), 10, ["key"], ["id"]
        )
    )
    assert plan_text.index("10, Partial") < plan_text.index("hashpartitioning")
