"""Tests for job inputs: shard directories, date ranges, materialized models and invalid schemas."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from clickpath import schemas
from clickpath.functions.times import DAY, DateRange, to_date_ranges
from clickpath.plans import demo, models, traffic
from clickpath.plans.common import DAYS_SETTING
from clickpath.sources.inputs import SHARDS_SETTING, read_export
from clickpath.sources.shards import write_shards
from clickpath.sources.tables import Table
from tests.compare import DEMO_JOBS, assert_matches_sql
from tests.made_up import NOON, event, write_file


def test_parses_date_ranges_and_merges_consecutive_dates():
    first = date(2025, 3, 1)
    second = date(2025, 3, 2)
    later = date(2025, 3, 9)
    range_specs = ["", "2025-03-01", "2025-03-01..", "..2025-03-02"]
    expected = [
        DateRange(),
        DateRange(first, first),
        DateRange(first),
        DateRange(None, second),
    ]
    assert list(map(DateRange.parse, range_specs)) == expected
    assert to_date_ranges([later, second, first]) == [
        DateRange(first, second),
        DateRange(later, later),
    ]


def test_models_read_all_shards(spark, small_data, out):
    write_shards(read_export(spark, small_data), out)
    assert_matches_sql(models.events_all(spark, out), "events_all", small_data)


@pytest.mark.parametrize(
    ("setting", "users"), [(SHARDS_SETTING, "bc"), (DAYS_SETTING, "cd")]
)
def test_date_range_filters_by_shard_or_event_date(spark, inputs, out, setting, users):
    days_by_user = {"a": (0, 4), "b": (0, 5), "c": (1, 5), "d": (1, 6)}
    data_dir = inputs(
        ga4_events=[
            event(
                NOON + day_offset * DAY, user=user, shard_date=date(2025, 3, shard_day)
            )
            for user, (day_offset, shard_day) in days_by_user.items()
        ]
    )
    write_shards(read_export(spark, data_dir), out)
    session = spark.newSession()
    session.conf.set(setting, "2025-03-05")
    for input_dir in (data_dir, out):
        activity_rows = traffic.user_activity(session, input_dir).collect()
        assert {row.user_id for row in activity_rows} == set(users)


def test_jobs_run_on_materialized_models_without_export(spark, odd_data, out):
    demo.build_all_models(spark, odd_data, out)
    report_df = traffic.daily_channel_report(spark, out)
    assert all("/events_all/" in path for path in report_df.inputFiles())
    for name in (
        "daily_channel_report",
        "event_details",
        "new_sessions",
        "unique_pages",
    ):
        assert_matches_sql(DEMO_JOBS[name](spark, out), name, odd_data)


@pytest.mark.parametrize("name", ["new_sessions", "all_pages", "user_details"])
def test_missing_export_column_raises_and_leaves_table_unchanged(
    spark, inputs, out, name
):
    data_dir = inputs(ga4_events=[event()])
    DEMO_JOBS[name](spark, data_dir, out)
    schema = {
        column: data_type
        for column, data_type in schemas.EXPORT.items()
        if column != "user_pseudo_id"
    }
    write_file(Path(data_dir, "ga4_events.parquet"), [event()], schema)
    with pytest.raises(schemas.SchemaError, match="user_pseudo_id is missing"):
        DEMO_JOBS[name](spark, data_dir, out)
    assert Table(spark, f"{out}/{name}").read().count() == 1
