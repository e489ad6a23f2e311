"""Check that larger inputs increase task count rather than task size. All data is synthetic."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from clickpath.operators import ordering, scans
from clickpath.plans import demo
from tests.compare import (
    DEMO_JOBS,
    assert_matches_sql,
    assert_same_rows,
    simulate_daily_runs,
)
from tests.made_up import NOON, event

SORTING_JOBS = [
    "missing_page_views",
    "unique_pages_by_time",
    "unique_pages",
    "events_mapped",
    "new_sessions",
    "session_details",
    "page_visits_incremental",
    "sessions_merge_combined",
    "sessions_backfill",
    "navigation_trees",
    "event_items",
    "all_pages",
    "page_transitions",
]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.clickpath.taskRows", "50")
    return session


def get_max_task_row_count(rows) -> int:
    task_ids_df = rows.select(spark_partition_id().alias("task"))
    return task_ids_df.groupBy("task").count().agg(F.max("count")).first()[0]


def number(rows, sort):
    return sort(rows, ["key"], ["id"]).scan(number=scans.row_number()).rows


@pytest.mark.parametrize("count", [400, 2000])
def test_task_size_stays_bounded_as_row_count_grows(session, count):
    df = session.range(count).withColumn("key", floor(col("id") / 2))
    assert get_max_task_row_count(ordering.apply_by_key(df, "key", number)) <= 100


def test_hot_key_slices_are_distributed_across_tasks(session):
    session.conf.set(ordering.MAX_GROUP_ROWS_SETTING, "150")
    numbered_df = ordering.apply_by_key(
        session.range(1500).withColumn("key", lit("k")), "key", number
    )
    assert get_max_task_row_count(numbered_df.filter("number > 0")) <= 100
    assert numbered_df.filter("number = id + 1").count() == 1500


@pytest.mark.parametrize("name", SORTING_JOBS)
def test_job_sorts_visitors_in_bounded_tasks(session, inputs, name):
    max_task_sizes = []

    def record_task_size(rows, keys, order):
        if not max_task_sizes and "_lane" not in keys:
            max_task_sizes.append(get_max_task_row_count(rows))
        return ordering.OrderedGroups(rows, keys, order)

    events = [
        event(
            NOON + n,
            "view_item",
            f"u{n // 2}",
            page=f"/{n % 3}",
            items=[{"item_id": "1"}],
        )
        for n in range(400)
    ]
    data = inputs(ga4_events=events)
    with mock.patch.object(ordering, "in_whole_groups", record_task_size):
        result = DEMO_JOBS[name](session, data)
    assert max_task_sizes[0] <= 100
    if name == "sessions_backfill":
        assert_same_rows(
            result.collect(), simulate_daily_runs(data, demo.FIRST_RUN, demo.LAST_RUN)
        )
    else:
        assert_matches_sql(result, name, data)


def test_groups_exceeding_task_size_are_sliced_along_with_hot_key(session):
    session.conf.set(ordering.MAX_GROUP_ROWS_SETTING, "300")
    df = session.range(1000).withColumn("key", when(col("id") % 2 == 0, col("id") % 4))
    numbered_df = ordering.apply_by_key(df, "key", number)
    assert get_max_task_row_count(numbered_df.filter("number > 0")) <= 100
    assert (
        numbered_df.filter("number = id div if(key IS NULL, 2, 4) + 1").count() == 1000
    )


@pytest.mark.parametrize("name", ["new_sessions", "event_items"])
def test_event_numbering_does_not_duplicate_fields_in_sort_input(session, inputs, name):
    sort_input_rows = []

    def record_sort_input(rows, keys, order):
        sort_input_rows.extend(map(str, rows.collect()))
        return ordering.OrderedGroups(rows, keys, order)

    events = [
        event(
            NOON,
            "view_item",
            geo={"city": f"Town {9 - n}"},
            items=[{"item_id": str(n)}],
        )
        for n in range(3)
    ]
    data = inputs(ga4_events=events)
    with mock.patch.object(ordering, "in_whole_groups", record_sort_input):
        assert_matches_sql(DEMO_JOBS[name](session, data), name, data)
    assert [row.count("Town") for row in sort_input_rows] == [1, 1, 1]
