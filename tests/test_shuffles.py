"""Check that jobs minimize shuffles of full export rows, which are large. Events are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from clickpath.functions.times import DAY
from clickpath.plans import demo
from clickpath.plans.graphs.navigation import resolve_roots_across_blocks
from clickpath.session import settings_applied
from clickpath.sources.scratch import stage
from tests.compare import (
    DEMO_JOBS,
    assert_matches_sql,
    assert_same_rows,
    simulate_daily_runs,
)
from tests.made_up import NOON, event, make_stored_session


@pytest.fixture
def shuffles(spark, inputs, capsys):
    """Return a job runner that reports the columns of each shuffle in each table's first write."""
    shuffles_by_table = {}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        table_match = re.search(r"(\w+)/data/write=", path)
        shuffles_by_table.setdefault(
            table_match and table_match[1],
            [re.findall(r"(\w+)#", columns) for columns in exchange_inputs],
        )
        original_write(writer, path)

    def run_job(name: str, **tables) -> dict:
        data = inputs(
            ga4_events=[event(NOON + n, user=f"u{n}") for n in range(3)], **tables
        )
        with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
            DEMO_JOBS[name](spark, data)
        return shuffles_by_table

    return run_job


def test_first_nightly_run_shuffles_no_shards_and_each_table_once(shuffles):
    shuffles_by_table = shuffles("nightly_run")
    assert shuffles_by_table[None] == []
    tables = ["events_all", "all_pages", "events_mapped", "unique_pages"]
    assert [len(shuffles_by_table[name]) for name in tables] == [1, 1, 1, 1]


@pytest.mark.parametrize("name", ["build_all_models", "user_acquisition_report"])
def test_event_params_are_shuffled_without_extracted_columns(shuffles, name):
    (shuffled_columns,) = shuffles(name)["events_all"]
    assert "event_params" in shuffled_columns and not {
        "page_location",
        "page_title",
    } & set(shuffled_columns)


@pytest.mark.parametrize("name", ["build_all_models", "user_acquisition_report"])
def test_models_shuffle_packed_events_and_each_page_table_once(shuffles, name):
    shuffles_by_table = shuffles(name)
    assert "_verbatim" in shuffles_by_table["events_all"][0]
    assert [
        len(shuffles_by_table[t])
        for t in ("all_pages", "events_mapped", "unique_pages")
    ] == [1, 1, 1]


def test_model_shuffles_order_stable_columns_before_volatile_columns(shuffles):
    shuffles_by_table = shuffles("user_acquisition_report")
    (event_columns,), (page_columns,), (mapped_columns,) = (
        shuffles_by_table[t] for t in ("events_all", "all_pages", "events_mapped")
    )
    assert (
        event_columns.index("geo")
        < event_columns.index("event")
        < event_columns.index("event_params")
    )
    assert all(
        columns.index("page_location") < columns.index("event")
        for columns in (page_columns, mapped_columns)
    )


def test_large_history_adds_no_shuffle_of_new_sessions(spark, shuffles):
    history = [
        make_stored_session(f"u{n}", n, NOON - 30 * DAY + n) for n in range(20_000)
    ]
    history.append(make_stored_session("u0", start=NOON - DAY))
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        shuffles_by_table = shuffles("user_acquisition_report", stored_sessions=history)
    assert (
        sum(
            "landing_page" in columns
            for columns in shuffles_by_table["session_details"]
        )
        == 1
    )


@pytest.fixture
def hot_visitor(inputs, max_group_rows):
    """Create an export in which one of several visitors is a hot key that gets sliced."""
    max_group_rows(8)
    users = ["robot"] * 12 + ["a", "b"] * 4
    events = [
        event(NOON + n, user=user, page=f"/{n % 4}") for n, user in enumerate(users)
    ]
    return inputs(ga4_events=events)


def test_sliced_events_are_staged_compacted_and_sorted_by_visitor(spark, hot_visitor):
    staged_files = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, path):
        original_write(writer, path)
        if "_verbatim" in writer._df.columns:
            files = Path(path.removeprefix("file:")).glob("*.parquet")
            staged_files.extend(
                (file.name, pq.read_table(file).to_pydict()) for file in files
            )

    with mock.patch.object(DataFrameWriter, "parquet", write_and_capture):
        result = demo.user_acquisition_report(spark, hot_visitor)
    assert all(name.endswith(".zstd.parquet") for name, _ in staged_files)
    _, events = staged_files[0]
    assert events["user_id"] == ["a"] * 4 + ["b"] * 4 + ["robot"] * 12
    assert not any("page_location" in text for text in events["event_params"])
    assert_matches_sql(result, "user_acquisition_report", hot_visitor)


@pytest.fixture
def regrouped(capsys):
    """Collect the grouping keys used after the union of sliced and unsliced visitors."""
    grouping_keys = set()
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        downstream_plan, _, upstream_plan = capsys.readouterr().out.partition("Union")
        if "Window" in upstream_plan:
            grouping_keys.update(
                re.findall(
                    r"(\w+)#", " ".join(re.findall(r"keys?=\[(.*?)\]", downstream_plan))
                )
            )
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        yield grouping_keys


def test_daily_runs_are_aggregated_within_visitor_sort_tasks(
    spark, hot_visitor, regrouped
):
    result = demo.sessions_backfill(spark, hot_visitor)
    assert "ga_session_id" not in regrouped
    assert_same_rows(
        result.collect(),
        simulate_daily_runs(hot_visitor, demo.FIRST_RUN, demo.LAST_RUN),
    )


def test_page_transitions_are_counted_within_visitor_sort_tasks(
    spark, hot_visitor, regrouped
):
    result = DEMO_JOBS["page_transitions"](spark, hot_visitor)
    assert regrouped == {"from_page", "to_page"}
    assert_matches_sql(result, "page_transitions", hot_visitor)


def test_roots_are_resolved_without_shuffling_short_sessions(spark, capsys):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    # One session is a chain of five visits; all others have a single visit.
    visits_df = session.range(1, 20_001).selectExpr(
        "if(id <= 5, 'robot', string(id)) AS user_id",
        "1L AS ga_session_id",
        "if(id <= 5, id, 1L) AS visit_num",
        "struct(greatest(visit_num - 1, 1L) AS ancestor, least(visit_num - 1, 1L) AS depth,"
        " visit_num = 1 AS is_root) AS trail",
    )
    staged_df = stage(visits_df)

    def explain_and_write(writer, path):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        result = resolve_roots_across_blocks(staged_df)
    semi_join_plan = next(plan for plan in plans if "LeftSemi" in plan)
    operators_above_scan = re.findall(
        r"Exchange|BroadcastHashJoin", semi_join_plan.partition("FileScan")[0]
    )
    assert operators_above_scan[-1] == "BroadcastHashJoin"
    assert (
        result.filter("trail.ancestor = 1 AND trail.depth = visit_num - 1").count()
        == 20_000
    )
