"""The nightly run: output tables, incremental processing and failure recovery."""

from __future__ import annotations

from datetime import date

import pytest

from clickpath import schemas, sql
from clickpath.functions.times import DAY
from clickpath.plans import demo, traffic, upkeep
from clickpath.plans.upkeep import nightly
from clickpath.sources.tables import Table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    simulate_daily_runs,
)
from tests.made_up import NOON, event, make_edge_case_tables, write_file
from tests.stops import stopping_at_commit

PAGE_TABLES = ["all_pages", "events_mapped", "unique_pages"]
TABLES = ["events_all", *PAGE_TABLES, "session_details", "user_details"]


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes the shard for a day in March and returns the export path."""

    def write_shard(day: int, rows, schema=schemas.SHARD) -> str:
        write_file(
            tmp_path / "export" / f"events_202503{day:02d}" / "part.parquet",
            rows,
            schema,
        )
        return str(tmp_path / "export")

    return write_shard


def folders(spark, out) -> dict[str, set]:
    return {name: set(Table(spark, f"{out}/{name}").folders) for name in TABLES}


def test_three_nightly_runs_match_reference_after_interruption(
    spark, odd_data, inputs, out
):
    with stopping_at_commit(10):
        demo.nightly_run(spark, odd_data, out)
    demo.nightly_run(spark, odd_data, out)
    stored = {
        name: Table(spark, f"{out}/{name}").read().drop("session_bucket")
        for name in TABLES
    }
    export_rows = make_edge_case_tables(seed=1)["ga4_events"]
    eligible_data = inputs(
        ga4_events=[row for row in export_rows if row["shard_date"] < demo.LAST_RUN]
    )
    assert_matches_sql(
        stored["events_all"].drop(*schemas.NESTED_COLUMNS, "shard_date"),
        "events_all",
        eligible_data,
    )
    for name in PAGE_TABLES:
        assert_matches_sql(stored[name], name, eligible_data)

    first_run, *_, last_run = demo.LAST_NIGHTS
    expected = simulate_daily_runs(odd_data, first_run, last_run, as_delivered=True)
    assert_same_rows(stored["session_details"].collect(), expected)
    connection = connect(eligible_data)
    connection.register("sessions", stored["session_details"].toArrow())
    users_query = f"""
        SELECT touch, flag, user_id, ga_session_id,
            traffic_source, traffic_medium, traffic_name, device_category
        FROM sessions NATURAL JOIN (
            SELECT user_id, min(ga_session_id) AS ga_session_id,
                min(user_first_touch_timestamp) AS touch, max(event = 'first_visit')::INT AS flag
            FROM ({sql.build_statement("events_all")}) GROUP BY ALL)"""
    assert_same_rows(
        stored["user_details"].collect(), connection.sql(users_query).fetchall()
    )


def test_nightly_run_is_incremental_and_idempotent(spark, deliver, out, monkeypatch):
    data = deliver(4, [event()])
    deliver(
        20,
        [
            event(NOON + 16 * DAY, user="new", session=2**24),
            event(NOON + DAY, user="late"),
        ],
    )
    monkeypatch.setattr(nightly, "today", lambda: date(2025, 3, 20))
    assert upkeep.nightly_run(spark, data, out).count() == 1
    folders_before = folders(spark, out)

    deliver(4, [], {"never_read_again": "int"})
    deliver(19, [event()], {"event_name": "string"})
    with pytest.raises(schemas.SchemaError, match="events_20250319"):
        upkeep.nightly_run(spark, data, out, run_date=date(2025, 3, 21))
    assert folders(spark, out) == folders_before

    run_kwargs = {"run_date": date(2025, 3, 21), "first_shard": date(2025, 3, 20)}
    result_df = upkeep.nightly_run(spark, data, out, **run_kwargs)
    actual_df = result_df.select(
        "user_id", "page_visits", "session_with_purchase", "in_user_table"
    )
    expected = [("u", 1, 0, True), ("new", 1, 0, True), ("late", 1, None, False)]
    assert_same_rows(actual_df.collect(), expected)
    folders_after = folders(spark, out)
    assert all(folders_before[name] < folders_after[name] for name in TABLES)
    upkeep.nightly_run(spark, data, out, **run_kwargs)
    assert folders(spark, out) == folders_after

    report_df = traffic.user_acquisition_report(spark, out, first_day=date(2025, 3, 20))
    assert report_df.select("users", "sessions", "page_visits").collect() == [(1, 1, 1)]
