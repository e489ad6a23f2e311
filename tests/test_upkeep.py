"""Test loads and upserts for correct results, minimal rewrites and recovery after interruption."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from clickpath import schemas
from clickpath.functions.times import DAY, MINUTE
from clickpath.plans import commerce, demo, quality, traffic, upkeep
from clickpath.plans.upkeep import wide_params
from clickpath.sources.inputs import read_export
from clickpath.sources.shards import list_shards, read_shards, write_shards
from clickpath.sources.tables import Table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    simulate_daily_runs,
)
from tests.made_up import (
    NOON,
    to_epoch_micros,
    event,
    param,
    make_stored_session,
    write_file,
)
from tests.stops import stopping_at_commit


def folders(spark, path: str) -> set[str]:
    return set(Table(spark, path).folders)


def get_rewritten_partitions(
    folders_before: set[str], folders_after: set[str]
) -> set[str]:
    return {folder.partition("/")[2] for folder in folders_before ^ folders_after}


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_daily_upsert_matches_reference_and_is_idempotent(spark, request, data, out):
    data = request.getfixturevalue(data)
    run_date = date(2025, 3, 6)
    result = demo.sessions_daily_upsert(spark, data, out)
    assert result.dtypes == list(schemas.SESSIONS.items())
    assert_same_rows(result.collect(), simulate_daily_runs(data, run_date, run_date))
    folders_before = folders(spark, f"{out}/sessions")
    demo.sessions_daily_upsert(spark, data, out)
    assert folders(spark, f"{out}/sessions") == folders_before


def test_backfill_matches_daily_runs(spark, small_data):
    expected = simulate_daily_runs(small_data, date(2025, 3, 4), date(2025, 3, 31))
    assert_same_rows(demo.sessions_backfill(spark, small_data).collect(), expected)


def test_interrupted_backfill_resumes_after_last_committed_run(spark, odd_data, out):
    with stopping_at_commit(4):
        upkeep.sessions_backfill(
            spark, odd_data, out, first_run=demo.FIRST_RUN, runs_per_commit=1
        )
    assert Table(spark, f"{out}/sessions").notes["last_run_date"] == "2025-03-05"
    expected = simulate_daily_runs(odd_data, date(2025, 3, 4), date(2025, 3, 31))
    assert_same_rows(demo.sessions_backfill(spark, odd_data, out).collect(), expected)


def test_backfill_fills_gap_before_later_daily_run(spark, inputs, out):
    data = inputs(ga4_events=[event(NOON)])
    assert upkeep.sessions_daily_upsert(
        spark, data, out, run_date=date(2025, 3, 31)
    ).isEmpty()
    assert demo.sessions_backfill(spark, data, out).count() == 1


def test_completed_backfill_ingests_late_shard(spark, tmp_path, out):
    def add_shard_and_backfill(shard, user):
        write_file(
            tmp_path / "in" / shard / "part.parquet", [event(user=user)], schemas.SHARD
        )
        return demo.sessions_backfill(spark, str(tmp_path / "in"), out).count()

    with pytest.warns(UserWarning, match="stored_sessions"):
        assert add_shard_and_backfill("events_20250304", "punctual") == 1
    assert add_shard_and_backfill("events_20250320", "late") == 2
    version = Table(spark, f"{out}/sessions").version
    demo.sessions_backfill(spark, str(tmp_path / "in"), out)
    assert Table(spark, f"{out}/sessions").version == version


def test_users_incremental_skips_loaded_shards(spark, inputs, out):
    upkeep.users_incremental(spark, inputs(ga4_events=[event()]), out)
    updated_data = inputs(
        ga4_events=[event(user="in a loaded shard"), event(NOON + DAY, user="new")]
    )
    users = upkeep.users_incremental(spark, updated_data, out).collect()
    assert {row.user_id for row in users} == {"u", "new"}


def test_late_shard_renumbers_combined_sessions_for_affected_day(spark, inputs, out):
    late_event = event(NOON - MINUTE, session=0, shard_date=date(2025, 3, 9))
    upkeep.sessions_merge_combined(spark, inputs(ga4_events=[event()]), out)
    data = inputs(ga4_events=[event(), late_event])
    merged_df = upkeep.sessions_merge_combined(spark, data, out)
    assert_matches_sql(merged_df, "sessions_merge_combined", data)


@pytest.mark.parametrize(
    ("job", "table"),
    [("sessions_merge_combined", "sessions_combined"), ("users_incremental", "users")],
)
def test_incremental_merge_matches_full_load_and_is_idempotent(
    spark, inputs, out, job, table
):
    initial_events = [event(session=2**22), event(user="other")]
    late_events = [
        event(NOON - DAY, "purchase", session=2**22),
        event(NOON - 40 * DAY, "first_visit"),
    ]
    run_job = getattr(upkeep, job)
    late_data = inputs(ga4_events=late_events)
    run_job(spark, inputs(ga4_events=initial_events), out)
    assert_matches_sql(
        run_job(spark, late_data, out),
        job,
        inputs(ga4_events=initial_events + late_events),
    )
    folders_before = folders(spark, f"{out}/{table}")
    run_job(spark, late_data, out)
    assert folders(spark, f"{out}/{table}") == folders_before


def test_late_row_rewrites_only_its_date_partition(spark, inputs, out):
    initial_events = [event(NOON), event(NOON + DAY)]
    late_event = event(NOON - MINUTE, shard_date=date(2025, 3, 9))
    upkeep.events_incremental_load(spark, inputs(ga4_events=initial_events), out)
    folders_before = folders(spark, f"{out}/events")
    data = inputs(ga4_events=[*initial_events, late_event, late_event])
    with stopping_at_commit(1):
        demo.events_incremental_load(spark, data, out)
    assert_matches_sql(
        demo.events_incremental_load(spark, data, out), "events_all", data
    )
    assert get_rewritten_partitions(
        folders_before, folders(spark, f"{out}/events")
    ) == {"date_ist=2025-03-04"}


def test_late_rows_reorder_other_sessions_of_same_visitor_after_restart(
    spark, inputs, out
):
    midnight = to_epoch_micros("2025-03-05 00:00")
    cross_midnight_events = [
        event(midnight + n * MINUTE, page=page) for n, page in enumerate("aabb", -2)
    ]
    initial_events = [*cross_midnight_events, event(user="other", session=2**22)]
    late_events = [
        event(NOON + n, session=None, shard_date=date(2025, 3, 9)) for n in range(2)
    ]
    upkeep.page_visits_incremental(spark, inputs(ga4_events=initial_events), out)
    folders_before = folders(spark, f"{out}/page_visits")
    data = inputs(ga4_events=initial_events + late_events)
    with stopping_at_commit(2):
        demo.page_visits_incremental(spark, data, out)
    assert_matches_sql(
        demo.page_visits_incremental(spark, data, out), "unique_pages", data
    )
    assert len(folders_before & folders(spark, f"{out}/page_visits")) == 1


def test_export_round_trips_through_shards(spark, odd_data, out):
    export_df = read_export(spark, odd_data)
    write_shards(export_df, out)
    assert_same_rows(
        read_shards(spark, list_shards(spark, out)).collect(), export_df.collect()
    )


def test_reloading_shard_replaces_only_its_rows(spark, tmp_path, out):
    def ingest(batch_name, **shards):
        for name, rows in shards.items():
            write_file(
                tmp_path / batch_name / name / "part.parquet", rows, schemas.SHARD
            )
        counts = upkeep.export_ingest(spark, str(tmp_path / batch_name), out).collect()
        return {
            (row.shard_date.day, row.date_ist.day, row.status): row.row_count
            for row in counts
        }

    invalid_events = [
        event(user="", event_params=None),
        event(event_params=[]),
        event(session="1"),
    ]
    assert ingest(
        "first", events_20250304=[event()], events_20250305=[event(), *invalid_events]
    ) == {
        (4, 4, "accepted"): 1,
        **{
            (5, 4, status): 1
            for status in ("accepted", "no_user", "no_params", "no_session")
        },
    }
    counts_after_reload = ingest("second", events_20250305=[event(NOON + DAY)] * 2)
    assert counts_after_reload == {(4, 4, "accepted"): 1, (5, 5, "accepted"): 2}


@pytest.mark.parametrize(
    "layout", [{**schemas.SHARD, "login_id": "bigint"}, {"event_name": "string"}]
)
def test_shard_with_invalid_schema_is_rejected(spark, tmp_path, out, layout):
    write_file(tmp_path / "events_20250304" / "part.parquet", [event()], schemas.SHARD)
    write_file(tmp_path / "events_20250305" / "part.parquet", [event()], layout)
    with pytest.raises(schemas.SchemaError, match="events_20250305.*login_id"):
        upkeep.export_ingest(spark, str(tmp_path), out)
    assert not Table(spark, f"{out}/accepted/ga4_events").exists


def test_daily_row_from_earliest_shard_supersedes_intraday_row(spark, inputs, out):
    daily_events = [
        event(shard_date=date(2025, 3, day), geo={"city": str(day)}) for day in (6, 5)
    ]
    upkeep.intraday_merge(
        spark, inputs(ga4_events=daily_events, ga4_intraday=[event()]), out
    )
    assert read_export(spark, f"{out}/current").select("geo.city").collect() == [("5",)]


def test_stored_export_is_readable_by_downstream_jobs(spark, inputs, out):
    upkeep.export_ingest(
        spark, inputs(ga4_events=[event(), event(), event(user=None)]), out
    )
    upkeep.export_deduplicate(spark, f"{out}/accepted", out)
    activity_df = traffic.user_activity(spark, f"{out}/deduplicated")
    assert activity_df.select("user_id", "events").collect() == [("u", 1)]


def test_sample_keeps_all_events_per_visitor_and_grows_with_rate(spark, small_data):
    summary_sql = """SELECT user_pseudo_id, count(*), min(event_timestamp), max(event_timestamp)
                 FROM ga4_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL"""
    all_visitors = set(connect(small_data).sql(summary_sql).fetchall())

    def sample_visitors(**options):
        return set(
            map(tuple, upkeep.visitor_sample(spark, small_data, **options).collect())
        )

    default_sample = sample_visitors()
    assert (
        abs(len(default_sample) - len(all_visitors) / 10)
        <= 1.5 * math.sqrt(len(all_visitors)) + 1
    )
    assert (
        default_sample
        < sample_visitors(rate=0.3)
        < sample_visitors(rate=1.0)
        == all_visitors
    )
    assert default_sample != sample_visitors(salt="another")


def test_wide_table_schema_evolves_without_data_loss(spark, inputs, out):
    def make_event(day_offset, *params):
        return event(NOON + day_offset * DAY, event_params=list(params))

    initial_events = [make_event(0, param("size", 1), param("Size", "L"))]
    new_events = [
        make_event(
            1, param("size", "big"), param("it's", 0.5), param("it's", 2), param("z", 1)
        )
    ]
    upkeep.params_wide_table(spark, inputs(ga4_events=initial_events), out)
    wide_df = demo.params_wide_table(
        spark, inputs(ga4_events=initial_events + new_events), out
    )

    param_types = {
        name: dtype for name, dtype in wide_df.dtypes if name.startswith("param_")
    }
    assert param_types == {
        "param_size_2": "string",
        "param_size": "bigint",
        "param_it_s_2": "double",
        "param_z": "bigint",
    }
    old_row, new_row = (
        wide_df.orderBy("shard_date").select(*param_types, "other_params").collect()
    )
    assert old_row == ("L", 1, None, None, None)
    assert new_row[:4] == (None, None, 2.0, 1)
    assert [entry["key"] for entry in json.loads(new_row.other_params)] == [
        "size",
        "it's",
        "it's",
    ]


def test_wide_table_adds_column_per_key_or_fails_above_key_limit(
    spark, inputs, out, monkeypatch
):
    params = [param("unset"), *(param(f"k{i}", i) for i in range(520))]
    data = inputs(ga4_events=[event(event_params=params)])
    with monkeypatch.context() as patch, pytest.raises(
        schemas.SchemaError, match="520"
    ):
        patch.setattr(wide_params, "RUNAWAY_KEYS", 520)
        upkeep.params_wide_table(spark, data, out)
    assert not Table(spark, f"{out}/events_wide").exists
    (row,) = upkeep.params_wide_table(spark, data, out).collect()
    assert [row[f"param_k{i}"] for i in range(520)] == list(range(520))
    assert row.param_unset is row.other_params is None


def test_side_output_tables_contain_expected_rows(spark, inputs, out):
    purchases = [
        event(name="purchase", ecommerce={"transaction_id": txn_id})
        for txn_id in ("t", "", None)
    ]
    data = inputs(
        ga4_events=[*purchases, event(name="first_visit", user="new")],
        stored_sessions=[
            make_stored_session(),
            make_stored_session(session=2, purchase_value=1.0),
        ],
    )

    def read_rows(table, *columns):
        return Table(spark, f"{out}/{table}").read().select(*columns).collect()

    commerce.transactions(spark, data, out)
    assert_same_rows(
        read_rows("purchase_quarantine", "transaction_id"), [("",), (None,)]
    )
    demo.new_and_returning_users(spark, data, out)
    assert read_rows("new_users", "user_id") == [("new",)]
    quality.stored_tables_checks(spark, data, out)
    violations = read_rows("stored_table_faults", "check_name", "ga_session_id")
    assert violations == [("value_without_flag", 2)]
