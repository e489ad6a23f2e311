"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickpath import streaming
from clickpath.functions.times import HOUR, MINUTE, SECOND
from clickpath.sources.inputs import INPUT_SCHEMAS
from clickpath.sources.tables import Table
from clickpath.streaming import feed
from clickpath.streaming.feed import TRIGGER_INTERVAL_SETTING
from tests.compare import assert_matches_sql
from tests.made_up import to_epoch_micros, event, write_file
from tests.stops import stopping_at_commit

# Midnight UTC, the partition boundary of the streaming tables.
BOUNDARY_TS = to_epoch_micros("2025-03-05 05:30")
CATALOG = [{"variant_id": 11, "product_id": 1}]


def purchase(ts, order):
    items = [
        {"item_variant": "11", "price": 2.0, "quantity": 3},
        None,
        {"item_variant": "011"},
    ]
    return event(ts, "purchase", ecommerce={"transaction_id": order}, items=items)


INITIAL_EVENTS = [
    event(BOUNDARY_TS - 30 * MINUTE),
    purchase(BOUNDARY_TS + 30 * MINUTE, "t1"),
    event(BOUNDARY_TS + 5 * HOUR, "add_to_cart"),
    event(BOUNDARY_TS - 200 * HOUR, user="other", session=2**22),
]
# In order: a duplicate, an event that splits a page visit and merges two inactivity sessions,
# an add-to-cart for an already loaded purchase, a purchase for an already loaded add-to-cart,
# a repeated transaction ID, and a session start on the previous day.
LATE_EVENTS = [
    INITIAL_EVENTS[0],
    event(BOUNDARY_TS, page="/b"),
    event(BOUNDARY_TS - 30 * MINUTE, "add_to_cart"),
    purchase(BOUNDARY_TS + 6 * HOUR, "t2"),
    purchase(BOUNDARY_TS + 90 * HOUR, "t1"),
    event(
        BOUNDARY_TS - 7 * HOUR,
        "session_start",
        params={"source": "google", "medium": "cpc"},
    ),
]
# Number of tables each job commits to per micro-batch.
COMMITS = {
    "stream_events_load": 0,
    "stream_deduplicate": 1,
    "stream_traffic_windows": 2,
    "stream_sessions": 1,
    "stream_page_visits": 2,
    "stream_inactivity_sessions": 1,
    "stream_cart_to_purchase": 2,
    "stream_product_revenue": 1,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a file to both stream sources and returns the input directory."""
    write_file(
        tmp_path / "product_variants.parquet",
        CATALOG,
        INPUT_SCHEMAS["product_variants"],
    )

    def add_source_file(name, rows):
        for table in ("ga4_events", "ga4_intraday"):
            temp_file = tmp_path / f"{table}.parquet" / "_draft"
            write_file(temp_file, rows)
            temp_file.rename(temp_file.with_name(f"{name}.parquet"))
        return str(tmp_path)

    return add_source_file


@pytest.mark.parametrize("name", streaming.__all__)
def test_late_rows_are_counted_exactly_once_after_restart_and_batch_replay(
    spark, inputs, deliver, tmp_path, out, name
):
    job = getattr(streaming, name)
    job(spark, deliver("first", INITIAL_EVENTS), out)
    data = deliver("late", LATE_EVENTS)
    if COMMITS[name]:
        with stopping_at_commit(COMMITS[name]):
            job(spark, data, out)
    job(spark, data, out)
    # Simulate a failure after the batch is published but before Spark commits the checkpoint.
    for commit_file in (tmp_path / "out" / name / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()

    full_data = inputs(
        ga4_events=INITIAL_EVENTS + LATE_EVENTS,
        ga4_intraday=INITIAL_EVENTS + LATE_EVENTS,
        product_variants=CATALOG,
    )
    assert_matches_sql(job(spark, data, out), name, full_data)


@pytest.mark.parametrize("name", ["stream_sessions", "stream_inactivity_sessions"])
def test_batch_does_not_rewrite_older_partitions(spark, deliver, out, name):
    def run_and_list_folders(data):
        getattr(streaming, name)(spark, data, out)
        return set(Table(spark, f"{out}/{name}/sessions").folders)

    assert (
        len(
            run_and_list_folders(deliver("first", INITIAL_EVENTS))
            & run_and_list_folders(deliver("late", LATE_EVENTS))
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_sessions", "sessions"),
        ("stream_page_visits", "page_visits"),
        ("stream_inactivity_sessions", "sessions"),
        ("stream_cart_to_purchase", "cart_outcomes"),
        ("stream_traffic_windows", "windows"),
    ],
)
def test_single_late_row_rewrites_few_partitions_of_high_volume_day(
    spark, inputs, deliver, out, monkeypatch, name, table
):
    monkeypatch.setattr(feed, "MAX_PARTITION_ROWS", 20)
    timestamps = range(BOUNDARY_TS, BOUNDARY_TS + 24 * HOUR, 3 * MINUTE)
    events = [
        event(ts, "add_to_cart", user=str(ts), session=ts // SECOND)
        for ts in timestamps
    ]
    late_event = {
        **events[119],
        "event_name": "purchase",
        "event_timestamp": timestamps[125],
    }
    job = getattr(streaming, name)
    path = f"{out}/{name}/{table}"
    job(spark, deliver("first", events), out)
    folders_before = set(Table(spark, path).folders)
    result = job(spark, deliver("late", [late_event]), out)
    assert (
        len(folders_before) >= 24
        and len(folders_before - set(Table(spark, path).folders)) <= 2
    )
    assert_matches_sql(
        result,
        name,
        inputs(ga4_events=[*events, late_event], ga4_intraday=[*events, late_event]),
    )


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, deliver, out
):
    session = spark.newSession()
    session.conf.set(TRIGGER_INTERVAL_SETTING, "100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_deduplicate, session, deliver("first", INITIAL_EVENTS), out
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            deliver("late", LATE_EVENTS)
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result().count() == len(INITIAL_EVENTS + LATE_EVENTS) - 1


def test_single_file_is_read_in_multiple_batches(spark, small_data, out):
    streaming.stream_deduplicate(spark, small_data, out, batches=2)
    assert Table(spark, f"{out}/stream_deduplicate/events").notes == {"batch": 1}
