"""Check that all jobs break ties consistently between events with identical sort keys."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickpath.operators.ordering import MAX_GROUP_ROWS_SETTING
from clickpath.operators.sessions import FIRST_EVENT_COLUMNS
from clickpath.operators.users import ACQUISITION_COLUMNS
from clickpath.plans import models
from clickpath.schemas import SESSION_KEY
from clickpath.sources.tables import Table
from tests.compare import DEMO_JOBS
from tests.made_up import NOON, event, write_inputs

# Jobs with a row per session or visitor, and the columns that they share with ``new_sessions``.
DETAIL_COLUMNS_BY_JOB = {
    "session_first_event": FIRST_EVENT_COLUMNS,
    "stream_sessions": FIRST_EVENT_COLUMNS,
    "user_details": ACQUISITION_COLUMNS,
    "users_incremental": ACQUISITION_COLUMNS,
    "new_and_returning_users": ["traffic_source", "device_category"],
}
# Report jobs, and the ``new_sessions`` columns they group by to count sessions.
REPORT_COLUMNS_BY_JOB = {
    "session_type_mapping": ["ep_source", "ep_medium"],
    "daily_channel_report": ["ep_source", "ep_medium", "ep_campaign"],
    "daily_engagement": ["session_type"],
    "landing_page_performance": ["session_type"],
}
OTHER_JOBS = [
    "new_sessions",
    "event_details",
    "event_items",
    "session_attribution_sources",
    "device_geo_rollup",
    "markov_attribution",
]


def make_tied_events() -> list[dict]:
    """Generate sessions that each start with three tied events; a third belong to one visitor."""
    rng = random.Random(0)

    def pick_value() -> str:
        return rng.choice(["a", "b"])

    def make_random_event(session_id: int) -> dict:
        return event(
            NOON + session_id,
            "view_item",
            user=f"u{min(session_id, 40)}",
            session=session_id,
            params={
                "source": pick_value(),
                "medium": rng.choice(["paid", "x"]),
                "campaign": pick_value(),
            },
            device={"category": pick_value(), "browser": pick_value()},
            geo={"country": pick_value(), "region": pick_value(), "city": pick_value()},
            traffic_source={"source": pick_value()},
            collected_traffic_source={"manual_source": pick_value()},
            items=[{"item_id": pick_value()}],
            ecommerce={"transaction_id": pick_value()},
        )

    rows = []
    for session_id in range(60):
        base_event = make_random_event(session_id)
        varied_fields = rng.sample(
            sorted(base_event), rng.choice([2, 4, len(base_event)])
        )
        rows += [
            base_event,
            *(
                {
                    **base_event,
                    **{
                        field: make_random_event(session_id)[field]
                        for field in varied_fields
                    },
                }
                for _ in range(2)
            ),
        ]
    return rows


@pytest.fixture(scope="module", params=[2_000_000, 30], ids=["whole", "sliced"])
def results(request, spark, tmp_path_factory):
    data = write_inputs(tmp_path_factory.mktemp("tied"), ga4_events=make_tied_events())
    session = spark.newSession()
    out = str(tmp_path_factory.mktemp("out"))
    session.conf.set(MAX_GROUP_ROWS_SETTING, str(request.param))

    def run_job(name: str) -> list:
        if name != "events_all":
            return DEMO_JOBS[name](session, data).collect()
        models.events_all(session, data, out)
        return Table(session, f"{out}/events_all").read().collect()

    job_names = [
        "events_all",
        *OTHER_JOBS,
        *DETAIL_COLUMNS_BY_JOB,
        *REPORT_COLUMNS_BY_JOB,
    ]
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(job_names, pool.map(run_job, job_names)))


def count_by_columns(rows, columns, weight_column: str | None = None) -> Counter:
    counts = Counter()
    for row in rows:
        counts[tuple(row[column] for column in columns)] += (
            row[weight_column] if weight_column else 1
        )
    return counts


def test_flat_views_and_sessions_reference_correct_stored_event(results):
    events_by_key = {
        (row.user_id, row.event_counter): row for row in results["events_all"]
    }
    for row in results["event_details"]:
        stored_event = events_by_key[row.user_id, row.event_counter]
        assert (row.device_browser, row.geo_city) == (
            stored_event.device.browser,
            stored_event.geo.city,
        )
    for row in results["event_items"]:
        stored_event = events_by_key[row.user_id, row.event_counter]
        assert row.item_id == stored_event["items"][0].item_id
        assert row.transaction_id == stored_event.ecommerce.transaction_id
    collected_source_by_session = {
        row.ga_session_id: row.source
        for row in results["session_attribution_sources"]
        if row.basis == "collected"
    }
    for row in results["new_sessions"]:
        stored_event = events_by_key[row.user_id, row.event_counter]
        assert row.event_counter % 3 == 1
        assert (row.city, row.traffic_source) == (
            stored_event.geo.city,
            stored_event.traffic_source.source,
        )
        assert (
            collected_source_by_session[row.ga_session_id]
            == stored_event.collected_traffic_source.manual_source
        )


@pytest.mark.parametrize("name", DETAIL_COLUMNS_BY_JOB)
def test_detail_jobs_use_same_first_event_as_new_sessions(results, name):
    columns = [*SESSION_KEY, *DETAIL_COLUMNS_BY_JOB[name]]
    assert (
        Counter()
        < count_by_columns(results[name], columns)
        <= count_by_columns(results["new_sessions"], columns)
    )


@pytest.mark.parametrize("name", REPORT_COLUMNS_BY_JOB)
def test_report_counts_match_new_sessions(results, name):
    columns = REPORT_COLUMNS_BY_JOB[name]
    assert count_by_columns(results[name], columns, "sessions") == count_by_columns(
        results["new_sessions"], columns
    )


def test_device_geo_and_attribution_counts_match_new_sessions(results):
    sessions = results["new_sessions"]
    dimensions = ["device_category", "country", "region", "city"]
    leaf_rows = [
        row
        for row in results["device_geo_rollup"]
        if all(row[column] for column in dimensions)
    ]
    assert count_by_columns(leaf_rows, dimensions, "sessions") == count_by_columns(
        sessions, dimensions
    )
    touch_counts = count_by_columns(
        results["markov_attribution"], ["channel"], "touches"
    )
    assert touch_counts == count_by_columns(sessions, ["ep_medium"])
