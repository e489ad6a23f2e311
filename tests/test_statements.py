"""Check that each job with a SQL statement matches its columns, types and rows exactly.

Jobs without one must return no rows for empty tables, and the same rows with and without slicing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from clickpath import sql
from clickpath.operators.ordering import MAX_GROUP_ROWS_SETTING, SlicedGroups
from tests.compare import DEMO_JOBS, assert_matches_sql, assert_same_rows

JOBS_WITH_SQL = [name for name in DEMO_JOBS if sql.has_statement(name)]

# One job per step that sorts within a key, with a threshold low enough to trigger group slicing.
HOT_KEY_THRESHOLDS = {
    "events_all": 40,
    "events_mapped": 60,
    "new_sessions": 60,
    "midnight_session_audit": 60,
    "robot_visitors": 60,
    "session_checks": 4,
    "session_id_repair": 60,
    "frequent_page_sequences": 60,
    "landing_page_performance": 4,
    "missing_page_views": 60,
    "time_on_page": 60,
    "top_session_paths": 60,
    "peak_concurrent_sessions": 40,
    "buyer_value_scores": 4,
    "cart_abandonment": 30,
    "multi_touch_attribution": 10,
    "purchase_funnel": 30,
    "site_search_terms": 8,
    "navigation_trees": 60,
    "markov_attribution": 4,
    "approx_audience_overlap": 2,
    "product_recommendations": 2,
    "unusual_sessions": 10,
    "stream_cart_to_purchase": 30,
}

CASES = [
    *((data, name) for data in ("supplied", "odd") for name in JOBS_WITH_SQL),
    *(("hot", name) for name in HOT_KEY_THRESHOLDS),
    *(("empty", name) for name in DEMO_JOBS),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_data, odd_data, empty_data):
    """Run the selected cases concurrently, since query planning dominates small jobs' runtime."""
    data_dirs = {
        "supplied": small_data,
        "odd": odd_data,
        "hot": odd_data,
        "empty": empty_data,
    }

    sliced_sessions = []
    original_slice = SlicedGroups.of

    def record_slicing(rows, keys, order):
        sliced_sessions.append(rows.sparkSession)
        return original_slice(rows, keys, order)

    def run_case(data: str, name: str) -> None:
        session = spark.newSession()
        if data == "hot":
            session.conf.set(MAX_GROUP_ROWS_SETTING, str(HOT_KEY_THRESHOLDS[name]))
        result_df = DEMO_JOBS[name](session, data_dirs[data])
        assert (session in sliced_sessions) == (data == "hot")
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result_df, name, data_dirs[data])
        elif data == "hot":
            assert_same_rows(
                result_df.collect(), DEMO_JOBS[name](spark, odd_data).collect()
            )
        else:
            assert result_df.collect() == []

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    with mock.patch.object(SlicedGroups, "of", record_slicing):
        pool = ThreadPoolExecutor(4)
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_its_statement(outcomes, data, name):
    outcomes[data, name].result()
