"""Compare sketch estimates with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from clickpath.functions.times import DAY
from clickpath.plans import sketches
from tests.compare import get_reference_rows
from tests.made_up import NOON, event, write_inputs


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory):
    """Create input with more distinct visitors and pages than the sketches can count exactly."""
    rows = []
    for n in range(45_000):
        session_kwargs = {"user": str(n % 40_000), "session": n}
        items = [
            {"item_category": name} for name in ("tea", "oil", "salt")[: 1 + n % 3]
        ]
        ts = NOON + n % 2 * DAY
        page = f"/{n if n % 3 else math.isqrt(n % 2_000)}"
        rows += [
            event(ts, page=page, **session_kwargs),
            event(ts + n, "view_item", items=items, **session_kwargs),
        ]
    return write_inputs(tmp_path_factory.mktemp("crowded"), ga4_events=rows)


@pytest.fixture(params=["small_data", "odd_data", "crowded_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, data):
    visitors = defaultdict(list)
    for row in get_reference_rows("events_all", data):
        if row["user_id"] is not None:
            visitors[row["date_ist"], row["page_type"]].append(row["user_id"])

    actual = sketches.approx_active_users(spark, data).collect()
    assert sorted(row[:2] for row in actual) == sorted(visitors)
    for day, page_type, event_count, users_1d, users_7d in actual:
        daily_users = [
            set(visitors.get((day - timedelta(days_ago), page_type), ()))
            for days_ago in range(7)
        ]
        assert event_count == len(visitors[day, page_type])
        assert users_1d == pytest.approx(len(daily_users[0]), rel=0.05, abs=2)
        assert users_7d == pytest.approx(len(set.union(*daily_users)), rel=0.05, abs=2)


def test_audience_overlap(spark, data):
    audiences = defaultdict(set)
    for row in get_reference_rows("event_items", data):
        if row["event"] == "view_item" and None not in (
            row["user_id"],
            row["item_category"],
        ):
            audiences[row["item_category"]].add(row["user_id"])

    actual = sketches.approx_audience_overlap(spark, data).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_intersection in actual:
        union = len(audiences[a] | audiences[b])
        intersection = len(audiences[a] & audiences[b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=max(2, 0.05 * union)
        )
        assert 0 <= approx_intersection <= approx_union


def test_time_on_page_quantiles(spark, data):
    durations = defaultdict(list)
    for row in get_reference_rows("time_on_page", data):
        durations[row["page_type"]].append(row["time_on_page_micros"])

    actual = sketches.approx_time_on_page_quantiles(spark, data).collect()
    assert {row.page_type: row.visits for row in actual} == {
        k: len(v) for k, v in durations.items()
    }
    for page_type, visit_count, *estimates in actual:
        sorted_durations = sorted(durations[page_type])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * visit_count))
            max_rank = min(visit_count, math.ceil((quantile + 0.005) * visit_count))
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def test_top_pages(spark, data):
    page_rows = get_reference_rows("all_pages", data)
    views = Counter(
        row["page_location"] for row in page_rows if row["event"] == "page_view"
    )
    del views[None]
    total = views.total()

    actual = sketches.approx_top_pages(spark, data).collect()
    assert {page for page, n in views.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for page, estimate, total_views in actual:
        assert total_views == total and views[page] >= 0.004 * total
        assert abs(estimate - views[page]) <= 0.001 * total
