"""Boundary tests for reports, using rows exactly on and one microsecond past each time limit."""

from __future__ import annotations

import pytest

from clickpath.functions.times import HOUR, MINUTE
from clickpath.plans import commerce, quality, traffic
from tests.made_up import NOON, to_epoch_micros, event


def test_attribution_lookback_is_exactly_thirty_days(spark, inputs):
    def make_touchpoint(age_micros, source):
        return event(NOON - age_micros, session=age_micros, params={"source": source})

    order = {"transaction_id": "t", "purchase_revenue": 30.0}
    touchpoints = [
        make_touchpoint(720 * HOUR + 1, "too early"),
        make_touchpoint(720 * HOUR, "oldest"),
        make_touchpoint(168 * HOUR, "mail"),
        make_touchpoint(0, "(direct)"),
        make_touchpoint(-1, "too late"),
    ]
    data = inputs(
        ga4_events=[
            *touchpoints,
            event(NOON, "purchase", session=None, ecommerce=order),
        ]
    )
    actual = commerce.multi_touch_attribution(spark, data).collect()

    weights = {"oldest": 0.5 ** (720 / 168), "mail": 0.5, "(direct)": 1.0}
    assert {(row.model, row.ep_source): row.revenue for row in actual} == pytest.approx(
        {
            ("first", "oldest"): 30,
            ("last", "(direct)"): 30,
            ("last_non_direct", "mail"): 30,
            **{("linear", source): 10 for source in weights},
            **{
                ("time_decay", s): 30 * w / sum(weights.values())
                for s, w in weights.items()
            },
        }
    )


def test_cart_recovery_window_is_exactly_one_week(spark, inputs):
    def make_item_event(name, item, offset=0, session=1):
        return event(NOON + offset, name, session=session, items=[{"item_id": item}])

    purchases = [
        make_item_event("purchase", "a"),
        make_item_event("purchase", "b", 168 * HOUR, session=None),
        make_item_event("purchase", "c", 168 * HOUR + 1),
        make_item_event("purchase", "d", -1),
        make_item_event("purchase", "e", 1, session=2),
        make_item_event("purchase", "e", 2),
    ]
    data = inputs(
        ga4_events=[
            *(make_item_event("add_to_cart", item) for item in "abcde"),
            *purchases,
        ]
    )
    actual = commerce.cart_abandonment(spark, data).collect()
    assert {row.item_id: (row.outcome, row.purchased_ts) for row in actual} == {
        "a": ("same_session", NOON),
        "b": ("recovered", NOON + 168 * HOUR),
        "c": ("abandoned", None),
        "d": ("abandoned", None),
        "e": ("same_session", NOON + 1),
    }


def test_session_id_repair_breaks_ties_by_earlier_event_then_lower_id(spark, inputs):
    neighbours = {
        "tied": [(-30 * MINUTE, 8), (-30 * MINUTE, 7), (30 * MINUTE, 1)],
        "same instant": [(-1, 1), (0, 6), (0, 5)],
        "too far": [(-30 * MINUTE - 1, 1), (30 * MINUTE + 1, 1)],
    }
    rows = [
        event(NOON + offset, user=user, session=session)
        for user, candidates in neighbours.items()
        for offset, session in [*candidates, (0, None)]
    ]
    actual = quality.session_id_repair(spark, inputs(ga4_events=rows)).collect()
    repaired = {row.user_id: row.repaired_session_id for row in actual}
    assert repaired == {"tied": 7, "same instant": 5, "too far": None}


def test_peak_rate_window_excludes_events_exactly_one_minute_apart(spark, inputs):
    def make_burst(user, duration):
        return [
            event(NOON + offset, user=user) for offset in [*range(60), duration]
        ] * 2

    data = inputs(
        ga4_events=make_burst("human", MINUTE) + make_burst("robot", MINUTE - 1)
    )
    actual = quality.robot_visitors(spark, data).collect()
    peak_rates = {row.user_id: (row.peak_per_minute, row.is_robot) for row in actual}
    assert peak_rates == {"human": (60, False), "robot": (61, True)}


def test_session_overlap_includes_endpoints(spark, inputs):
    midnight = to_epoch_micros("2025-03-05 00:00")
    intervals = {1: (-HOUR, 0), 2: (0, HOUR), 3: (HOUR + 1, 2 * HOUR)}
    rows = [
        event(midnight + offset, session=session)
        for session, bounds in intervals.items()
        for offset in bounds
    ]
    data = inputs(ga4_events=rows)

    peaks_df = (
        traffic.peak_concurrent_sessions(spark, data)
        .orderBy("date_ist")
        .drop("date_ist")
    )
    assert peaks_df.collect() == [(1, 1, midnight - HOUR), (3, 2, midnight)]
    overlapping_df = quality.session_checks(spark, data).filter(
        "problem = 'overlaps_session'"
    )
    assert sorted(row.ga_session_id for row in overlapping_df.collect()) == [1, 2]
