"""Check each report against hand-calculated results for two synthetic sessions.

Ann arrives from an ad and buys tea; a duplicate of her purchase event arrives four days later.
Bob searches in a session that spans midnight and is stored twice. Cy has one February purchase.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import pairwise

import pytest

from clickpath import schemas
from clickpath.functions.times import DAY, MINUTE, SECOND
from clickpath.plans import commerce, quality
from tests.compare import DEMO_JOBS, assert_same_rows
from tests.made_up import (
    NOON,
    SITE,
    to_epoch_micros,
    event,
    param,
    make_stored_session,
    write_inputs,
)

TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)
SATURDAY = date(2025, 3, 8)
HOME, TEA, INFO, THANKS, SEARCH, ABOUT = (
    SITE + path
    for path in (
        *(
            "/",
            "/products/tea?variant_id = 11",
            "/checkouts/cn/K/info",
            "/checkouts/cn/K/thanks",
        ),
        *("/search", "/pages/about"),
    )
)
SEARCH_ENGINE_URL = "https://WWW.G.example/x"
GEO = {"country": "IN", "region": "KA", "city": "Mysuru"}
ADVERT = ("google", "cpc", "spring")
UNTAGGED = (None, None, None)
ORDER_ITEMS = [{"item_id": "1", "item_variant": "11", "price": 5.0, "quantity": 2}]


def after_noon(seconds: int) -> int:
    return NOON + seconds * SECOND


def after_midnight(seconds: int) -> int:
    return to_epoch_micros("2025-03-05 00:00") + seconds * SECOND


def make_ann_event(seconds, name, page, params=(), **columns):
    return event(after_noon(seconds), name, "ann", 1, page, params, **columns)


def make_bob_event(seconds, name, page, params=(), **columns):
    return event(after_midnight(seconds), name, "bob", 2, page, params, **columns)


PURCHASE = make_ann_event(
    60,
    "purchase",
    "/checkouts/cn/K/thanks",
    {"value": 10, "engagement_time_msec": 2000},
    items=ORDER_ITEMS,
    ecommerce={"transaction_id": "t1", "purchase_revenue": 10.0},
)
EVENTS = [
    make_ann_event(
        0,
        "first_visit",
        "/",
        dict(
            zip(["source", "medium", "campaign"], ADVERT),
            page_referrer=SEARCH_ENGINE_URL,
        ),
        user_first_touch_timestamp=NOON,
        device={"category": "mobile"},
        geo=GEO,
        traffic_source=dict(zip(["source", "medium", "name"], ADVERT)),
        collected_traffic_source={"manual_source": "limechat"},
    ),
    make_ann_event(
        10,
        "view_item",
        "/products/tea?variant=11",
        {"engagement_time_msec": 500},
        items=ORDER_ITEMS,
    ),
    make_ann_event(
        20, "add_to_cart", "/products/tea?variant=11", {"value": 10}, items=ORDER_ITEMS
    ),
    make_ann_event(30, "begin_checkout", "/checkouts/cn/K/info", {"value": 10}),
    PURCHASE,
    {**PURCHASE, "shard_date": SATURDAY},
    make_bob_event(
        -20,
        "search",
        "/search?q=Tea",
        {"search_term": " Green  TEA ", "page_referrer": HOME},
        device={"category": "desktop"},
        geo=GEO,
    ),
    make_bob_event(
        -10,
        "video_progress",
        "/pages/about?to=search",
        {"video_title": "B", "video_percent": 50},
    ),
    make_bob_event(10, "add_to_cart", "/search", {"value": 3}),
]
STORED_BOB = (5, 1, "bob", 0, "old", None, None, "tablet")
TABLES = {
    "ga4_events": EVENTS,
    "ga4_intraday": EVENTS,
    "stored_sessions": [
        *[make_stored_session("bob", 2, NOON - DAY)] * 2,
        make_stored_session(
            "cy", 9, NOON - 7 * DAY, session_with_purchase=1, purchase_value=4.0
        ),
    ],
    "stored_users": [dict(zip(schemas.USERS, STORED_BOB))],
    "product_variants": [
        dict(zip(schemas.CATALOG, (11, 1, "tea", "Tea", "small", "tea", 5.0))),
        dict(zip(schemas.CATALOG, (21, 2, "oil", "Oil", "big", "oil", 3.0))),
    ],
    "channel_rules": [
        dict(zip(schemas.CHANNEL_RULES, (7, 10, "Google", "cpc", True, "Search ads"))),
        dict(zip(schemas.CHANNEL_RULES, (3, 10, None, "PC", False, "Ads"))),
    ],
}

EXPECTED = {
    "user_details": [
        (NOON, 1, "ann", 1, *ADVERT, "mobile"),
        *[(None, 0, "bob", 2, *UNTAGGED, "desktop")] * 2,
    ],
    "users_incremental": [(NOON, 1, "ann", 1, *ADVERT, "mobile"), STORED_BOB],
    "event_items": [
        (
            TUESDAY,
            "ann",
            1,
            name,
            ts,
            counter,
            1,
            "1",
            None,
            "11",
            None,
            5.0,
            2,
            10.0,
            transaction_id,
        )
        for name, ts, counter, transaction_id in [
            ("view_item", after_noon(10), 2, None),
            ("add_to_cart", after_noon(20), 3, None),
            ("purchase", after_noon(60), 5, "t1"),
            ("purchase", after_noon(60), 6, "t1"),
        ]
    ],
    "session_first_event": [
        ("ann", 1, NOON, "first_visit", HOME, SEARCH_ENGINE_URL, "mobile", None)
        + ("IN", "Mysuru", "KA", *ADVERT, *ADVERT, None),
        (
            "bob",
            2,
            after_midnight(-20),
            "search",
            f"{SEARCH}?q=Tea",
            HOME,
            "desktop",
            None,
        )
        + ("IN", "Mysuru", "KA", *UNTAGGED, *UNTAGGED, None),
    ],
    "session_key_events": [
        ("ann", 1, after_noon(60), 1, 1, 10.0, 1, 10.0, 1, 10.0),
        ("bob", 2, after_midnight(10), 0, 0, None, 1, 3.0, 0, None),
    ],
    "nightly_run": [
        ("ann", 1, 6, 4, HOME, NOON, after_noon(60), 1, True),
        (
            "bob",
            2,
            3,
            2,
            f"{SEARCH}?q=Tea",
            after_midnight(-20),
            after_midnight(10),
            0,
            True,
        ),
    ],
    "late_arrivals": [
        (TUESDAY, 0, 7, 2, 1, False),
        (WEDNESDAY, 0, 1, 1, 0, False),
        (SATURDAY, 4, 1, 1, 1, True),
    ],
    "carry_over_losses": [("bob", 2, "add_to_cart", 3.0)],
    "daily_engagement": [
        (TUESDAY, "paid", 1, 1, 1.0, 2.5),
        (TUESDAY, "organic", 1, 0, 0.0, 0.0),
    ],
    "midnight_session_audit": [("bob", 2, TUESDAY, WEDNESDAY, 3, 2, 3, 3)],
    "page_type_after_cleaning": [
        ("home", "home", 1, 1, 1),
        ("products", "products", 2, 1, 1),
        ("checkouts", "checkouts", 3, 2, 2),
        ("search", "search", 2, 2, 1),
        ("search", "generic_page", 1, 1, 1),
    ],
    "user_first_visit_cases": [
        ("ann", NOON, NOON, 1, "good"),
        ("bob", None, None, 0, "missing_both"),
    ],
    "page_exit_rates": [
        (HOME, 1, 1, 1, 0, 0.0, 10.0, 1),
        (TEA, 1, 1, 0, 0, 0.0, 20.0, 1),
        (INFO, 1, 1, 0, 0, 0.0, 30.0, 1),
        (THANKS, 1, 1, 0, 1, 1.0, 0.0, 1),
        (SEARCH, 2, 1, 1, 1, 0.5, 5.0, 0),
        (ABOUT, 1, 1, 0, 0, 0.0, 20.0, 0),
    ],
    "page_transitions": [
        *((None, page, 1, 1, 0.5) for page in (HOME, SEARCH)),
        *((SEARCH, page, 1, 1, 0.5) for page in (ABOUT, None)),
        *(
            (*transition, 1, 1, 1.0)
            for transition in pairwise([HOME, TEA, INFO, THANKS, None])
        ),
        (ABOUT, SEARCH, 1, 1, 1.0),
    ],
    "landing_page_performance": [
        (HOME, "paid", 1, 0, 0.0, 1, 10.0, 60e6),
        (SEARCH, "organic", 1, 0, 0.0, 0, 0.0, 30e6),
    ],
    "frequent_page_sequences": [
        ("home>products", 2, 1, 0.5, 1),
        ("home>checkouts", 2, 1, 0.5, 1),
        ("products>checkouts", 2, 1, 0.5, 1),
        ("checkouts>checkouts", 2, 1, 0.5, 1),
        ("home>products>checkouts", 3, 1, 0.5, 1),
        ("home>checkouts>checkouts", 3, 1, 0.5, 1),
        ("products>checkouts>checkouts", 3, 1, 0.5, 1),
        ("home>products>checkouts>checkouts", 4, 1, 0.5, 1),
        ("search>search", 2, 1, 0.5, 0),
        ("search>search>search", 3, 1, 0.5, 0),
    ],
    "repeat_page_events": [
        ("home", "first_visit", 1, 0, 1),
        ("products", "view_item", 1, 0, 0),
        ("products", "add_to_cart", 0, 1, 0),
        ("checkouts", "begin_checkout", 1, 0, 0),
        ("checkouts", "purchase", 1, 1, 0),
        ("search", "search", 1, 0, 1),
        ("search", "add_to_cart", 0, 1, 0),
        ("search", "video_progress", 1, 0, 0),
    ],
    "session_channel_by_rules": [("ann", 1, 3, "Ads"), ("bob", 2, None, "organic")],
    "session_attribution_sources": [
        ("ann", 1, "event_params", *ADVERT, "paid"),
        ("ann", 1, "first_touch", *ADVERT, "paid"),
        ("ann", 1, "collected", "limechat", None, None, "Internal channel"),
        ("ann", 1, "last_click", *UNTAGGED, "organic"),
        *(
            ("bob", 2, basis, *UNTAGGED, "organic")
            for basis in ("event_params", "first_touch", "collected", "last_click")
        ),
    ],
    "daily_channel_report": [
        (TUESDAY, "paid", *ADVERT, 1, 1, 1, 1, 1, 10.0, 1.0, 60.0),
        (TUESDAY, "organic", *UNTAGGED, 1, 1, 1, 0, 0, 0.0, 0.0, 30.0),
    ],
    "referrer_hosts": [
        ("www.g.example", 1, 1, 0, 1, 10.0),
        ("demoherbs.example", 1, 1, 1, 0, 0.0),
    ],
    "device_geo_rollup": [
        (
            level,
            bool(device),
            *[*GEO.values()][:depth],
            *UNTAGGED[depth:],
            device,
            *measures,
        )
        for depth, level in enumerate(["all", *GEO])
        for device, *measures in [
            (None, 2, 2, 1, 10.0),
            ("mobile", 1, 1, 1, 10.0),
            ("desktop", 1, 1, 0, 0.0),
        ]
    ],
    "rolling_active_users": [(TUESDAY, 2, 2, 2, 1.0), (WEDNESDAY, 1, 2, 2, 0.5)],
    "weekly_retention": [
        (date(2025, 2, 24), 0, 1, 1, 1, 4.0, 1.0),
        (date(2025, 2, 24), 1, 1, 0, 0, 0.0, 0.0),
        (date(2025, 3, 3), 0, 2, 2, 1, 10.0, 1.0),
    ],
    "user_acquisition_report": [
        (*ADVERT, 1, 1, 0, 1, 1, 4, 10.0, 10.0),
        (*UNTAGGED, 1, 0, 0, 0, 1, 2, 0.0, 0.0),
    ],
    "purchase_funnel": [
        ("paid", 1, "view_item", 1, 1.0, 10.0),
        ("paid", 2, "add_to_cart", 1, 1.0, 10.0),
        ("paid", 3, "begin_checkout", 1, 1.0, 10.0),
        ("paid", 4, "purchase", 1, 1.0, 30.0),
        ("organic", 1, "view_item", 0, 0.0, None),
        ("organic", 2, "add_to_cart", 0, None, None),
        ("organic", 3, "begin_checkout", 0, None, None),
        ("organic", 4, "purchase", 0, None, None),
    ],
    "site_search_terms": [("green tea", 1, 1, 1, 1, 0)],
    "video_engagement": [("B", 1, 1, 0, 50.0)],
    "checkout_progress": [("K", after_noon(30), after_noon(60), 2, "purchase")],
    "buyer_value_scores": [
        ("ann", TUESDAY, 1, 1000, 3, 1, 3),
        ("cy", date(2025, 2, 25), 1, 400, 1, 1, 1),
    ],
    "product_performance": [(1, "Tea", 1, 1, 1, 2, 10.0), (2, "Oil", 0, 0, 0, 0, 0.0)],
    "variant_page_visits": [("11", True, 1, "small", 5.0, 1, 1, 1, 20.0)],
    "stream_cart_to_purchase": [
        ("ann", after_noon(20), after_noon(60), False),
        ("bob", after_midnight(10), None, True),
    ],
    "stream_product_revenue": [(1, 1, 2, 10.0)],
    "stream_inactivity_sessions": [
        ("ann", NOON, after_noon(60), 6, 0, True),
        ("bob", after_midnight(-20), after_midnight(10), 3, 0, False),
    ],
    "stream_traffic_windows": [
        *((NOON - 10 * offset * MINUTE, 6, 0, 2, 1) for offset in range(3)),
        *(
            (after_midnight(-600 * offset), event_count, 0, 0, 1)
            for offset, event_count in enumerate([1, 3, 3, 2])
        ),
    ],
    "stream_page_visits": [
        ("ann", 1, 1, HOME, NOON, NOON, 1, TEA, 10 * SECOND),
        ("ann", 1, 2, TEA, after_noon(10), after_noon(20), 2, INFO, 20 * SECOND),
        ("ann", 1, 3, INFO, after_noon(30), after_noon(30), 1, THANKS, 30 * SECOND),
        ("ann", 1, 4, THANKS, after_noon(60), after_noon(60), 2, None, 0),
        (
            "bob",
            2,
            1,
            SEARCH,
            after_midnight(-20),
            after_midnight(-20),
            1,
            ABOUT,
            10 * SECOND,
        ),
        (
            "bob",
            2,
            2,
            ABOUT,
            after_midnight(-10),
            after_midnight(-10),
            1,
            SEARCH,
            20 * SECOND,
        ),
        ("bob", 2, 3, SEARCH, after_midnight(10), after_midnight(10), 1, None, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_job(name: str) -> list:
        options = {"batches": 1} if name.startswith("stream_") else {}
        return DEMO_JOBS[name](spark.newSession(), data_dir, **options).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_param_profile_counts_entries_events_and_types(spark, inputs):
    repeated_params = [param("k", "a", int_value=1), param("k"), None, param(None, 0.5)]
    rows = [
        event(event_params=repeated_params),
        event(NOON + DAY, event_params=[param("k", 2)]),
    ]
    assert_same_rows(
        quality.param_profile(spark, inputs(ga4_events=rows)).collect(),
        [
            ("page_view", "k", 3, 2, 1, 1, 2, 0, 0, 1, TUESDAY, WEDNESDAY),
            ("page_view", None, 1, 1, 0, 0, 0, 0, 1, 0, TUESDAY, TUESDAY),
        ],
    )


def test_revenue_reconciliation_classifies_discrepancies(spark, inputs):
    def make_purchase(session, transaction_id, value, revenue):
        ecommerce = {"transaction_id": transaction_id, "purchase_revenue": revenue}
        return event(
            NOON, "purchase", "u", session, params={"value": value}, ecommerce=ecommerce
        )

    rows = [
        make_purchase(None, "a", 1, 1.0),
        *[make_purchase(1, "b", 2, 2.0)] * 2,
        make_purchase(2, "b", 2, 2.0),
        make_purchase(3, "c", 3, 3.0),
        make_purchase(3, "d", 4, 4.0),
        make_purchase(4, "e", 5, None),
        make_purchase(5, "f", 6, 6.5),
    ]
    assert_same_rows(
        commerce.revenue_reconciliation(spark, inputs(ga4_events=rows)).collect(),
        [
            ("u", None, None, 1, 1.0, 1.0, "no_session"),
            ("u", 1, 2.0, 1, 2.0, 0.0, "agrees"),
            ("u", 2, 2.0, 0, 0.0, -2.0, "no_order"),
            ("u", 3, 4.0, 2, 7.0, 3.0, "several_orders"),
            ("u", 4, 5.0, 1, 0.0, -5.0, "missing_value"),
            ("u", 5, 6.0, 1, 6.5, 0.5, "differs"),
        ],
    )
