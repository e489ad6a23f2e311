"""Builders for small test input tables. All visitors, accounts, addresses and orders are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickpath import schemas
from clickpath.functions.times import DAY, HOUR, MINUTE, SECOND
from clickpath.settings import TRACKED_EVENTS
from clickpath.sources.inputs import INPUT_SCHEMAS

SHOP_ZONE = timezone(timedelta(hours=5, minutes=30))
SITE = "https://demoherbs.example"


def to_epoch_micros(local_time: str) -> int:
    """Convert an ISO timestamp in the shop's time zone to epoch microseconds."""
    return (
        int(datetime.fromisoformat(local_time).replace(tzinfo=SHOP_ZONE).timestamp())
        * SECOND
    )


def to_local_date(micros: int) -> date:
    return datetime.fromtimestamp(micros // SECOND, SHOP_ZONE).date()


NOON = to_epoch_micros("2025-03-04 12:00")


def param(key: str | None, value=None, **fields) -> dict:
    """Build an event parameter, storing ``value`` in the field that matches its type."""
    if value is not None:
        fields[
            {str: "string_value", int: "int_value", float: "double_value"}[type(value)]
        ] = value
    return {"key": key, "value": fields}


def event(
    ts=NOON, name="page_view", user="u", session=1, page="/a", params=(), **columns
) -> dict:
    """Build a GA4 export row. ``shard_date`` defaults to the event's local date."""
    param_values = {
        "ga_session_id": session,
        "page_location": page and SITE + page,
        **dict(params),
    }
    return {
        "event_timestamp": ts,
        "event_name": name,
        "user_pseudo_id": user,
        "event_params": [
            param(key, value)
            for key, value in param_values.items()
            if value is not None
        ],
        "shard_date": to_local_date(ts),
        **columns,
    }


def make_stored_session(user="u", session=1, start=NOON, end=None, **columns) -> dict:
    end = start if end is None else end
    return {
        **{
            name: 0
            for name, data_type in schemas.SESSIONS.items()
            if data_type == "int"
        },
        "user_id": user,
        "ga_session_id": session,
        "event_counter": 1,
        "event": "session_start",
        "session_type": "organic",
        "session_start_ts": start,
        "session_end_ts": end,
        "session_duration_micros": end - start,
        "date_ist": to_local_date(start),
        **columns,
    }


def frame(spark: SparkSession, rows: list[dict], schema=schemas.EXPORT) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_file(path: Path, rows: list[dict], schema=schemas.EXPORT) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _to_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.to_struct_type(schema)))


_URLS = [
    *(
        SITE + path
        for path in (
            *(
                "",
                "/",
                "/\n",
                "/?q=search",
                "/#top",
                "/cart?variant=1",
                "/account",
                "/pages/ü",
            ),
            *(
                "/products/tea",
                "/products/tea#r?x",
                "/products/tea?variant=11",
                "/product/oil",
            ),
            *(
                "/products/tea?variant=x&variant=011",
                "/collections/all/products/oil?variant=21",
            ),
            *(
                "/collections/all",
                "/blogs/😀",
                "/blogs/￮",
                "/policies/a",
                "/a?to=/products/",
            ),
            *(
                "/checkouts/cn/A/pay",
                "/checkouts/cn/A?s=1",
                "/checkouts/cn//checkouts/cn/B",
            ),
        )
    ),
    *("", "HTTPS://WWW.Ö.example:8080/x", "://", "no scheme", None),
]
_SOURCES = [None, "", "(direct)", "google", "Google", "facebook", "LimeChat", "KRÄUTER"]
_MEDIUMS = [None, "", "cpc", "CPC", "Paid", "Zalo", "e_mail", "start", "(none)"]
_ITEMS = ["1", "2", "3", "01", "4", "5", "é", "", "(not set)", None]
_USERS = ["kiosk"] * 6 + [None, None, "", "Ü", "a", "b", "c", "d", "e", "f", "g", "h"]
_EVENT_NAMES = [
    *TRACKED_EVENTS,
    *["page_view", "view_item", "add_to_cart", "purchase"] * 3,
    "Purchase",
]
# Gaps between events cover the boundary values of the jobs' time thresholds.
_EVENT_GAPS = [
    0,
    0,
    0,
    1,
    SECOND,
    SECOND,
    MINUTE - 1,
    MINUTE,
    30 * MINUTE,
    30 * MINUTE + 1,
    HOUR,
]


def make_edge_case_tables(seed: int, num_sessions: int = 130) -> dict[str, list[dict]]:
    """Generate tables with few distinct IDs, many nulls, ties, duplicates, late rows and user skew."""
    rng = random.Random(seed)
    events, stored_sessions = {}, {}
    for _ in range(num_sessions):
        user = rng.choice(_USERS)
        session = rng.choice([-5, 0, *range(1, 9), 86_400, 2**40])
        day = rng.choice(
            [0, 1, 1, 2, 2, 3, 4, 8, 9, 15, 22, 23, 26, 27, 28, 30, 31, 70]
        )
        ts = (
            to_epoch_micros("2025-03-02 00:00")
            + day * DAY
            + rng.choice([-HOUR, -MINUTE, -1, 0, 12 * HOUR])
        )
        page = referrer = rng.choice(_URLS)
        for _ in range(rng.choice([1, 2, 5, 12, 30])):
            if rng.random() < 0.6:
                page, referrer = rng.choice(_URLS), rng.choice(
                    [page, page, referrer, None]
                )
            # Make events with the same sort key identical, since their order is nondeterministic.
            key = (
                user,
                ts,
                rng.choice(_EVENT_NAMES),
                _maybe_null(rng, session, 0.15),
                page,
                referrer,
            )
            events.setdefault(key, _make_edge_case_event(rng, *key))
            ts += rng.choice(_EVENT_GAPS)
        for _ in range(rng.choice([0, 0, 1, 2]) if user is not None else 0):
            start = (
                to_epoch_micros("2025-03-01 23:00")
                + rng.choice([-29, 0, 1, 2, 3]) * DAY
            )
            end = start + rng.choice([0, HOUR, 2 * DAY])
            stored_sessions[user, session, start, end] = _make_edge_case_session(
                rng, user, session, start, end
            )
    for i, params in enumerate([None, [], [None], [{"key": None, "value": None}] * 2]):
        events[i] = event(NOON + 7 + i, user="kiosk", event_params=params)
    daily_events = _with_duplicates(rng, list(events.values()))
    return {
        "ga4_events": [_with_delivery_delay(rng, row) for row in daily_events],
        "ga4_intraday": [_with_delivery_delay(rng, row) for row in daily_events[::2]]
        + [event(user="live")],
        "stored_sessions": _with_duplicates(rng, list(stored_sessions.values())),
        "stored_users": [
            _make_edge_case_user(rng, rng.choice(["kiosk", "", *"abxyz"]))
            for _ in range(12)
        ],
        "product_variants": _rows_to_dicts(
            schemas.CATALOG,
            (11, 1, "tea", "Tea", None, "tea", 5.0),
            (12, 1, "tea", "Green tea", "big", None, 8.0),
            (21, 2, "oil", "Oil", "small", "oil", 3.5),
            (91, 9, "salt", "Salt", None, "salt", 1.0),
        ),
        "channel_rules": _rows_to_dicts(
            schemas.CHANNEL_RULES,
            (7, 10, "Google", "cpc", True, "Search ads"),
            (3, 10, None, "PC", False, "Ads"),
            (4, 20, "kräut", None, False, "Partners"),
            (5, 5, None, "e%l", False, "Never"),
            (6, 30, "", None, True, "Blank"),
            (8, 40, "", "_", False, "Mail"),
        ),
    }


def _make_edge_case_event(
    rng: random.Random, user, ts, name, session, page, referrer
) -> dict:
    def choice_or_null(*values):
        return rng.choice([None, *values])

    def make_tags(*field_names):
        values = [
            rng.choice(_SOURCES),
            rng.choice(_MEDIUMS),
            choice_or_null("spring", ""),
        ]
        return _maybe_null(rng, dict(zip(field_names, values)))

    def make_numeric_param(key):
        return param(
            key,
            int_value=choice_or_null(None, 3),
            float_value=choice_or_null(0.125),
            double_value=choice_or_null(-2.5),
        )

    def make_item():
        return {
            "item_id": rng.choice(_ITEMS),
            "item_variant": choice_or_null("11", "12", "21", "011"),
            "item_category": choice_or_null("tea", "Tea", "oil", ""),
            "price": choice_or_null(2.5, 10.0),
            "quantity": choice_or_null(1, 3, -1),
        }

    optional_params = [
        *(param("source", rng.choice(_SOURCES)) for _ in range(2)),
        param("medium", rng.choice(_MEDIUMS)),
        param("campaign", choice_or_null("spring", "")),
        param("campaign_id", choice_or_null("c1", 7)),
        param(
            "search_term",
            choice_or_null(" Green\t\n TEA ", "green tea", "ÖL ", " ", ""),
        ),
        param("video_title", choice_or_null("Intro", "intro")),
        param("video_percent", choice_or_null(10, 50, 120)),
        param("Page_Location", "elsewhere"),
        *(make_numeric_param(key) for key in ("value", "value", "ecomm_totalvalue")),
        *(None, param(None, "x"), {"key": "currency", "value": None}),
    ]
    params = [param("ga_session_id", session), param("page_location", page)]
    params += [
        param("page_referrer", referrer),
        *rng.sample(optional_params, rng.choice([3, 9])),
    ]
    rng.shuffle(params)
    order = {
        "transaction_id": choice_or_null(
            "", "(not set)", *(f"t{n}" for n in range(60))
        ),
        "purchase_revenue": choice_or_null(10.0, 25.5, 0.0),
    }
    return event(
        ts,
        name,
        user,
        event_params=params,
        login_id=choice_or_null("", *"abcdefghijkl") if rng.random() < 0.02 else None,
        user_first_touch_timestamp=(
            choice_or_null(ts, ts - 3 * DAY) if rng.random() < 0.03 else None
        ),
        items=_maybe_null(
            rng,
            [_maybe_null(rng, make_item()) for _ in range(rng.choice([0, 1, 2, 4]))],
        ),
        ecommerce=_maybe_null(rng, order),
        device=_maybe_null(
            rng,
            {
                "category": choice_or_null("mobile", ""),
                "web_info": choice_or_null({"browser": "B"}),
            },
        ),
        geo=_maybe_null(
            rng,
            {
                "country": choice_or_null("X"),
                "region": choice_or_null("R"),
                "city": choice_or_null("(not set)"),
            },
        ),
        traffic_source=make_tags("source", "medium", "name"),
        collected_traffic_source=make_tags(
            "manual_source", "manual_medium", "manual_campaign_name"
        ),
        session_traffic_source_last_click={
            "manual_campaign": make_tags("source", "medium", "campaign_name")
        },
    )


def _make_edge_case_session(rng: random.Random, *key) -> dict:
    invalid_overrides = [
        {"session_duration_micros": -1},
        {"date_ist": date(2025, 3, 3)},
    ]
    overrides = rng.choice([{}, {}, {}, *invalid_overrides])
    return make_stored_session(
        *key,
        ep_source=rng.choice(_SOURCES),
        session_with_purchase=rng.choice([0, 1]),
        purchase_value=rng.choice([None, 0.005, -0.125, 99.0]),
        **overrides,
    )


def _make_edge_case_user(rng: random.Random, user: str) -> dict:
    return {
        "user_id": user,
        "ga_session_id": rng.choice([-5, 1]),
        "first_touch_ts": _maybe_null(rng, NOON - 40 * DAY, 0.5),
        "first_visit_event_flag": rng.choice([0, 1]),
        "traffic_source": rng.choice(_SOURCES[:3]),
    }


def _rows_to_dicts(schema, *rows: tuple) -> list[dict]:
    return [dict(zip(schema, row)) for row in rows]


def _maybe_null(rng: random.Random, value, null_probability: float = 0.1):
    return None if rng.random() < null_probability else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _with_delivery_delay(rng: random.Random, row: dict) -> dict:
    return {
        **row,
        "shard_date": row["shard_date"] + timedelta(rng.choice([0] * 12 + [1, 26])),
    }
