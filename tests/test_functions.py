from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from clickpath import DEFAULT_SHOP, Shop
from clickpath.functions import urls
from clickpath.functions.channels import get_campaign_tags, session_type
from clickpath.functions.params import (
    DOUBLE_FIRST,
    int_param,
    number_param,
    string_param,
)
from clickpath.functions.times import (
    HOUR,
    day_start,
    local_date,
    local_hour,
    period_index,
)
from tests.made_up import to_epoch_micros, event, frame, param


def evaluate(spark, column_fn, values, data_type="string"):
    df = frame(spark, [{"x": value} for value in values], {"x": data_type})
    return dict(df.select("x", column_fn(col("x"))).collect())


def test_page_types(spark):
    expected = {
        "https://x/": "home",
        "http://x/?u=1": "home",
        "https://x/#t": "home",
        "https://x/?to=/cart": "home",
        "https://x": "other",
        "https://x/\n": "other",
        "https://x/collections/a/products/b": "products",
        "https://x/product/b": "products",
        "https://x/collections/a": "collection",
        "https://x/blogs/research": "blogs",
        "https://x/accounts": "account",
        "https://x/cart": "cart_page",
        "https://x/checkouts/cn/1": "checkouts",
        "https://x/pages/a?ref=search": "search",
        "https://x/policies/a": "policies",
        "https://x/pages/a": "generic_page",
        "https://x/Products/a": "other",
        None: "other",
    }
    assert (
        evaluate(spark, lambda url: urls.page_type(url, DEFAULT_SHOP), expected)
        == expected
    )


def test_clean_urls(spark):
    expected = {
        "x/a#f?q": "x/a",
        "x/a?q#f": "x/a",
        "x/products/p?variant=12#r": "x/products/p?variant_id = 12",
        "x/products/p?variant=x&variant=007": "x/products/p?variant_id = 007",
        "x/products/p#variant=5": "x/products/p?variant_id = 5",
        "x/products/p?variant=१२": "x/products/p",
        "x/product/p?variant=12": "x/product/p",
        "x/cart?variant=12": "x/cart",
        "?q": "",
        "": "",
        None: None,
    }
    assert evaluate(spark, urls.clean_url, expected) == expected


def test_hosts_and_checkout_tokens(spark):
    hosts = {
        "HTTP://WWW.Ö.example:80/a": "www.ö.example",
        "a:///b://c": None,
        "a/b": None,
    }
    assert evaluate(spark, urls.host, hosts) == hosts
    tokens = {
        "x/checkouts/cn/T#a": "T",
        "x/checkouts/cn//checkouts/cn/T": None,
        "x/cart": None,
    }
    assert evaluate(spark, urls.checkout_token, tokens) == tokens


def test_session_types(spark):
    expected = [
        ("google", "cpc", "paid"),
        ("facebook", "cpc", "paid"),
        ("Google", "cpc", "organic"),
        (None, "NBSearch", "paid"),
        ("LimeChat", "Paid", "paid"),
        ("LimeChat", None, "Internal channel"),
        (None, "via_limechat", "Internal channel"),
        ("x", "Zalo", "Internal channel"),
        ("x", " paid", "organic"),
        (None, None, "organic"),
    ]
    df = spark.createDataFrame(
        expected, "source string, medium string, expected string"
    )
    session_type_col = session_type(col("source"), col("medium"), DEFAULT_SHOP)
    assert df.select("source", "medium", session_type_col).collect() == expected


def test_param_lookup_returns_max_value_for_key(spark):
    cases = {
        "once": [param("other", "z"), param("k", "a")],
        "repeated": [
            param("k", "a"),
            None,
            param("k", "b"),
            param("k", 9),
            param("k", 4),
        ],
        "by code point": [param("k", "😀"), param("k", "￮")],
        "other case": [param("K", "a"), param(None, "a")],
        "no value": [{"key": "k", "value": None}],
        "empty": [],
        "null": None,
    }
    df = frame(
        spark, [event(user=name, event_params=params) for name, params in cases.items()]
    )
    actual = df.select(
        "user_pseudo_id", struct(string_param("k"), int_param("k"))
    ).collect()
    assert dict(actual) == {
        **dict.fromkeys(cases, (None, None)),
        "once": ("a", None),
        "repeated": ("b", 9),
        "by code point": ("😀", None),
    }


def test_number_param_uses_first_non_null_field_per_entry(spark):
    params = [
        param("k", float_value=2.0, double_value=7.0),
        param("k", 3, double_value=99.0),
    ]
    df = frame(spark, [event(event_params=params)])
    assert df.select(number_param("k"), number_param("k", DOUBLE_FIRST)).first() == (
        3.0,
        7.0,
    )


@pytest.mark.parametrize(
    "key", ["it's", "back\\slash", "${spark.app.name}", "größe", ""]
)
def test_string_param_supports_arbitrary_keys(spark, key):
    df = frame(spark, [event(params={key: "found"})])
    assert df.select(string_param(key)).first() == ("found",)


def test_local_date_and_hour_roll_over_at_shop_midnight(spark):
    midnight = to_epoch_micros("2025-03-09 00:00")
    days = {midnight - 1: date(2025, 3, 8), midnight: date(2025, 3, 9)}
    days[-6 * HOUR] = date(1969, 12, 31)
    assert (
        evaluate(spark, lambda ts: local_date(ts, DEFAULT_SHOP), days, "bigint") == days
    )
    hours = {midnight - 1: 23, midnight: 0}
    assert (
        evaluate(spark, lambda ts: local_hour(ts, DEFAULT_SHOP), hours, "bigint")
        == hours
    )


def test_day_start_handles_dst_transition(spark):
    berlin_shop = Shop(time_zone="Europe/Berlin")
    days = [date(2025, 3, 30), date(2025, 3, 31)]
    starts = evaluate(spark, lambda day: day_start(day, berlin_shop), days, "date")
    assert starts[days[1]] - starts[days[0]] == 23 * HOUR


def test_period_index_is_exact_for_large_and_negative_values(spark):
    expected = {value: value // 10 for value in (-11, -10, -1, 0, 9, 2**62 + 5)}
    assert (
        evaluate(spark, lambda value: period_index(value, 10), expected, "bigint")
        == expected
    )


def test_rejects_unknown_traffic_basis():
    with pytest.raises(ValueError, match="traffic basis"):
        get_campaign_tags("guess")
