"""Base model tests on handwritten rows, focusing on non-obvious rules."""

from __future__ import annotations

from datetime import date
from itertools import islice

import pytest

from clickpath import DEFAULT_SHOP, Shop, schemas
from clickpath.functions.times import HOUR, MINUTE
from clickpath.operators.events import build_base_events, number_by_day
from clickpath.operators.ordering import apply_by_visitor
from clickpath.operators.pages import page_path
from clickpath.plans import demo, journeys, models, upkeep
from clickpath.plans.common import load_events
from clickpath.plans.models.build import build_models
from clickpath.sources.tables import Table
from tests.compare import assert_matches_sql
from tests.made_up import NOON, SITE, to_epoch_micros, event, frame, make_stored_session


def columns(df, order, *names):
    return [list(values) for values in zip(*df.orderBy(order).select(*names).collect())]


def make_page_views(*pages, start=NOON, **kwargs):
    return [
        event(start + step * MINUTE, page=page, **kwargs)
        for step, page in enumerate(pages)
    ]


def test_returning_to_page_starts_new_visit(spark, inputs):
    mapped_df = models.events_mapped(
        spark, inputs(ga4_events=make_page_views("/a", "/a?x", "/b", "/a"))
    )
    assert columns(
        mapped_df, "event_ts", "page_num", "next_page_location", "exit_page"
    ) == [
        [1, 1, 2, 3],
        [f"{SITE}/b", f"{SITE}/b", f"{SITE}/a", None],
        [0, 0, 0, 1],
    ]


def test_null_url_adds_exit_and_landing_unless_flags_are_strict(spark, inputs):
    data = inputs(ga4_events=make_page_views("/a", None, "/a"))
    flags = ["new_page", "landing_page", "exit_page"]
    lenient_df = models.all_pages(spark, data)
    assert columns(lenient_df, "event_ts", *flags) == [[1, 1, 1], [1, 0, 1], [1, 0, 1]]
    strict_df = models.unique_pages_by_time(spark, data)
    assert columns(strict_df, "page_load_ts", *flags) == [
        [1, 1, 1],
        [1, 0, 0],
        [0, 0, 1],
    ]


def test_daily_counter_interleaves_session_events_across_midnight(spark, inputs):
    data = inputs(
        ga4_events=make_page_views(
            "/a", "/a", "/b", "/b", start=to_epoch_micros("2025-03-04 23:58")
        )
    )
    assert models.unique_pages(spark, data).count() == 4
    visits_df = journeys.time_on_page(spark, data)
    assert columns(visits_df, "visit_num", "time_on_page_micros") == [
        [2 * MINUTE, MINUTE]
    ]


def test_events_without_ids_or_parameters_have_pages_but_no_session(spark, inputs):
    rows = [event(session=None), event(user=None), event(NOON + 1, event_params=[])]
    data = inputs(ga4_events=[*rows, event(NOON + 2), event(NOON + 3, "Page_View")])
    assert models.all_pages(spark, data).count() == 4
    assert models.event_details(spark, data).count() == 3
    assert columns(models.new_sessions(spark, data), "user_id", "event_counter") == [
        [3]
    ]


def test_only_combined_merge_preserves_purchase_after_midnight(spark, inputs):
    start = to_epoch_micros("2025-03-02 23:30")
    data = inputs(
        ga4_events=[event(start + HOUR, "purchase", params={"value": 20})],
        stored_sessions=[make_stored_session(start=start)] * 2
        + [make_stored_session(user="gone")],
    )
    compare_cols = [
        "session_with_purchase",
        "purchase_value",
        "session_duration_micros",
    ]
    carried_over_df = demo.session_details(spark, data)
    assert carried_over_df.select(*compare_cols).collect() == [(0, None, HOUR)] * 2
    outside_lookback_df = models.session_details(spark, data, run_date=date(2025, 3, 7))
    assert outside_lookback_df.select(*compare_cols).collect() == [(1, 20.0, 0)]
    combined_df = upkeep.sessions_merge_combined(spark, data).orderBy("user_id")
    assert combined_df.select(*compare_cols).collect() == [
        (0, None, 0),
        (1, 20.0, HOUR),
    ]


def test_custom_shop_settings_apply_and_nested_columns_are_stored(spark, inputs, out):
    shop = Shop.from_json(
        """{"name": "teahouse", "time_zone": "Pacific/Honolulu", "tracked_events": ["tap"],
            "page_rules": [["/a", "article"]], "paid_mediums": ["ad"],
            "traffic_basis": "collected"}"""
    )
    tap_event = event(
        name="tap",
        params={"page_referrer": "https://teahouse.example/", "medium": "AD"},
        collected_traffic_source={"manual_source": "poster"},
    )
    data = inputs(ga4_events=[tap_event, event()])

    events_df = models.events_all(spark, data, out, shop=shop)
    actual = events_df.select(
        "date_ist", "page_type", "external_page_referral"
    ).collect()
    assert actual == [(date(2025, 3, 3), "article", True)]
    stored_df = Table(spark, f"{out}/events_all").read()
    assert stored_df.dtypes == list(schemas.EVENTS.items())
    nested_cols = list(schemas.NESTED_COLUMNS)
    assert (
        stored_df.select(nested_cols).collect()
        == frame(spark, [tap_event]).select(nested_cols).collect()
    )
    sessions_df = models.new_sessions(spark, data, shop=shop)
    assert sessions_df.select("session_type", "traffic_source").collect() == [
        ("paid", "poster")
    ]


def test_tied_event_numbering_is_independent_of_input_order(spark):
    tied_events = [event(params={"page_title": title}) for title in "abc"]
    first, second = (
        columns(
            build_base_events(frame(spark, rows), DEFAULT_SHOP),
            "event_counter",
            "page_title",
        )
        for rows in (tied_events, tied_events[::-1])
    )
    assert first == second


def test_counters_are_independent_of_file_size(spark, odd_data):
    events_df = load_events(spark, odd_data, DEFAULT_SHOP).drop(
        "shard_date", *schemas.NESTED_COLUMNS
    )
    assert_matches_sql(
        number_by_day(events_df, DEFAULT_SHOP, rows_per_file=20), "events_all", odd_data
    )


def test_model_rejects_invalid_input_schema(spark):
    events_df = build_base_events(frame(spark, [event()]), DEFAULT_SHOP).drop(
        "page_referrer"
    )
    with pytest.raises(
        schemas.SchemaError, match="event table: page_referrer is missing"
    ):
        apply_by_visitor(events_df, page_path)


def test_interrupted_build_resumes_and_new_run_date_rebuilds(spark, inputs, out):
    data = inputs(ga4_events=make_page_views("/a", "/a", "/b"))

    def build_and_get_versions(run_date, max_tables=None):
        built_models = build_models(spark, data, out, DEFAULT_SHOP, run_date)
        return [table.version for _, table in islice(built_models, max_tables)]

    assert build_and_get_versions(date(2025, 3, 6), 2) == [1, 1]
    frame(spark, [event()]).write.parquet(f"{out}/events_mapped/data/write=unfinished")
    assert_matches_sql(
        demo.build_all_models(spark, data, out), "build_all_models", data
    )
    assert build_and_get_versions(date(2025, 3, 6)) == [1] * 6
    assert build_and_get_versions(date(2025, 3, 7), 1) == [2]


def test_initial_build_requires_no_history(spark, inputs, out):
    upkeep.export_deduplicate(spark, inputs(ga4_events=[event()] * 2), out)
    with pytest.warns(UserWarning, match="stored_sessions"):
        summary_df = demo.build_all_models(spark, f"{out}/deduplicated")
    assert [row.row_count for row in summary_df.collect()] == [1] * 6


def test_completed_page_path_has_page_view_for_every_visit(spark, inputs, out):
    rows = [event(name="scroll"), event(NOON + 1), event(NOON + 2, "click", page="/b")]
    journeys.missing_page_views(
        spark, inputs(ga4_events=[*rows, event(NOON + 3, user=None)]), out
    )
    stored_df = Table(spark, f"{out}/completed_page_path").read()
    assert columns(
        stored_df, ["event_ts", "is_added"], "event", "visit_num", "is_added"
    ) == [
        ["scroll", "page_view", "click", "page_view", "page_view"],
        [1, 1, 2, 2, None],
        [False, False, False, True, False],
    ]
