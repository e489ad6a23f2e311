"""ML models: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from clickpath.functions.times import DAY, MINUTE
from clickpath.plans import demo, learning
from clickpath.plans.learning.fitting import load_model
from tests.compare import DEMO_JOBS, assert_same_rows, get_reference_rows
from tests.made_up import to_epoch_micros, event, make_edge_case_tables

CUTOFF = date(2025, 3, 24)
CUTOFF_TS = to_epoch_micros("2025-03-24 00:00")
SESSION_KEY = ["user_id", "ga_session_id"]


def get_reference_frame(name: str, data: str) -> pd.DataFrame:
    return pd.DataFrame(get_reference_rows(name, data))


def assert_same_frames(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert_same_rows(actual.itertuples(index=False), expected.itertuples(index=False))


def area_under_curve(scored: pd.DataFrame) -> float:
    positive_ranks = scored.score.rank()[scored.label == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        scored.label == 0
    ).sum()


def test_purchase_scores_meet_auc_threshold_and_are_calibrated(spark, large_data):
    scored = demo.purchase_propensity(spark, large_data).toPandas()
    sessions = get_reference_frame("new_sessions", large_data)
    holdout = sessions[sessions.date_ist >= CUTOFF]
    assert_same_frames(
        scored[[*SESSION_KEY, "label"]],
        holdout[[*SESSION_KEY, "session_with_purchase"]],
    )
    assert area_under_curve(scored) >= 0.62
    assert abs(scored.score.mean() - scored.label.mean()) <= 0.03


def test_return_scores_meet_auc_threshold(spark, large_data):
    scored = demo.return_prediction(spark, large_data).toPandas()
    events = get_reference_frame("events_all", large_data)
    age_days = pd.Series([(CUTOFF - day).days for day in events.date_ist])
    recency_days = age_days[age_days > 0].groupby(events.user_id).min()
    returning_users = set(events.user_id[age_days.between(-6, 0)])
    expected = [
        (user, days, int(user in returning_users))
        for user, days in recency_days.items()
    ]
    assert_same_rows(scored.drop(columns="score").itertuples(index=False), expected)
    assert area_under_curve(scored) >= 0.72


@pytest.mark.parametrize("job", [demo.purchase_propensity, demo.return_prediction])
def test_future_events_change_labels_but_do_not_leak_into_scores(spark, inputs, job):
    history = [
        row
        for row in make_edge_case_tables(seed=1)["ga4_events"]
        if row["event_timestamp"] < CUTOFF_TS
    ]
    history.append(event(CUTOFF_TS - 9 * DAY, user="rare"))
    landing_event = event(
        CUTOFF_TS, user="a", session=99, params={"medium": "never seen"}
    )
    future_events = [
        event(CUTOFF_TS + MINUTE, "purchase", user="a", session=99),
        event(CUTOFF_TS, user="rare", session=None),
    ]
    without_future, with_future = (
        job(spark, inputs(ga4_events=[*history, landing_event, *extra_events]))
        .toPandas()
        .sort_values("user_id")
        for extra_events in ([], future_events)
    )
    assert with_future.label.sum() == without_future.label.sum() + 1
    assert list(with_future.score) == pytest.approx(
        list(without_future.score), rel=1e-4
    )
    assert without_future.score.between(0, 1).all()


def test_next_page_model_beats_class_frequency_baseline(spark, small_data):
    predictions = demo.next_page_model(spark, small_data).toPandas()
    visits = get_reference_frame("time_on_page", small_data).sort_values("visit_num")
    visits["actual"] = visits.groupby(SESSION_KEY).page_type.shift(-1).fillna("exit")
    train = visits[visits.page_load_ts < CUTOFF_TS]
    holdout = visits[visits.page_load_ts >= CUTOFF_TS]
    compare_cols = [*SESSION_KEY, "visit_num", "actual"]
    assert_same_frames(predictions[compare_cols], holdout[compare_cols])

    baseline = (holdout.actual.map(train.actual.value_counts()).fillna(0) + 1) / (
        len(train) + 12
    )
    assert (
        -np.log(predictions.actual_probability).mean()
        <= 0.92 * -np.log(baseline).mean()
    )
    is_correct = predictions.predicted == predictions.actual
    assert predictions.actual_probability[is_correct].min() >= 1 / 12
    assert predictions.actual_probability[~is_correct].between(1e-12, 0.5).all()


def test_segments_are_compact_and_reproducible_from_saved_model(spark, small_data, out):
    result_df = learning.visitor_segments(spark, small_data, out)
    actual = result_df.toPandas()
    expected = (
        get_reference_frame("new_sessions", small_data)
        .groupby("user_id", as_index=False)
        .agg(
            sessions=("event", "size"),
            views=("session_with_item_view", "sum"),
            carts=("session_with_adds_to_cart", "sum"),
            purchases=("session_with_purchase", "sum"),
            seconds=("session_duration_micros", lambda micros: micros.sum() / 1e6),
        )
    )
    assert_same_frames(actual.drop(columns="segment"), expected)

    features = np.log1p(actual.drop(columns=["user_id", "segment"]))
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(actual.segment).transform("mean")
    assert set(actual.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.42 * (features**2).to_numpy().sum()
    rescored_df = load_model(spark, f"{out}/segment_model").transform(
        result_df.drop("segment")
    )
    assert_same_rows(
        rescored_df.select(*result_df.columns).collect(), result_df.collect()
    )


def load_interactions(data: str) -> tuple[pd.Series, pd.Series]:
    """Return each visitor's set of item IDs before the cutoff, and on or after it."""
    event_items = get_reference_frame("event_items", data).dropna(
        subset=["user_id", "item_id"]
    )
    event_items = event_items[
        event_items.event.isin(["view_item", "add_to_cart", "purchase"])
    ]
    event_items = event_items[~event_items.item_id.isin(["", "(not set)"])]
    is_train = event_items.date_ist < CUTOFF
    return tuple(
        event_items[mask].groupby("user_id").item_id.agg(set)
        for mask in (is_train, ~is_train)
    )


def assert_valid_recommendations(actual: pd.DataFrame, seen: pd.Series) -> None:
    catalog = set.union(*seen)
    recs_by_user = dict(list(actual.sort_values("item_rank").groupby("user_id")))
    assert recs_by_user.keys() == {
        user for user, items in seen.items() if items != catalog
    }
    for user, recs in recs_by_user.items():
        unseen = catalog - seen[user]
        assert list(recs.item_rank) == list(range(1, min(10, len(unseen)) + 1))
        assert recs.item_id.is_unique and set(recs.item_id) <= unseen
        assert recs.score.is_monotonic_decreasing and np.isfinite(recs.score).all()


def test_recommendations_beat_popularity_baseline(spark, large_data):
    actual = demo.product_recommendations(spark, large_data).toPandas()
    seen, holdout = load_interactions(large_data)
    assert_valid_recommendations(actual, seen)

    popularity = (
        seen.explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    recommended = actual.groupby("user_id").item_id.agg(set)
    hits = baseline_hits = 0
    for user in seen.index.intersection(holdout.index):
        baseline_items = [item for item in popularity.index if item not in seen[user]][
            :10
        ]
        hits += not holdout[user].isdisjoint(recommended[user])
        baseline_hits += not holdout[user].isdisjoint(baseline_items)
    assert hits > baseline_hits


def test_small_catalog_yields_fewer_recommendations(spark, odd_data):
    actual = demo.product_recommendations(spark, odd_data).toPandas()
    assert_valid_recommendations(actual, load_interactions(odd_data)[0])


def test_forecast_beats_mean_baseline(spark, large_data):
    forecast = demo.traffic_forecast(spark, large_data).toPandas()
    sessions = get_reference_frame("new_sessions", large_data)
    sessions["hour_ist"] = (sessions.session_start_ts - CUTOFF_TS) // (60 * MINUTE) % 24
    holdout = sessions[sessions.date_ist.between(CUTOFF, date(2025, 3, 30))]
    counts = holdout.groupby(
        ["session_type", "date_ist", "hour_ist"], as_index=False
    ).size()
    assert_same_frames(
        forecast[forecast.actual_sessions > 0].drop(columns="forecast_sessions"), counts
    )

    train = sessions[sessions.date_ist.between(date(2025, 3, 3), date(2025, 3, 23))]
    baseline = forecast.session_type.map(train.session_type.value_counts()) / (21 * 24)
    assert len(forecast) == train.session_type.nunique() * 7 * 24
    assert (forecast.forecast_sessions >= 0).all()
    mae = (forecast.forecast_sessions - forecast.actual_sessions).abs().mean()
    assert mae <= 0.8 * (baseline - forecast.actual_sessions).abs().mean()


def test_scraper_and_broken_tag_are_top_anomalies(spark, inputs):
    def make_session_events(user, num_events, interval=MINUTE, **kwargs):
        return [
            event(CUTOFF_TS + n * interval, user=user, **kwargs)
            for n in range(num_events)
        ]

    normal = [row for n in range(60) for row in make_session_events(str(n), 2 + n % 5)]
    anomalous = make_session_events(
        "scraper", 400, interval=1000
    ) + make_session_events("untagged", 4, page=None)
    ranked_df = learning.unusual_sessions(
        spark, inputs(ga4_events=normal + anomalous), unusual_share=0.03
    )
    assert sorted(row.unusual_rank for row in ranked_df.collect()) == list(range(1, 63))
    flagged = ranked_df.where("is_unusual").orderBy("unusual_rank").collect()
    assert [(row.unusual_rank, row.user_id) for row in flagged] == [
        (1, "scraper"),
        (2, "untagged"),
    ]
    assert flagged[1].rarest_trait == "events_without_url"


@pytest.mark.parametrize("name", learning.__all__)
def test_models_handle_minimal_training_data(spark, inputs, name):
    def make_item_view(day_offset, user, item):
        return event(
            CUTOFF_TS + day_offset * DAY,
            "view_item",
            user,
            day_offset,
            items=[{"item_id": item}],
        )

    data = inputs(
        ga4_events=[
            make_item_view(-9, "a", "1"),
            make_item_view(-9, "b", "2"),
            make_item_view(1, "a", "2"),
        ]
    )
    actual = DEMO_JOBS[name](spark, data).toPandas()
    assert len(actual) > 0 and actual.notna().all(axis=None)
