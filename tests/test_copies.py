"""Test that deduplication groups only candidate duplicates. All events are synthetic."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest

from clickpath.operators.copies import split_by_key_uniqueness
from tests.compare import DEMO_JOBS, assert_matches_sql, assert_same_rows
from tests.made_up import NOON, event


@pytest.mark.parametrize("words", [1, 1024])
def test_bitmap_collisions_never_mark_duplicates_as_unique(spark, words):
    duplicate_keys = [None, *range(30)]
    rows = [
        (key, n)
        for n, key in enumerate([*duplicate_keys, *duplicate_keys, *range(30, 300)])
    ]
    unique, candidates = split_by_key_uniqueness(
        spark.createDataFrame(rows, "key int, n int"), ["key"], words
    )
    unique, candidates = unique.collect(), candidates.collect()
    assert unique and not {row.key for row in unique} & set(duplicate_keys)
    assert_same_rows(unique + candidates, rows)


@pytest.mark.parametrize("name", ["export_deduplicate", "intraday_merge"])
def test_unique_events_skip_group_by(spark, inputs, name):
    dataframe_cls = type(spark.range(0))
    grouped_row_counts = []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(df, *keys):
        if "event_name" in map(str, keys):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    candidates = [
        event(),
        event(shard_date=date(2025, 3, 6)),
        event(page="/b"),
        *[event(user=None)] * 2,
    ]
    unique_events = [event(NOON + n) for n in range(1, 50)]
    data_dir = inputs(
        ga4_events=candidates + unique_events, ga4_intraday=[event(), event(NOON - 1)]
    )
    with mock.patch.object(dataframe_cls, "groupBy", spy_group_by):
        result_df = DEMO_JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, name, data_dir)
    assert grouped_row_counts == [len(candidates) + (name == "intraday_merge")]
