"""Compare scans over plain and sliced windows with a Python reference implementation."""

from __future__ import annotations

import operator
from functools import reduce

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from clickpath.operators import ordering, scans
from clickpath.operators.ordering import SlicedGroups, apply_by_key
from tests.compare import assert_same_rows
from tests.made_up import frame

SCHEMA = {"key": "string", "part": "int", "at": "int", "value": "bigint"}


def all_scans(rows, sort):
    value = col("value")
    scanned = sort(rows, ["key", "part"], ["at"]).scan(
        position=scans.row_number(),
        previous=scans.lag(value),
        following=scans.lead(value),
        sum_so_far=scans.cumulative_agg(scans.SUM, value),
        max_before=scans.preceding_agg(scans.MAX, value),
        min_after=scans.following_agg(scans.MIN, value),
        bits_after=scans.following_agg(scans.BIT_OR, value),
        sum_overall=scans.partition_agg(scans.SUM, value),
        last_known=scans.forward_fill(value),
        next_known=scans.backward_fill(value),
    )
    return scanned.rows


def compute_expected_scans(rows):
    def reduce_non_null(func, values):
        non_null = [value for value in values if value is not None]
        return reduce(func, non_null) if non_null else None

    group_key = operator.itemgetter("key", "part")
    for row in rows:
        group = [other for other in rows if group_key(other) == group_key(row)]
        preceding = [other["value"] for other in group if other["at"] < row["at"]]
        following = [other["value"] for other in group if other["at"] > row["at"]]
        current = [row["value"]]
        yield (
            *row.values(),
            len(preceding) + 1,
            preceding[-1] if preceding else None,
            following[0] if following else None,
            reduce_non_null(operator.add, preceding + current),
            reduce_non_null(max, preceding),
            reduce_non_null(min, following),
            reduce_non_null(operator.or_, following),
            reduce_non_null(operator.add, preceding + current + following),
            reduce_non_null(lambda acc, x: x, preceding + current),
            reduce_non_null(lambda acc, x: acc, current + following),
        )


@pytest.mark.parametrize("last_at", [50, 10**9], ids=["spread", "bunched"])
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    drawn=st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "hot", None, None, "a", "b"]),
            st.sampled_from([None, 1, 1]),
            st.none() | st.integers(-3, 9),
        ),
        min_size=25,
        max_size=50,
    ),
    limit=st.sampled_from([6, 15, 1000]),
)
def test_scans_are_independent_of_slicing(spark, max_group_rows, last_at, drawn, limit):
    rows = [
        dict(zip(SCHEMA, (*group, index, value)))
        for index, (*group, value) in enumerate(drawn)
    ]
    rows.append(dict(zip(SCHEMA, ("hot", 1, last_at, 1))))
    max_group_rows(limit)
    actual_df = apply_by_key(frame(spark, rows, SCHEMA), "key", all_scans)
    assert_same_rows(actual_df.collect(), compute_expected_scans(rows))


def test_scans_can_be_chained_across_many_slices(spark, max_group_rows):
    def apply_chained_scans(rows, sort):
        endpoints = when(col("id").isin(0, 99), col("id"))
        filled = sort(rows, ["key"], ["id"]).scan(end=scans.backward_fill(endpoints))
        return filled.scan(total=scans.cumulative_agg(scans.SUM, "end")).rows

    max_group_rows(40)
    actual_df = apply_by_key(
        spark.range(100).withColumn("key", lit("k")), "key", apply_chained_scans
    )
    assert_same_rows(
        actual_df.collect(), [(n, "k", 99 if n else 0, 99 * n) for n in range(100)]
    )


@pytest.mark.parametrize("hot_key", ["robot", None])
def test_hot_key_is_sliced_even_when_rows_are_duplicates(spark, hot_key):
    captured_groups = []

    def add_row_number(rows, sort):
        captured_groups.append(sort(rows, ["key"], ["at"]))
        return captured_groups[-1].scan(number=scans.row_number()).rows

    session = spark.newSession()
    session.conf.set(ordering.MAX_GROUP_ROWS_SETTING, "60000")
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id").cast("string"))
    df = session.range(300_000).select(key.alias("key"), lit(0).alias("at"))
    hot_key_df = apply_by_key(df, "key", add_row_number).filter(
        col("key").eqNullSafe(hot_key)
    )

    assert hot_key_df.agg(count_distinct("number"), F.max("number")).first() == (
        100_000,
        100_000,
    )
    (sliced,) = (
        groups for groups in captured_groups if isinstance(groups, SlicedGroups)
    )
    (max_slice_size,) = (
        sliced.frame.groupBy("_slice").count().agg(F.max("count")).first()
    )
    assert max_slice_size < 30_000


def test_slices_all_groups_when_hot_keys_exceed_limit(
    spark, max_group_rows, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_LISTED_KEYS", 2)
    max_group_rows(8)
    rows = [
        dict(zip(SCHEMA, (str(index % 5 if index else 9), 1, index, index)))
        for index in range(60)
    ]
    actual_df = apply_by_key(frame(spark, rows, SCHEMA), "key", all_scans)
    assert_same_rows(actual_df.collect(), compute_expected_scans(rows))
