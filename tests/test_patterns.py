"""Large-input code paths for session paths, co-occurrence, baskets and rule matching."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickpath.operators import baskets, cooccurrence
from clickpath.operators.baskets import mine_association_rules
from clickpath.operators.channel_rules import with_channel
from clickpath.operators.cooccurrence import top_cooccurring_items
from clickpath.plans import journeys
from clickpath.plans.common import load_sessions
from clickpath.settings import DEFAULT_SHOP
from clickpath.sources.inputs import read_input
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_session_paths_are_independent_of_chunk_size(spark, request, data):
    data = request.getfixturevalue(data)
    actual_df = journeys.top_session_paths(spark, data, piece_length=2)
    assert_matches_sql(actual_df, "top_session_paths", data)


@pytest.mark.parametrize("max_small_group", [0, 5])
def test_top_cooccurring_items_are_exact_with_large_groups(spark, max_small_group):
    rng = random.Random(2)
    items = [f"i{index}" for index in range(40)]
    groups = [
        items,
        items[10:],
        *(rng.sample(items, rng.choice([1, 2, 4, 9])) for _ in range(14)),
    ]
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    item_counts = Counter(item for group in groups for item in group)
    expected = [
        (
            item,
            rank,
            other,
            -neg_count,
            -neg_count * len(groups) / item_counts[item] / item_counts[other],
        )
        for item in items
        for rank, (neg_count, other) in enumerate(
            sorted(
                (-pair_counts[item, other], other) for other in items if other != item
            )[:3],
            1,
        )
    ]
    group_items = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ] * 2
    actual_df = top_cooccurring_items(
        spark.createDataFrame(group_items, ["group", "item"]), 3, max_small_group
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.fixture
def widest_stage(spark):
    """Provide a function returning the test's maximum completed task count per stage so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    tracker = sc.statusTracker()

    def get_max_task_count() -> int:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
        return max(stage.numCompletedTasks for stage in stages if stage)

    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("crawlers", [30, 130])
def test_cooccurrence_with_distinct_crawlers_is_exact_and_parallel(
    spark, monkeypatch, widest_stage, crawlers
):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 3000)
    rng, num_items = np.random.default_rng(0), 300
    shoppers = (
        rng.random((1500, num_items)) < 0.5 / (1 + np.arange(num_items) // 4) ** 2
    )
    interactions = np.vstack(
        [rng.random((crawlers, num_items)) < 0.5, shoppers]
    ).astype(int)
    pair_counts = interactions.T @ interactions * (1 - np.eye(num_items, dtype=int))
    expected = [
        (item, rank, other, int(pair_counts[item, other]))
        for item in range(num_items)
        for rank, other in enumerate(
            np.argsort(-pair_counts[item], kind="stable")[:3].tolist(), 1
        )
    ]
    group_items_df = spark.createDataFrame(
        np.argwhere(interactions).tolist(), ["group", "item"]
    )
    assert_same_rows(
        top_cooccurring_items(group_items_df, 3).drop("lift").collect(), expected
    )
    assert widest_stage() > 25


def test_large_basket_is_split_across_many_tasks(spark, monkeypatch, widest_stage):
    monkeypatch.setattr(baskets, "_SETS_PER_TASK", 1000)
    basket_items_df = spark.range(60).select(
        lit("wholesale").alias("basket"), col("id").alias("item")
    )
    assert mine_association_rules(basket_items_df, 0.003, 1).count() == 2 * math.comb(
        60, 2
    ) + 3 * math.comb(60, 3)
    assert widest_stage() > 25


def test_group_with_every_item_avoids_pair_explosion(spark):
    group_items_df = spark.range(100_000).select(
        lit("robot").alias("group"), col("id").alias("item")
    )
    top_items_df = top_cooccurring_items(group_items_df, 2)
    assert top_items_df.agg(count("*"), F.max("other")).first() == (200_000, 2)


def test_large_baskets_yield_rules_of_at_most_three_items(spark):
    frequent_items = [f"i{index:02d}" for index in range(30)]
    basket_items_df = spark.createDataFrame(
        [(b, item) for b in "ab" for item in frequent_items], ["basket", "item"]
    )
    rare_items_df = spark.range(100_000).select(lit("a"), col("id").cast("string"))
    rules_df = mine_association_rules(basket_items_df.union(rare_items_df), 0.003, 2)
    assert rules_df.count() == sum(
        size * len(list(combinations(frequent_items, size))) for size in (2, 3)
    )


def test_join_strategy_for_many_channel_rules_matches_reference(spark, odd_data):
    utm_cols = ["ep_source", "ep_medium"]
    sessions_df = load_sessions(spark, odd_data, DEFAULT_SHOP, *utm_cols)
    rules_df = read_input(spark, odd_data, "channel_rules")
    actual_df = with_channel(
        sessions_df.select("user_id", "ga_session_id", *utm_cols), rules_df, 0
    )
    assert_matches_sql(actual_df.drop(*utm_cols), "session_channel_by_rules", odd_data)
