"""Compare graph algorithms with brute-force implementations on pathological graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from clickpath.operators.graphs import find_shortest_paths
from clickpath.operators.markov import (
    FAILURE,
    START,
    SUCCESS,
    compute_removal_probabilities,
)
from clickpath.plans import graphs
from clickpath.plans.graphs.identity import cluster_cookies
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_rows


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_page_rank_approximates_converged_power_iteration(spark, request, data):
    data = request.getfixturevalue(data)
    transitions = get_reference_rows("page_transitions", data)
    adjacency = {
        row["from_page"]: {} for row in transitions if row["from_page"] is not None
    }
    for row in transitions:
        if None not in (row["from_page"], row["to_page"]):
            adjacency[row["from_page"]][row["to_page"]] = row["moves"]
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(150):
        teleport_mass = sum(
            score * (0.15 if adjacency[page] else 1) for page, score in scores.items()
        )
        prev_scores, scores = scores, dict.fromkeys(
            adjacency, teleport_mass / len(adjacency)
        )
        for page, targets in adjacency.items():
            score_per_transition = (
                0.85 * prev_scores[page] / max(1, sum(targets.values()))
            )
            for target, weight in targets.items():
                scores[target] += score_per_transition * weight
    in_degrees = Counter(target for targets in adjacency.values() for target in targets)

    actual = {row[0]: row[1:] for row in graphs.page_rank(spark, data).collect()}
    assert actual == {
        page: (pytest.approx(score, rel=1e-3), in_degrees[page], len(adjacency[page]))
        for page, score in scores.items()
    }
    assert sum(score for score, *_ in actual.values()) == pytest.approx(1)


def compute_conversion_probability(
    transitions: Counter, removed_channel: str | None = None
) -> float:
    outgoing_counts = Counter()
    for (origin, _), count in transitions.items():
        outgoing_counts[origin] += count
    probs = {SUCCESS: 1.0}
    for _ in range(2000):
        prev_probs = probs
        probs = defaultdict(float, {SUCCESS: 1.0})
        for (origin, target), count in transitions.items():
            if target != removed_channel:
                probs[origin] += (
                    count / outgoing_counts[origin] * prev_probs.get(target, 0)
                )
    return probs[START]


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_markov_attribution_matches_brute_force_removal_effects(spark, request, data):
    data = request.getfixturevalue(data)
    sessions = get_reference_rows("new_sessions", data)
    paths = defaultdict(lambda: [START])
    for row in sorted(
        sessions, key=lambda row: (row["session_start_ts"], row["ga_session_id"])
    ):
        path = paths[row["user_id"]]
        if path[-1] != SUCCESS:
            path.append((row["ep_medium"] or "(none)").lower())
            path += [SUCCESS] * row["session_with_purchase"]
    terminated_paths = [
        path if path[-1] == SUCCESS else [*path, FAILURE] for path in paths.values()
    ]
    transitions = Counter(
        transition for path in terminated_paths for transition in pairwise(path)
    )
    touch_counts = Counter(
        channel for path in terminated_paths for channel in path[1:-1]
    )
    base_prob = compute_conversion_probability(transitions)

    actual = {
        row[0]: row[1:] for row in graphs.markov_attribution(spark, data).collect()
    }
    assert actual.keys() == touch_counts.keys()
    for channel, count in touch_counts.items():
        removal_prob = compute_conversion_probability(transitions, channel)
        assert actual[channel] == pytest.approx(
            (count, base_prob, removal_prob, 1 - removal_prob / base_prob)
        )


@pytest.mark.parametrize("tile_states", [100, 1])
def test_dead_ends_and_bottlenecks_yield_exact_zero_probabilities(spark, tile_states):
    transitions = Counter(
        {
            (START, "ad"): 5,
            (START, "dead end"): 1,
            ("dead end", FAILURE): 1,
            ("ad", "ad"): 1,
            ("ad", "gate"): 2,
            ("ad", FAILURE): 4,
            ("gate", "ad"): 1,
            ("gate", SUCCESS): 3,
        }
    )
    rows = [(*transition, count) for transition, count in transitions.items()]
    transitions_df = spark.createDataFrame(
        rows, "origin string, target string, steps bigint"
    )
    actual = {
        row.state: row
        for row in compute_removal_probabilities(transitions_df, tile_states).collect()
    }
    assert (
        actual["dead end"].through
        == actual["gate"].without
        == actual["ad"].without
        == 0
    )
    for row in actual.values():
        assert row.without + row.through == pytest.approx(
            compute_conversion_probability(transitions)
        )


@pytest.mark.parametrize("channels", [999, 2000])
def test_removal_probabilities_match_matrix_inversion_for_many_channels(
    spark, channels
):
    rng = random.Random(channels)
    transitions = Counter()
    for channel in range(channels):
        touches = [
            rng.randrange(rng.choice([5, channels])) for _ in range(rng.randrange(4))
        ]
        journey = rng.sample([channel, *touches], len(touches) + 1)
        path = [START, *journey, rng.choice([SUCCESS, FAILURE])]
        transitions.update(pairwise(path))
    state_index = {START: channels, SUCCESS: channels + 1, FAILURE: channels + 2}
    transition_matrix = np.zeros((channels + 1, channels + 3))
    for (origin, target), count in transitions.items():
        transition_matrix[
            state_index.get(origin, origin), state_index.get(target, target)
        ] = count
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    fundamental_matrix = np.linalg.inv(np.eye(channels + 1) - transition_matrix[:, :-2])
    success_probs = fundamental_matrix @ transition_matrix[:, -2]
    through_probs = (
        fundamental_matrix[-1] / fundamental_matrix.diagonal() * success_probs
    )[:-1]

    rows = [
        (str(origin), str(target), count)
        for (origin, target), count in transitions.items()
    ]
    transitions_df = spark.createDataFrame(
        rows, "origin string, target string, steps bigint"
    )
    actual = sorted(
        compute_removal_probabilities(transitions_df).collect(),
        key=lambda row: int(row.state),
    )
    assert [row.through for row in actual] == pytest.approx(through_probs)
    assert [row.without for row in actual] == pytest.approx(
        success_probs[-1] - through_probs
    )


def test_long_account_chain_forms_single_cluster(spark):
    cookies = [f"{number:03d}" for number in random.Random(1).sample(range(300), 300)]
    chain_rows = [
        (cookie, f"a{n}") for n, pair in enumerate(pairwise(cookies)) for cookie in pair
    ]
    isolated_rows = [("a0", None), ("x", "000")]
    clusters_df = cluster_cookies(
        spark.createDataFrame(
            chain_rows + isolated_rows, "cookie string, account string"
        )
    )
    expected = [(cookie, "000", 300, 299) for cookie in cookies]
    assert_same_rows(
        clusters_df.collect(), [*expected, ("a0", "a0", 1, 0), ("x", "x", 1, 1)]
    )


def test_shortest_paths_match_bfs_on_long_chain(spark):
    rng = random.Random(3)
    chain_nodes = [f"{number:04d}" for number in range(3000)]
    cycle_edges = [("x", "y"), ("y", "z"), ("z", "x"), ("z", chain_nodes[5])]
    edges = {
        *pairwise(chain_nodes),
        *cycle_edges,
        *(tuple(rng.sample(chain_nodes, 2)) for _ in range(6)),
    }
    start_nodes = [chain_nodes[0], chain_nodes[700], "alone"]
    expected = frontier = dict.fromkeys(start_nodes, (0, None))
    while frontier:
        outgoing_edges = sorted(
            (edge for edge in edges if edge[0] in frontier), reverse=True
        )
        frontier = {
            dst: (frontier[src][0] + 1, src)
            for src, dst in outgoing_edges
            if dst not in expected
        }
        expected = expected | frontier

    paths_df = find_shortest_paths(
        spark.createDataFrame(sorted(edges), ["source", "target"]),
        spark.createDataFrame([(node,) for node in start_nodes], ["node"]),
    )
    assert {row.node: (row.depth, row.via) for row in paths_df.collect()} == expected


def test_navigation_trees_are_independent_of_block_length(spark, odd_data):
    trees_df = graphs.navigation_trees(spark, odd_data, block_length=2)
    assert_matches_sql(trees_df, "navigation_trees", odd_data)
