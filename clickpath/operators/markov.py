"""Success probabilities of an absorbing Markov chain, with each state removed in turn.

A chain is a table of ``origin``, ``target`` and ``steps``, the observed transition count.
It begins in ``START`` and ends in ``SUCCESS`` or ``FAILURE``.

The result derives from three sums of walk weights per state: start to state, state to itself, and
state to success. These are computed exactly, at any scale, by state elimination. Rare states, which
free-text values produce in unbounded numbers, have few neighbours and are eliminated with joins.
The remaining dense core is solved by tiled matrix inversion.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from clickpath.operators.joins import attach
from clickpath.operators.ordering import number_rows
from clickpath.sources.scratch import RollingStage, stage

START = "START"
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

TILE_STATES = 1_000

# A state is rare if eliminating it creates at most this many edges.
_MAX_NEW_EDGES = 400
# Elimination repeats while each pass removes at least this fraction and this number of states.
_MIN_ELIMINATION_FRACTION = 0.1
_MIN_ELIMINATION_STATES = 32
_EPSILON = 1e-12


def compute_removal_probabilities(
    chain: DataFrame, tile_states: int = TILE_STATES
) -> DataFrame:
    """Compute the probability of success ``without`` visiting and ``through`` each ``state``."""
    checkpoint = RollingStage()
    edges = checkpoint(_build_transition_edges(chain))
    while (rare_states := _find_rare_states(edges)) is not None:
        edges = checkpoint(_eliminate_states(edges, rare_states))
    walks = stage(_compute_walk_weights(edges, tile_states))

    baseline = zeroifnull(walks.filter(col("state") == START).select("onward").scalar())
    through_prob = zeroifnull(col("arriving") / col("returning") * col("onward"))
    probs = {"without": baseline - through_prob, "through": through_prob}
    return walks.filter(col("state") != START).select(
        "state",
        *(
            when(p > _EPSILON * baseline, p).otherwise(0.0).alias(n)
            for n, p in probs.items()
        ),
    )


def _node(name: str, is_inner: Column | bool) -> Column:
    return struct(col(name).alias("name"), lit(is_inner).alias("is_inner"))


def _build_transition_edges(chain: DataFrame) -> DataFrame:
    """Build edges weighted by transition probability.

    Each state also gets an auxiliary outer node where its walks begin and end. Only inner nodes
    are eliminated; outer nodes, ``START`` and ``SUCCESS`` are retained.
    """
    out_totals = chain.groupBy("origin").agg(F.sum("steps").alias("all_steps"))
    transitions = attach(
        chain.filter(col("target") != FAILURE), out_totals, ["origin"]
    ).select(
        _node("origin", col("origin") != START),
        _node("target", col("target") != SUCCESS),
        col("steps") / col("all_steps"),
    )
    states = out_totals.filter(col("origin") != START)
    inner = _node("origin", True)
    outer = _node("origin", False)
    weight = lit(1.0)
    edges = transitions.union(states.select(outer, inner, weight)).union(
        states.select(inner, outer, weight)
    )
    return edges.toDF("origin", "target", "weight")


def _find_rare_states(edges: DataFrame) -> DataFrame | None:
    """Return an independent set of rare states, or None if there are too few to justify a pass."""
    links = edges.filter(col("origin") != col("target"))
    endpoints = links.select(
        posexplode(array("origin", "target")).alias("side", "node")
    )
    fill_in = count_if(col("side") == 0) * count_if(col("side") == 1)
    costs = endpoints.filter("node.is_inner").groupBy("node").agg(fill_in.alias("made"))
    is_rare = col("made") <= _MAX_NEW_EDGES
    num_states, num_candidates = costs.agg(count("*"), count_if(is_rare)).first()
    min_states = max(_MIN_ELIMINATION_STATES, _MIN_ELIMINATION_FRACTION * num_states)
    if num_candidates < min_states:
        return None
    ranks = stage(
        costs.filter(is_rare).select("node", struct("made", F.hash("node"), "node"))
    )
    conflicts = links.join(ranks.toDF("origin", "one"), "origin").join(
        ranks.toDF("target", "other"), "target"
    )
    selected = stage(
        ranks.select("node").subtract(
            conflicts.select(greatest("one", "other")["node"])
        )
    )
    return selected if selected.count() >= min_states else None


def _eliminate_states(edges: DataFrame, rare_states: DataFrame) -> DataFrame:
    """Replace rare states with predecessor-to-successor edges, accounting for self-loops."""
    origin = col("origin")
    target = col("target")
    weight = col("weight")
    links = edges.filter(origin != target)
    self_loops = (
        edges.filter(origin == target).select(origin, weight).toDF("node", "stay")
    )
    # Edges between auxiliary outer nodes are only read if they are self-loops.
    is_needed = (
        origin["is_inner"]
        | target["is_inner"]
        | (origin == target)
        | (origin["name"] == START)
        | (target["name"] == SUCCESS)
    )
    shortcuts = (
        rare_states.join(self_loops, "node", "left")
        .join(links.toDF("origin", "node", "before"), "node")
        .join(links.toDF("node", "target", "after"), "node")
        .filter(is_needed)
        .select(origin, target, col("before") * col("after") / (1 - zeroifnull("stay")))
    )
    remaining = edges
    for endpoint in ("origin", "target"):
        remaining = attach(remaining, rare_states.toDF(endpoint), [endpoint], "anti")
    return (
        remaining.union(shortcuts)
        .groupBy(origin, target)
        .agg(F.sum(weight).alias("weight"))
    )


def _compute_walk_weights(edges: DataFrame, tile_states: int) -> DataFrame:
    """Compute the total ``arriving``, ``returning`` and ``onward`` walk weights per ``state``."""
    nodes = (
        edges.filter("origin.is_inner").select(col("origin").alias("node")).distinct()
    )
    node_ids = stage(number_rows(nodes, ["node"], "number"))
    indexed = stage(
        attach(edges, node_ids.toDF("origin", "row"), ["origin"], "left")
        .transform(attach, node_ids.toDF("target", "column"), ["target"], "left")
        .select("origin.name", "target.name", "row", "column", "weight")
        .toDF("origin", "target", "row", "column", "weight")
    )
    from_outer = col("row").isNull()
    to_outer = col("column").isNull()
    fundamental = _compute_fundamental_matrix(
        indexed.dropna().drop("origin", "target"), node_ids.count(), tile_states
    )
    inbound = indexed.filter(from_outer & ~to_outer).select(
        "origin", "column", "weight"
    )
    outbound = indexed.filter(~from_outer & to_outer).select("row", "target", "weight")
    inbound = inbound.toDF("origin", "row", "a")
    outbound = outbound.toDF("column", "target", "b")

    def sum_walk_weights(df: DataFrame, *keys: str) -> DataFrame:
        factors = [col(name) for name in ("a", "weight", "b") if name in df.columns]
        return df.groupBy(*keys).agg(F.sum(math.prod(factors)).alias("weight"))

    from_start = col("origin") == START
    to_success = col("target") == SUCCESS
    to_self = col("origin") == col("target")
    visits = sum_walk_weights(
        inbound.filter(from_start).join(fundamental, "row"), "origin", "column"
    )
    success_probs = sum_walk_weights(
        outbound.filter(to_success).join(fundamental, "column"), "row", "target"
    )
    indirect_walks = [
        attach(outbound, visits, ["column"]),
        attach(inbound.filter(~from_start), success_probs, ["row"]),
        inbound.join(outbound, to_self).join(fundamental, ["row", "column"]),
    ]
    walks = indexed.filter(from_outer & to_outer).select("origin", "target", "weight")
    for walk_df in indirect_walks:
        walks = walks.union(sum_walk_weights(walk_df, "origin", "target"))
    walk_types = {
        "arriving": from_start & ~to_success,
        "returning": to_self,
        "onward": to_success,
    }
    state = when(to_success, col("origin")).otherwise(col("target"))
    return walks.groupBy(state.alias("state")).agg(
        *(
            F.sum(when(cond, col("weight"))).alias(name)
            for name, cond in walk_types.items()
        )
    )


def _compute_fundamental_matrix(
    transitions: DataFrame, num_states: int, tile_states: int
) -> DataFrame:
    """Invert ``I - transitions`` using block Gauss-Jordan elimination on square tiles.

    In each step, a task needs four tiles: its own, the pivot, and the two that link them.
    """
    num_tiles = max(1, math.ceil(num_states / tile_states))
    tile_size = max(1, math.ceil(num_states / num_tiles))

    def update_tile(key: tuple, entries: pa.Table) -> pa.Table:
        tile_row, tile_col, pivot = (part.as_py() for part in key)
        rows, columns = (entries[name].to_numpy() - 1 for name in ("row", "column"))
        weights = entries["weight"].to_numpy()

        def get_tile(i: int, j: int) -> np.ndarray:
            dense = np.zeros((tile_size, tile_size))
            mask = (rows // tile_size == i) & (columns // tile_size == j)
            np.add.at(
                dense,
                (rows[mask] % tile_size, columns[mask] % tile_size),
                weights[mask],
            )
            return dense

        result = np.linalg.inv(np.eye(tile_size) - get_tile(pivot, pivot))
        result = result if tile_row == pivot else get_tile(tile_row, pivot) @ result
        result = result if tile_col == pivot else result @ get_tile(pivot, tile_col)
        result = (
            result
            if pivot in (tile_row, tile_col)
            else result + get_tile(tile_row, tile_col)
        )
        row, column = np.nonzero(result)
        indices = {
            "row": row + tile_row * tile_size + 1,
            "column": column + tile_col * tile_size + 1,
        }
        return pa.table({**indices, "weight": result[row, column]})

    # Add a zero entry to every diagonal tile so it is processed even if it has no transitions.
    padding = transitions.sparkSession.range(1, num_states + 1, tile_size, 1).select(
        "id", "id", lit(0.0)
    )
    matrix, checkpoint = transitions, RollingStage()
    for pivot in range(num_tiles):
        matrix = matrix.union(padding)
        for name, index_column in (("down", "row"), ("across", "column")):
            tile_id = floor((col(index_column) - 1) / tile_size)
            target_tiles = when(
                tile_id == pivot, lit(list(range(num_tiles)))
            ).otherwise(array(tile_id))
            matrix = matrix.withColumn(name, explode(target_tiles))
        grouped = matrix.withColumn("pivot", lit(pivot)).groupBy(
            "down", "across", "pivot"
        )
        matrix = checkpoint(
            grouped.applyInArrow(update_tile, "row long, column long, weight double")
        )
    return matrix
