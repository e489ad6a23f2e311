"""Iterative graph algorithms implemented with joins and aggregations.

Neighbours are aggregated with sum or min and never collected, so high-degree nodes are partially
aggregated before the shuffle. State is staged every few iterations to truncate the lineage and
survive executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from clickpath.operators.joins import attach
from clickpath.sources.scratch import RollingStage, stage

ITERATIONS_PER_STAGE = 8

# Only edges on a cycle with no entry point reach this length; uncapped, they would double forever.
_MAX_DEPTH = 2**31


def weighted_page_rank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``source``, ``target`` and ``weight``.

    Every node must appear as a source, with a null target if necessary. Iteration stops when the
    remaining relative change in every score, extrapolated at the worst-case convergence rate,
    is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    out_weight = F.sum(when(col("target").isNotNull(), col("weight")))
    nodes = stage(
        links.groupBy(col("source").alias("node"))
        .agg(out_weight.alias("out"))
        .withColumn("id", monotonically_increasing_id())
    )
    transitions = (
        links.join(nodes.toDF("source", "out", "id"), "source")
        .join(nodes.select("node", "id").toDF("target", "to"), "target")
        .select("id", "to", (damping * col("weight") / col("out")).alias("chance"))
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    edges = stage(transitions.union(nodes.select("id", "id", lit(0.0))))

    score = col("score")
    decay = damping**ITERATIONS_PER_STAGE
    state = nodes.select(
        "id", "out", lit(1.0).alias("score"), lit(0.0).alias("earlier")
    )
    checkpoint = RollingStage()
    while True:
        num_nodes, total_mass, dangling_mass, max_change = state.agg(
            F.count("*"),
            F.sum(score),
            F.sum(when(col("out").isNull(), score).otherwise(0)),
            F.max(F.abs(1 - col("earlier") / score)),
        ).first()
        if not num_nodes or max_change * decay / (1 - decay) < tolerance:
            return state.join(nodes, "id").select(
                "node", (score / total_mass).alias("score")
            )
        teleport_score = (
            (1 - damping) * total_mass + damping * dangling_mass
        ) / num_nodes
        scores = state.select("id", score)
        for _ in range(ITERATIONS_PER_STAGE):
            scores = (
                attach(edges, scores, ["id"])
                .groupBy(col("to").alias("id"))
                .agg((teleport_score + F.sum(score * col("chance"))).alias("score"))
            )
        state = checkpoint(
            scores.join(state.select("id", "out", score.alias("earlier")), "id")
        )


def find_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Find shortest paths along ``source``/``target`` edges from any ``node`` in ``start_nodes``.

    Returns each reachable ``node`` with its ``depth`` in hops and ``via``, its smallest
    predecessor on a shortest path. Distances propagate until none improves. If convergence is
    slow, as on a crawler's long path, non-branching chains are halved after every stage.
    """
    # Zero-length self-loops carry known paths into the next iteration.
    nodes = edges.select("target").union(start_nodes).distinct()
    self_loops = nodes.select("target", "target", lit(0), lit(None))
    hops = edges.select("source", "target", lit(1).cast("long"), "source")
    checkpoint_links = RollingStage()
    checkpoint_paths = RollingStage()
    links = checkpoint_links(
        hops.union(self_loops).toDF("node", "target", "length", "last_stop")
    )
    paths = start_nodes.withColumns({"depth": lit(0), "via": lit(None).cast("string")})
    for stage_number in count(1):
        paths = paths.withColumn("is_new", lit(True))
        for _ in range(ITERATIONS_PER_STAGE):
            paths = _propagate_paths(paths, links)
        paths = checkpoint_paths(paths)
        if paths.filter("is_new").isEmpty():
            return paths.select("node", col("depth").cast("int"), "via")
        if stage_number > 1:
            links = checkpoint_links(_shortcut_chains(links, start_nodes))


def _propagate_paths(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Extend each new path to the node's neighbours and keep the shortest path per node."""
    depth = col("depth") + col("length")
    is_self_loop = col("length") == 0
    via = when(is_self_loop, col("via")).otherwise(col("last_stop"))
    candidate = struct(
        depth.alias("depth"), via.alias("via"), (~is_self_loop).alias("is_new")
    )
    return (
        attach(links, paths, ["node"])
        .filter(is_self_loop | col("is_new"))
        .groupBy("target")
        .agg(F.min(candidate).alias("best"))
        .select(col("target").alias("node"), "best.*")
    )


def _shortcut_chains(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Move the outgoing edges of each non-start node with in-degree 1 to its predecessor."""
    length = col("length")
    sole_predecessors = (
        links.filter(length > 0)
        .groupBy("target")
        .agg(
            F.count("*").alias("ways"),
            F.min("node").alias("origin"),
            F.min(length).alias("lead"),
        )
        .filter(col("ways") == 1)
        .withColumnRenamed("target", "node")
        .join(start_nodes, "node", "anti")
    )
    can_shortcut = col("origin").isNotNull() & length.between(1, _MAX_DEPTH)
    return attach(links, sole_predecessors, ["node"], "left").select(
        when(can_shortcut, col("origin")).otherwise(col("node")).alias("node"),
        "target",
        when(can_shortcut, length + col("lead")).otherwise(length).alias("length"),
        "last_stop",
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    Input and output have the columns ``high`` and ``low``, with ``high > low``. Uses the
    alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond"; even a long chain takes only a logarithmic number of iterations.
    """
    checkpoint = RollingStage()
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = attach(
        edges, _lowest_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = attach(edges, _lowest_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
