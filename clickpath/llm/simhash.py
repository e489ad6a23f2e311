"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Identical fingerprints share a leaf, so exact duplicates cost no more than a single text. The bits
are split into more blocks than the maximum Hamming distance, so two nearby fingerprints must match
on some blocks. For each combination of blocks, the matching fingerprints form a trie that is
self-joined: node pairs are traversed top-down and pruned once their prefixes exceed the distance.

Spark traverses the upper levels of any trie too large for one task, and tasks traverse the rest.
Each task emits only a spanning forest of the edges it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from clickpath.llm import arrays
from clickpath.llm.columns import (
    KEY_TYPE,
    indices,
    wrap_with_key,
    let,
    row_key,
    shingle_at,
    unwrap_docs,
    text_or_empty,
    split_words,
)
from clickpath.llm.runtime import Batches, Columns, map_batches, stage
from clickpath.llm.salting import salted_join
from clickpath.llm.trie import Tries, label_components
from clickpath.operators.graphs import find_component_roots
from clickpath.operators.joins import attach
from clickpath.operators.ordering import top_n_per_group

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_LEAVES = 20_000

_BITS = 64
_BITS_PER_LEVEL = 4
_TYPICAL_LEAVES = 64
_LEAVES_PER_BATCH = 50_000
_HASHES_PER_BATCH = 1 << 15
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates;
    ties give 0. Only A to Z are lowercased. A text shorter than ``shingle_words`` is treated as one
    shingle. Null texts and texts with no words get fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(
            size(words) - shingle_words + 1, least(size(words), lit(1))
        )
        return transform(
            indices(n_shingles),
            lambda start: xxhash64(shingle_at(words, start, shingle_words)),
        )

    words = split_words(translate(text_or_empty(), _UPPER, _UPPER.lower()))
    hashed = docs.select(
        row_key().alias("key"), let(words, hash_shingles).alias("hashes")
    )
    return map_batches(hashed, _vote, f"key {KEY_TYPE}, fingerprint long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the component's
    smallest id) and ``keeper`` (the key of its canonical row). Null texts and texts with no words
    have fingerprint 0 and are matched like any other. Null ids sort last. Duplicate rows share a
    component, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("key.doc_id").alias("last"), "key")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("count")
        )
    )
    edges = find_hamming_edges(distinct.select("fingerprint"), max_distance, max_leaves)
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", coalesce("root", "fingerprint").alias("root"), "first"
    )
    canonical_keys = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("keeper")
    )
    components = salted_join(with_roots, canonical_keys, roots.groupBy("root").count())
    return salted_join(fingerprints, components, distinct.drop("first")).select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = stage(components.select(col("keeper").alias("key")).distinct())
    deduplicated = top_n_per_group(wrap_with_key(docs), 1, ["key"], ["key"])
    return unwrap_docs(deduplicated.join(canonical_keys, "key", "semi"))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return (``high``, ``low``) edges over the given distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    ``max_leaves`` caps the leaves under a node sent to a task and does not affect the components.
    """
    if not 0 <= max_distance <= _BITS // 4:
        raise ValueError(
            f"max_distance must lie between 0 and {_BITS // 4}, not {max_distance}"
        )
    masks = _build_block_masks(max_distance, fingerprints.count())
    trie_ids = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    leaves = fingerprints.select(explode(array(*trie_ids)).alias("trie"), "fingerprint")
    candidates = reduce(
        DataFrame.unionByName, _walk_upper_levels(leaves, max_distance, max_leaves)
    )
    sorted_df = candidates.repartition("pair").sortWithinPartitions("pair")
    return map_batches(
        sorted_df, _join_nodes, "high long, low long", max_distance=max_distance
    )


def _build_block_masks(max_distance: int, n_leaves: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match on at least one.

    The masks are wide enough to keep the tries small.
    """
    n_matching = 1
    while n_leaves > _TYPICAL_LEAVES * 2 ** (
        _BITS * n_matching / (max_distance + n_matching)
    ):
        n_matching += 1
    blocks = np.array_split(
        1 << np.arange(_BITS, dtype=np.uint64), max_distance + n_matching
    )
    masks = [
        np.concatenate(subset).sum() for subset in combinations(blocks, n_matching)
    ]
    return np.array(masks).view(np.int64).tolist()


def _walk_upper_levels(
    leaves: DataFrame, max_distance: int, max_leaves: int
) -> Iterator[DataFrame]:
    """Yield ``pair``, ``side`` and ``fingerprint`` for each level's node pairs that fit a task."""
    large_tries = stage(
        leaves.groupBy("trie").count().filter(col("count") > max_leaves)
    )
    small_trie_leaves = attach(leaves, large_tries, ["trie"], "anti")
    yield small_trie_leaves.select(
        col("trie").alias("pair"), lit(0).alias("side"), "fingerprint"
    )

    left, right = col("left"), col("right")
    pairs = large_tries.select("trie", lit(0).alias("left"), lit(0).alias("right"))
    for depth in count(_BITS_PER_LEVEL, _BITS_PER_LEVEL):
        if pairs.isEmpty():
            return
        node_leaves = attach(leaves, large_tries, ["trie"], "semi").withColumn(
            "node", shiftrightunsigned("fingerprint", _BITS - depth)
        )
        child_pairs = stage(_expand_child_pairs(pairs, node_leaves, max_distance))
        fits_in_task = col("leaves") <= max_leaves
        sides = child_pairs.filter(fits_in_task).select(
            "trie",
            xxhash64("trie", lit(depth), left, right).alias("pair"),
            posexplode(array_distinct(array(left, right))).alias("side", "node"),
        )
        yield node_leaves.join(sides, ["trie", "node"]).select(
            "pair", "side", "fingerprint"
        )
        pairs = child_pairs.filter(~fits_in_task).drop("leaves")


def _expand_child_pairs(
    pairs: DataFrame, node_leaves: DataFrame, max_distance: int
) -> DataFrame:
    """Expand each (``left``, ``right``) node pair into its child pairs within ``max_distance``."""
    parent = shiftrightunsigned("node", _BITS_PER_LEVEL)
    nodes = (
        node_leaves.groupBy("trie", "node")
        .count()
        .select("trie", parent, "node", "count")
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.toDF("trie", side, "child", f"{side}_leaves"), ["trie", side]
        )
        pairs = pairs.drop(side).withColumnRenamed("child", side)
    distance = bit_count(col("left").bitwiseXOR(col("right")))
    # Flip the sign bit so that signed values compare as unsigned.
    left, right = (
        col(side).bitwiseXOR(-(1 << _BITS - 1)) for side in ("left", "right")
    )
    return pairs.filter((left <= right) & (distance <= max_distance)).select(
        "trie", "left", "right", greatest("left_leaves", "right_leaves").alias("leaves")
    )


def _vote(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        hashes = batch["hashes"].values.to_numpy()
        bounds = batch["hashes"].offsets.to_numpy()
        bit_counts = np.zeros((len(batch), _BITS), np.int64)
        for row, (start, end) in enumerate(pairwise(bounds.tolist())):
            for chunk_start in range(start, end, _HASHES_PER_BATCH):
                chunk = hashes[chunk_start : min(end, chunk_start + _HASHES_PER_BATCH)]
                bit_counts[row] += (
                    np.unpackbits(chunk.view(np.uint8))
                    .reshape(-1, _BITS)
                    .sum(0, np.uint16)
                )
        yield batch["key"], np.packbits(2 * bit_counts > np.diff(bounds)[:, None]).view(
            np.int64
        )


def _join_nodes(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_group(batches, "pair", _LEAVES_PER_BATCH):
        keys = batch["fingerprint"].to_numpy().view(np.uint64)
        pair_ids = np.cumsum(arrays.run_starts(batch["pair"].to_numpy()))
        node_ids = 2 * pair_ids + batch["side"].to_numpy()
        order = np.lexsort([keys, node_ids])
        keys = keys[order]
        bounds = arrays.run_bounds(node_ids[order])
        tries = Tries(keys, bounds)
        pair_bounds = arrays.run_bounds(node_ids[order][bounds[:-1]] // 2)
        left_roots = tries.roots[pair_bounds[:-1]]
        right_roots = tries.roots[pair_bounds[1:] - 1]
        matches = tries.close_leaves(left_roots, right_roots, max_distance)

        distinct, vertex_ids = np.unique(keys.view(np.int64), return_inverse=True)
        edges = ((vertex_ids[left], vertex_ids[right]) for left, right in matches)
        component_min = distinct[label_components(len(distinct), edges)]
        yield distinct[component_min != distinct], component_min[
            component_min != distinct
        ]
