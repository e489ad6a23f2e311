"""Session path ranking and sequential pattern mining over page types."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    lit,
    map_from_arrays,
    nvl2,
    size,
    sort_array,
    struct,
)

from clickpath.functions.times import period_index
from clickpath.functions.values import to_flag
from clickpath.operators import scans
from clickpath.operators.ordering import Sort, top_n_per_group
from clickpath.plans.common import load_visits
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage

SEPARATOR = ">"
MAX_PATTERN_LENGTH = 4


def top_session_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    top: int = 25,
    piece_length: int = 1000,
) -> DataFrame:
    """Rank the most common full page-type paths for purchasing and non-purchasing sessions.

    Consecutive visits of the same type count as one step. Paths are built in chunks of
    ``piece_length`` steps, which bounds the work per group without affecting the result.
    """
    chunks = load_visits(
        spark, data_dir, shop, partial(path_pieces, length=piece_length)
    )
    return rank_paths(stage(chunks), top)


def path_pieces(visits: DataFrame, sort: Sort, length: int) -> DataFrame:
    """Build each session's path string in numbered chunks of at most ``length`` steps."""
    steps = visits.filter(~col("page_type").eqNullSafe(col("next_page_type"))).select(
        *SESSION_KEY,
        "visit_num",
        to_flag(col("last_purchase_ts").isNotNull()).alias("purchased"),
        concat("page_type", nvl2("next_page_type", lit(SEPARATOR), lit(""))).alias(
            "text"
        ),
    )
    numbered = (
        sort(steps, SESSION_KEY, ["visit_num"]).scan(step=scans.row_number()).rows
    )
    chunk_index = period_index(col("step") - 1, length).alias("piece")
    return numbered.groupBy(*SESSION_KEY, "purchased", chunk_index).agg(
        _concat_sorted("text", by="step").alias("path"), count("*").alias("path_length")
    )


def rank_paths(chunks: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` most common full paths per value of ``purchased``.

    A multi-chunk path has at most as many sessions as its first chunk and sorts after it. It is
    therefore assembled only if that chunk would outrank the last of the top single-chunk paths,
    which normally prunes very long bot paths.
    """
    counts = _count_paths(chunks.filter(col("piece") == 0))
    has_next_chunk = col("path").endswith(SEPARATOR)
    sort_key = struct((-col("sessions")).alias("rarity"), "path")
    short_paths = _select_top_paths(counts.filter(~has_next_chunk), top)
    cutoff = short_paths.filter(col("path_rank") == top).select(
        "purchased", sort_key.alias("to_beat")
    )
    candidate_prefixes = (
        counts.filter(has_next_chunk)
        .join(cutoff, "purchased", "left")
        .filter(col("to_beat").isNull() | (sort_key < col("to_beat")))
    )
    candidate_sessions = chunks.filter(col("piece") == 0).join(
        candidate_prefixes, ["purchased", "path"], "semi"
    )
    long_paths = (
        chunks.join(candidate_sessions, SESSION_KEY, "semi")
        .groupBy(*SESSION_KEY, "purchased")
        .agg(
            _concat_sorted("path", by="piece").alias("path"),
            F.sum("path_length").alias("path_length"),
        )
    )
    totals = counts.groupBy("purchased").agg(F.sum("sessions").alias("all_sessions"))
    ranked = _select_top_paths(
        short_paths.drop("path_rank").unionByName(_count_paths(long_paths)), top
    )
    return ranked.join(totals, "purchased").select(
        "purchased",
        "path_rank",
        "path",
        "path_length",
        "sessions",
        (col("sessions") / col("all_sessions")).alias("share"),
    )


def _count_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("purchased", "path", "path_length").agg(
        count("*").alias("sessions")
    )


def _select_top_paths(counts: DataFrame, top: int) -> DataFrame:
    return top_n_per_group(
        counts, top, ["purchased"], [desc("sessions"), "path"], "path_rank"
    )


def _collect_sorted(value_col: str, by: str) -> Column:
    return sort_array(collect_list(struct(by, value_col)))[value_col]


def _concat_sorted(text_col: str, by: str) -> Column:
    return array_join(_collect_sorted(text_col, by), "")


def frequent_page_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    min_support: float = 0.02,
) -> DataFrame:
    """Mine sequential patterns of two to four page types that meet ``min_support``.

    The visits in a pattern need not be adjacent. ``purchase_sessions`` counts the sessions that
    contain both the pattern and a purchase.
    """
    sequences = load_visits(
        spark, data_dir, shop, partial(condensed_sequences, shop=shop)
    )
    sequence_counts = sequences.groupBy("types").agg(
        count("*").alias("sessions"), count_if("purchased").alias("purchase_sessions")
    )
    pattern_counts = stage(count_patterns(sequence_counts))
    total_sessions = (
        pattern_counts.filter(size("pattern") == 0).agg(F.sum("sessions")).scalar()
    )
    return pattern_counts.select(
        array_join("pattern", SEPARATOR).alias("pattern"),
        size("pattern").alias("pattern_length"),
        "sessions",
        (col("sessions") / total_sessions).alias("support"),
        "purchase_sessions",
    ).filter((col("pattern_length") >= 2) & (col("support") >= min_support))


def condensed_sequences(visits: DataFrame, sort: Sort, shop: Shop) -> DataFrame:
    """Reduce each session to a bounded sequence of page types that preserves its patterns.

    Any session containing a>b>c>d also matches it using the first a, the first b after that, the
    last d and the last c before that. It is therefore enough to keep the first and last visit of
    each type between any two points where a type occurs for the first or last time. With T page
    types, this keeps at most 2T(2T + 1) visits regardless of session length.
    """
    if len(shop.page_types) > 63:
        raise ValueError("patterns can be mined for at most 63 page types")
    bitmask_by_type = map_from_arrays(
        lit(list(shop.page_types)), lit([1 << i for i in range(len(shop.page_types))])
    )
    steps = visits.select(
        *SESSION_KEY,
        "visit_num",
        "page_type",
        element_at(bitmask_by_type, col("page_type")).alias("bit"),
        col("last_purchase_ts").isNotNull().alias("purchased"),
    )
    segmented = sort(steps, SESSION_KEY, ["visit_num"]).scan(
        types_before=scans.preceding_agg(scans.BIT_OR, "bit"),
        types_after=scans.following_agg(scans.BIT_OR, "bit"),
    )
    return (
        segmented.rows.groupBy(
            *SESSION_KEY, "purchased", "page_type", "types_before", "types_after"
        )
        .agg(
            array_distinct(array(F.min("visit_num"), F.max("visit_num"))).alias("kept")
        )
        .withColumn("visit_num", explode("kept"))
        .groupBy(*SESSION_KEY, "purchased")
        .agg(_collect_sorted("page_type", by="visit_num").alias("types"))
    )


def count_patterns(sequences: DataFrame) -> DataFrame:
    """Sum session counts for every observed pattern, including the empty pattern.

    Each pattern is extended with the first occurrence of each type in the remaining suffix, so a
    sequence yields each of its patterns exactly once.
    """
    stop_marker = lit(None).cast("string")
    patterns = sequences.withColumn("pattern", array().cast("array<string>"))
    for _ in range(MAX_PATTERN_LENGTH):
        candidate_types = array_append(array_distinct("types"), stop_marker)
        match_position = array_position("types", col("type"))
        patterns = patterns.withColumn(
            "type", explode_outer(candidate_types)
        ).withColumns(
            {
                "pattern": nvl2(
                    "type", array_append("pattern", col("type")), "pattern"
                ),
                "types": F.slice("types", match_position + 1, size("types")),
            }
        )
    return patterns.groupBy("pattern").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("purchase_sessions").alias("purchase_sessions"),
    )
