"""Session anomaly detection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    map_from_arrays,
    struct,
)

from clickpath.functions.times import MINUTE
from clickpath.functions.values import is_event, total
from clickpath.operators.filters import filter_session_events
from clickpath.operators.ordering import number_rows
from clickpath.plans.common import load_events
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import stage
from clickpath.sources.tables import publish

# Bins are log2-scaled, so 64 of them cover any count.
_NUM_BINS = 64


def unusual_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    unusual_share: float = 0.01,
) -> DataFrame:
    """Rank all sessions by anomaly score and flag the top ``unusual_share`` fraction.

    The model is one log2-binned histogram per feature (``trait``), which, unlike a mean, is
    robust to outliers. ``score`` sums the surprisal of a session's bins, in bits.
    ``rarest_trait`` names the largest contributor, which can point to a bot or a broken tag.
    """
    sessions = stage(build_session_features(load_events(spark, data_dir, shop)))
    feature_cols = sessions.columns[len(SESSION_KEY) :]
    bins = map_from_arrays(lit(feature_cols), array(*map(_log2_bin, feature_cols)))
    counts = (
        sessions.select(explode(bins).alias("trait", "bin"))
        .groupBy("trait", "bin")
        .count()
    )
    histograms = publish(counts, out_dir, "session_trait_histograms")
    scored = with_anomaly_score(sessions, feature_cols, histograms).withColumn(
        "usualness", -col("score")
    )
    ranked = number_rows(scored, ["usualness", *SESSION_KEY], "unusual_rank").drop(
        "usualness"
    )
    num_anomalies = math.ceil(unusual_share * sessions.count())
    return ranked.withColumn("is_unusual", col("unusual_rank") <= num_anomalies)


def build_session_features(events: DataFrame) -> DataFrame:
    """Compute volume, event rate and completeness features for each session."""
    duration = F.max("event_ts") - F.min("event_ts")
    event_count = F.count("*")
    page_views = count_if(is_event("page_view"))
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            event_count.alias("events"),
            (duration / MINUTE).alias("minutes"),
            (event_count / (1 + duration / MINUTE)).alias("events_per_minute"),
            (event_count / (1 + page_views)).alias("events_per_page_view"),
            (page_views / (1 + F.count("engagement_time_msec"))).alias(
                "views_per_engagement"
            ),
            total(array_size("items")).alias("item_lines"),
            count_if(is_event("session_start")).alias("start_events"),
            count_if(is_event("purchase")).alias("purchases"),
            count_if(col("page_location").isNull()).alias("events_without_url"),
        )
    )


def with_anomaly_score(
    sessions: DataFrame, feature_cols: list[str], histograms: DataFrame
) -> DataFrame:
    """Add ``score`` and ``rarest_trait``. The histograms are small enough to inline as literals."""
    counts = {trait: [0] * _NUM_BINS for trait in feature_cols}
    for trait, bin_index, count in histograms.collect():
        counts[trait][bin_index] = count

    def compute_surprisal(trait: str) -> Column:
        smoothed_total = sum(counts[trait]) + 1
        bits_sql = ", ".join(
            f"{math.log2(smoothed_total / (n + 1))}D" for n in counts[trait]
        )
        return get(expr(f"array({bits_sql})"), _log2_bin(trait))

    surprisals = {trait: compute_surprisal(trait) for trait in feature_cols}
    structs = [
        struct(bits.alias("bits"), lit(t).alias("trait"))
        for t, bits in surprisals.items()
    ]
    return sessions.withColumns(
        {"score": sum(surprisals.values()), "rarest_trait": greatest(*structs)["trait"]}
    )


def _log2_bin(trait: str) -> Column:
    return floor(log2(col(trait) + 1)).cast("int")
