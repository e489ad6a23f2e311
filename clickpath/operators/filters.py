"""Filters for expensive computed columns, and range predicates for file skipping."""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, when

from clickpath.functions.values import any_of, has_session_keys

_MAX_RANGES = 16


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows by ``condition`` while preventing predicate pushdown.

    Spark would push a plain filter below the projection and recompute a column for each reference.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events that have both a visitor ID and a session ID."""
    return filter_without_pushdown(
        events.filter(col("user_id").isNotNull()), has_session_keys()
    )


def build_range_filter(df: DataFrame, column: str, bucket: Column) -> Column:
    """Build a pushdown-friendly range predicate covering every value of a numeric column.

    One min/max range is collected per ``bucket``, so its cardinality must be bounded. Ranges are
    then merged across all but the widest gaps, so an outlier does not widen the other ranges.
    """
    stats = (
        df.groupBy(bucket)
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .collect()
    )
    bounds = sorted((row.low, row.high) for row in stats if row.low is not None)
    running_max = list(accumulate((high for _, high in bounds), max))
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: running_max[i - 1] - bounds[i][0]
    )
    splits = sorted({0, *gap_indices[: _MAX_RANGES - 1], len(bounds)})
    ranges = [
        col(column).between(bounds[start][0], running_max[end - 1])
        for start, end in pairwise(splits)
    ]
    return any_of(ranges) | (isnull(column) & lit(len(stats) > len(bounds)))
