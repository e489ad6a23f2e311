"""Skew-tolerant ordered processing per key.

A window sends each group to a single task. That works for almost every visitor, but not for a
cookie shared by many bots, or for rows without a cookie. ``apply_by_key`` detects these hot keys
by sampling and runs the same steps in two ways:

* Regular keys are shuffled once, and every step uses plain windows on that partitioning.
* Rows with hot keys are split into consecutive slices of bounded size. Each slice gets its own
  window, and a table with one row per slice carries results across slice boundaries.

The sample also determines the task count, so larger inputs produce more tasks rather than larger
ones. Both paths return the same rows, so sampling only affects load balancing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    grouping,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    width_bucket,
)
from pyspark.sql.types import IntegralType

from clickpath.operators.scans import Scan, row_number
from clickpath.session import estimate_num_tasks
from clickpath.sources.scratch import stage

# Session setting: target rows per sort task. Spark would size tasks by compressed bytes,
# which are a small fraction of what a chain of sorts holds in memory.
TASK_ROWS_SETTING = "spark.clickpath.taskRows"
DEFAULT_TASK_ROWS = 100_000
# Session setting: a key with more rows than this is always sliced.
MAX_GROUP_ROWS_SETTING = "spark.clickpath.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 3 * DEFAULT_TASK_ROWS
# Smaller keys are worth slicing if they exceed this row count and this multiple of rows per core.
MIN_HOT_ROWS = 100_000
MIN_HOT_SHARES = 2
# With more hot keys than this, all rows are sliced instead of listing the keys in a filter.
MAX_LISTED_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 500
# Target a slice size well below the limit, so that uneven slices still fit.
_EVEN_SLICES_PER_LIMIT = 64
_RANGE_SLICES_PER_LIMIT = 4


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered ascending with nulls first. Null keys also form groups."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without internal helper columns."""
        return self.frame.drop("_part", "_slice", "_row")

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add a column for each scan. Scans can reference columns added by earlier calls."""
        columns = {
            name: scan.finish(
                scan.within(_build_window_spec(self.keys, self.order, scan))
            )
            for name, scan in scans.items()
        }
        return self.with_columns(**columns)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns from plain expressions."""
        return replace(self, frame=self.frame.withColumns(columns))


@dataclass(frozen=True)
class SlicedGroups(OrderedGroups):
    """``OrderedGroups`` split into slices. The ``_part`` struct identifies each row's slice.

    If ``tasks`` is set, the first scan repartitions the slices into that many partitions. Later
    scans reuse the partitioning.
    """

    tasks: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedGroups:
        """Build from rows whose ``_slice`` column is non-decreasing in sort order."""
        return cls(rows.withColumn("_part", struct(*keys, "_slice")), keys, order)

    def scan(self, **scans: Scan) -> OrderedGroups:
        per_slice = {
            name: s.within(_build_window_spec(["_part"], self.order, s))
            for name, s in scans.items()
        }
        partitioned = (
            self.frame.repartition(self.tasks, "_part") if self.tasks else self.frame
        )
        joined = partitioned.withColumns(per_slice).join(
            self._inheritance(scans), "_part", "left"
        )
        merged = {
            name: scan.finish(scan.merged(col(name), col("_inherited")[name]))
            for name, scan in scans.items()
        }
        return replace(
            self, frame=joined.withColumns(merged).drop("_inherited"), tasks=None
        )

    def _inheritance(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the scan state carried into each slice from the other slices of its group."""
        sort_key = struct(*self.order)
        summaries = self.frame.groupBy("_slice", *self.keys).agg(
            *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
        )
        carry_columns = [
            scan.inherited(
                col(name), _build_window_spec(self.keys, ["_slice"], scan)
            ).alias(name)
            for name, scan in scans.items()
        ]
        slices = summaries.select(
            struct(*self.keys, "_slice").alias("_part"),
            struct(*carry_columns).alias("_inherited"),
            count("*").over(Window.partitionBy(*self.keys)).alias("_slices"),
        )
        return stage(slices.filter(col("_slices") > 1).drop("_slices"))


# Sort strategy: builds a step's ordered groups from the rows, group keys and sort columns.
Sort = Callable[[DataFrame, Sequence[str], Sequence[str]], OrderedGroups]


def in_whole_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Build unsliced groups; the ``Sort`` strategy for groups that each fit in one task."""
    return OrderedGroups(rows, keys, order)


Step = Callable[[DataFrame, Sort], DataFrame]

# Repartitions rows without splitting any group, given the rows and the required task count.
Partitioner = Callable[[DataFrame, int], DataFrame]


def apply_by_key(
    rows: DataFrame, key: str, *steps: Step, deal: Partitioner | None = None
) -> DataFrame:
    """Apply ``steps`` in sequence to the rows for each value of ``key``.

    A step is called as ``step(rows, sort)`` and gets ordered groups from
    ``sort(rows, keys, order)``. No group may span multiple values of ``key``. Pass only the
    required columns, because rows with hot keys are staged to storage. The remaining rows are
    hash-partitioned by ``key``, or repartitioned by the custom partitioner ``deal``.
    """

    def run_steps(df: DataFrame, sort: Sort) -> DataFrame:
        for step in steps:
            df = step(df, sort)
        return df

    def repartition(df: DataFrame) -> DataFrame:
        num_tasks = _get_num_sort_tasks(rows, regular_row_count)
        if deal:
            return deal(df, num_tasks or 1)
        return df.repartition(num_tasks, key) if num_tasks else df.repartition(key)

    limit, hot_keys, regular_row_count = _find_hot_keys(rows, key, is_hashed=not deal)
    if not hot_keys:
        return run_steps(repartition(rows), in_whole_groups)
    sliced_sort = partial(_sort_in_slices, limit=limit)
    if len(hot_keys) > MAX_LISTED_KEYS:
        return run_steps(rows, sliced_sort)
    non_null_keys = [value for value in hot_keys if value is not None]
    is_hot = when(col(key).isNull(), None in hot_keys).otherwise(
        col(key).isin(non_null_keys)
    )
    regular_df = run_steps(repartition(rows.filter(~is_hot)), in_whole_groups)
    return regular_df.unionByName(run_steps(rows.filter(is_hot), sliced_sort))


def apply_by_visitor(
    rows: DataFrame, *steps: Step, deal: Partitioner | None = None
) -> DataFrame:
    """Run ``apply_by_key`` on ``user_id``; day, session and visit groups never span visitors."""
    return apply_by_key(rows, "user_id", *steps, deal=deal)


def number_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number as ``name``. All rows form one group, sliced if large."""

    def add_row_number(df: DataFrame, sort: Sort) -> DataFrame:
        return sort(df, ["_all"], order).scan(**{name: row_number()}).rows.drop("_all")

    return apply_by_key(stage(rows.withColumn("_all", lit(0))), "_all", add_row_number)


def top_n_per_group(
    rows: DataFrame,
    n: int,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank``.

    Hot groups need no slicing here: Spark applies the limit in every task before the shuffle.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_num).filter(col(rank) <= n)


def _get_rows_per_task(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _get_num_sort_tasks(rows: DataFrame, row_count: float) -> int | None:
    """Return the task count for ``row_count`` rows, or None to defer to Spark if one suffices."""
    per_task = _get_rows_per_task(rows)
    return (
        estimate_num_tasks(rows.sparkSession, row_count, per_task)
        if row_count > per_task
        else None
    )


def _find_hot_keys(
    rows: DataFrame, key: str, is_hashed: bool
) -> tuple[int, list, float]:
    """Detect hot keys by sampling.

    Returns the maximum rows per key that one task should sort, the keys to slice, and the
    estimated number of remaining rows.
    """
    spark = rows.sparkSession
    per_task = _get_rows_per_task(rows)
    max_limit = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    min_limit = min(max_limit, MIN_HOT_ROWS)
    candidate_threshold = min(min_limit, per_task)
    sample_rate = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / candidate_threshold)
    key_counts = (
        rows.select(key)
        .sample(sample_rate, seed=0)
        .rollup(key)
        .agg(
            (count("*") / sample_rate).alias("_size"), grouping(key).alias("_is_total")
        )
        .filter((col("_size") > candidate_threshold) | (col("_is_total") == 1))
        .orderBy(desc("_is_total"), desc("_size"))
        .take(MAX_LISTED_KEYS + 2)
    )
    if not key_counts:
        return min_limit, [], 0
    total, *candidates = key_counts
    rows_per_core = total["_size"] / spark.sparkContext.defaultParallelism
    limit = min(max_limit, max(min_limit, int(MIN_HOT_SHARES * rows_per_core)))
    hot = [row for row in candidates if row["_size"] > limit]
    if hot and is_hashed:
        # Several large keys can hash to one task, and slicing them too requires no extra passes.
        hot = [row for row in candidates if row["_size"] > min(limit, per_task)]
    return (
        limit,
        [row[key] for row in hot],
        total["_size"] - sum(row["_size"] for row in hot),
    )


def _sort_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> OrderedGroups:
    """Split groups into ordered slices; the ``Sort`` strategy for hot keys.

    The input is read once, and later passes read a staged copy. Equal-width buckets on the first
    sort column, usually time, define slices without a shuffle. If rows are too skewed for that,
    as with bursts or many duplicates, range partitioning is used instead.
    """
    # Row IDs are the final tiebreaker. Materialize them first, as a task retry could change them.
    rows = stage(
        rows.withColumn("_row", monotonically_increasing_id()), compression="zstd"
    )
    order = [*order, "_row"]
    is_integral = isinstance(rows.schema[order[0]].dataType, IntegralType)
    sort_value = col(order[0]).cast("double") if is_integral else lit(0.0)
    row_count, low, high = rows.agg(
        count("*"), F.min(sort_value), F.max(sort_value) + 1
    ).first()
    if row_count <= limit:
        return OrderedGroups(rows, keys, order)
    min_slices = math.ceil(row_count / limit)
    num_tasks = _get_num_sort_tasks(rows, row_count)
    slice_id = width_bucket(
        sort_value, lit(low), lit(high), min_slices * _EVEN_SLICES_PER_LIMIT
    )
    bucketed = rows.withColumn("_slice", slice_id)
    if bucketed.groupBy(*keys, "_slice").count().filter(col("count") > limit).isEmpty():
        return replace(SlicedGroups.of(bucketed, keys, order), tasks=num_tasks)
    partitioned = rows.repartitionByRange(
        min_slices * _RANGE_SLICES_PER_LIMIT, *keys, *order
    )
    sliced = stage(
        partitioned.withColumn("_slice", spark_partition_id()), compression="zstd"
    )
    return replace(SlicedGroups.of(sliced, keys, order), tasks=num_tasks)


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], scan: Scan
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(desc if scan.backwards else asc, order)
    )
