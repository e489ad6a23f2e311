"""Window functions that can be computed on consecutive slices of a group and then merged.

Each scan defines four operations: evaluate over one window (``within``), aggregate a slice
(``summary``), derive a slice's carry-in value from the slice summaries (``inherited``), and
combine that value with the local result (``merged``).
``ordering`` uses only the first for groups that fit in one task, and all four for larger groups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    count,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    when,
)

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    merged: Callable[[Column, Column], Column]
    # Spark takes quadratic time for frames that extend from a row to the end of its group, so
    # look-ahead scans run in reverse sort order instead.
    backwards: bool = False
    finish: Callable[[Column], Column] = lambda result: result


class Aggregator(NamedTuple):
    """An aggregate function that ignores nulls, and a function to merge two partial results."""

    aggregate: Callable[[Column], Column]
    merged: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda a, b: coalesce(a + b, a, b))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)
BIT_OR = Aggregator(bit_or, lambda a, b: coalesce(a.bitwiseOR(b), a, b))


def row_number() -> Scan:
    """Number the rows of each group, starting at 1."""
    return Scan(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda sort_key: count("*"),
        inherited=lambda counts, slice_window: F.sum(counts).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merged=SUM.merged,
    )


def cumulative_agg(aggregator: Aggregator, value: Column | str) -> Scan:
    """Aggregate ``value`` over the group's rows up to and including the current row."""
    return _build_aggregate_scan(aggregator, value, _CUMULATIVE_FRAME)


def preceding_agg(aggregator: Aggregator, value: Column | str) -> Scan:
    """Aggregate ``value`` over the group's preceding rows; null if there are none."""
    return _build_aggregate_scan(aggregator, value, _PRECEDING_FRAME)


def following_agg(aggregator: Aggregator, value: Column | str) -> Scan:
    """Aggregate ``value`` over the group's following rows; null if there are none."""
    return _build_aggregate_scan(aggregator, value, _PRECEDING_FRAME, backwards=True)


def partition_agg(aggregator: Aggregator, value: Column | str) -> Scan:
    """Aggregate ``value`` over all rows of the group."""
    return _build_aggregate_scan(aggregator, value, _UNBOUNDED_FRAME)


def forward_fill(value: Column) -> Scan:
    """Return the nearest non-null value at or before the current row."""
    return _build_fill_scan(value, max_by, backwards=False)


def backward_fill(value: Column) -> Scan:
    """Return the nearest non-null value at or after the current row."""
    return _build_fill_scan(value, min_by, backwards=True)


def lag(value: Column | str) -> Scan:
    """Return the previous row's value, or null on the first row."""
    return _build_offset_scan(value, F.lag, max_by)


def lead(value: Column | str) -> Scan:
    """Return the next row's value, or null on the last row."""
    return _build_offset_scan(value, F.lead, min_by)


def _build_aggregate_scan(
    aggregator: Aggregator, value: Column | str, frame: tuple[int, int], backwards=False
) -> Scan:
    slice_frame = _UNBOUNDED_FRAME if frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
    return Scan(
        within=lambda window: aggregator.aggregate(value).over(
            window.rowsBetween(*frame)
        ),
        summary=lambda sort_key: aggregator.aggregate(value),
        inherited=lambda partials, slice_window: aggregator.aggregate(partials).over(
            slice_window.rowsBetween(*slice_frame)
        ),
        merged=(
            (lambda local, overall: coalesce(overall, local))
            if frame == _UNBOUNDED_FRAME
            else aggregator.merged
        ),
        backwards=backwards,
    )


def _build_fill_scan(value: Column, boundary_agg: Callable, backwards: bool) -> Scan:
    return Scan(
        within=lambda window: last(value, True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: boundary_agg(value, when(value.isNotNull(), sort_key)),
        inherited=lambda boundaries, slice_window: last(boundaries, True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merged=coalesce,
        backwards=backwards,
    )


def _build_offset_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    # The struct distinguishes a null in the adjacent row from having no adjacent row in the slice.
    wrapped = named_struct(lit("value"), value)
    return Scan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        inherited=lambda boundaries, slice_window: offset_fn(boundaries).over(
            slice_window
        ),
        merged=coalesce,
        finish=lambda result: result["value"],
    )
