"""Column helpers for flags, ids and totals."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, isnull, lit, when

# Placeholder values that the collector sends for a missing id.
PLACEHOLDER_IDS = ("", "(not set)")


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_event(*names: str) -> Column:
    """Return whether the row's ``event`` is one of ``names``."""
    return col("event").isin(*names)


def has_session_keys() -> Column:
    """Return whether both ``user_id`` and ``ga_session_id`` are non-null."""
    return col("user_id").isNotNull() & col("ga_session_id").isNotNull()


def is_valid_id(col_name: str) -> Column:
    """Return whether an id is neither null nor a placeholder. The result is never null."""
    return col(col_name).isNotNull() & ~col(col_name).isin(*PLACEHOLDER_IDS)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def extract_fields(struct: str, *names: str) -> list[Column]:
    """Extract struct fields as columns aliased to their field names."""
    return [col(f"{struct}.{name}").alias(name) for name in names]


def matching_names(**conditions: Column) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def nulls_last_sort_fields(*names: str) -> list[Column]:
    """Build struct fields that sort by the given columns with nulls last instead of first."""
    return [c for name in names for c in (isnull(name).alias(f"no_{name}"), col(name))]
