"""Null-safe, skew-tolerant joins against tables with one row per key.

Spark splits skewed join partitions only if both sides come directly from a shuffle. A side that
was just aggregated by the join key does not, so a plain join leaves each hot key in a single task.
The null-safe condition used here forces a separate shuffle of that side. As usual, Spark uses a
broadcast join instead if one side is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def attach(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``per_key`` with null-safe equality. Keys must be unique in ``per_key``."""
    aliases = {name: f"_key_{name}" for name in keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(per_key.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a null-safe match in ``keys``, joining on all of its columns."""
    return attach(rows, keys.distinct(), keys.columns, "semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in ``keys``, joining on all of its columns."""
    return attach(rows, keys.distinct(), keys.columns, "anti")
