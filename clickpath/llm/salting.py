"""Salted joins for skewed data, where one key, such as a duplicate group or a host, may dominate.

Adaptive query execution only splits skewed partitions that it detects, and by default it sees only
the average block size for shuffles with more than 2,000 partitions. The operators already count
rows per key, so they salt hot keys explicitly, regardless of the session configuration.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from clickpath.functions.values import total
from clickpath.operators.joins import attach

MIN_ROWS_PER_SALT = 2_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts_df: DataFrame,
    how: str = "inner",
    join: Callable[..., DataFrame] = attach,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using ``join``, salting hot keys to spread them across tasks.

    ``key_counts_df`` holds the join keys and each key's row ``count``. It only affects the query
    plan, so it may be approximate or omit infrequent keys; it is read twice. A key is hot if its
    count exceeds one shuffle partition's share of the total. There are therefore fewer hot keys
    than partitions, which bounds both the broadcast size and the rows added to ``lookup_df``.
    """
    join_keys = [name for name in key_counts_df.columns if name != "count"]
    total_count, max_count = key_counts_df.agg(total("count"), F.max("count")).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(MIN_ROWS_PER_SALT, math.ceil(total_count / num_partitions))
    if (max_count or 0) <= rows_per_salt:
        return join(df, lookup_df, join_keys, how)
    salt_counts_df = key_counts_df.withColumn(
        "_salts", ceil(col("count") / rows_per_salt)
    )
    hot_keys_df = broadcast(salt_counts_df.drop("count").filter("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        # A join would stop Spark from seeing that staged key counts are small enough to broadcast.
        annotated_df = (
            salt_counts_df
            if input_df is key_counts_df
            else attach(input_df, hot_keys_df, join_keys, "left")
        )
        return annotated_df.withColumn("_salt", salt).drop("_salts")

    # The partition id is stable on retry (unlike a random salt) and splits duplicates (unlike a hash).
    salted_df = with_salt(df, spark_partition_id() % num_salts)
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop("_salt")
