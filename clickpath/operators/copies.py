"""Separate rows with unique keys from potential duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from clickpath.sources.scratch import stage

# Maximum number of 64-bit words in the duplicate-key bitmap, which bounds its broadcast size.
BITMAP_WORDS = 2**20


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str], num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique ``keys`` and potential duplicates.

    Null keys compare equal. Only key hashes are shuffled: duplicate hashes are recorded in a
    broadcast bitmap that every row is checked against. A unique row that collides with a set bit
    is treated as a potential duplicate, so false positives add work but never separate true
    duplicates. ``df`` is read again for each result.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    word_index = pmod(shiftright("_hash", 6), lit(num_words)).alias("_word")
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    bitmap = stage(
        duplicate_hashes.groupBy(word_index).agg(bit_or(bit_mask).alias("_marks"))
    )
    joined = hashed.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_unique = coalesce("_marks", lit(0)).bitwiseAND(bit_mask) == 0
    return joined.filter(is_unique).select(df.columns), joined.filter(
        ~is_unique
    ).select(df.columns)
