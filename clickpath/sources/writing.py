"""Parquet writer for tables and shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickpath.session import settings_applied

# Keep one writer open per partition to avoid Spark's default sort by partition columns.
# A task that exceeds this many partitions falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def write_files(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Append ``df`` to ``folder`` without a shuffle, sorting each file by ``sort_by``."""
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = (
        df.write.mode("append").option("compression", "zstd").partitionBy(*partition_by)
    )
    with settings_applied(df.sparkSession, {} if sort_by else _CONCURRENT_WRITERS_CONF):
        writer.parquet(folder)
