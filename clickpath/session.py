"""Spark session setup and tuning. Job results do not depend on these settings."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even when that requires an extra shuffle.
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Maximum input bytes per task. Events are about 30x larger in memory than on disk, and a task
# that sorts or groups its input holds them in memory.
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
EVENT_MAX_PARTITION_BYTES = "16m"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_SETTING: "true",
    # Without this, a shuffle of over 2,000 partitions reports average sizes, which hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "clickpath",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an existing session, unless already configured."""
    if spark.conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_SETTING, "true")


def configure_scan_partition_size(spark: SparkSession) -> None:
    """Size scan partitions to fit in task memory once decompressed, unless already configured."""
    if spark.conf.get(MAX_PARTITION_BYTES_SETTING, None) is None:
        spark.conf.set(MAX_PARTITION_BYTES_SETTING, EVENT_MAX_PARTITION_BYTES)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_num_tasks(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Estimate a task count, at least one per core, for work Spark cannot infer from input size."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )
