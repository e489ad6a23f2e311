"""Data retention for stored tables: partition expiry and unused file cleanup."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from clickpath.functions.times import today
from clickpath.operators.joins import attach
from clickpath.sources.scratch import stage
from clickpath.sources.tables import Table


def table_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "events",
    run_date: date | None = None,
    days_kept: int | None = None,
    grace_hours: float = 168.0,
) -> DataFrame:
    """Drop a table's expired partitions, clean up unused files and return row counts per day.

    ``data_dir`` is the table's parent folder. Partitions older than the run date minus
    ``days_kept`` are dropped in one commit. Without ``days_kept``, nothing expires and the table
    need not be partitioned by date. The loaded-shard metadata is preserved, so later loads do not
    restore expired rows.

    Files that have been unreferenced for ``grace_hours`` are then deleted if this process wrote
    them. Files from earlier runs are only listed in the table's ``removable`` folder, and still
    count towards ``rows_in_files`` until the storage owner deletes them.
    """
    target = Table.open(spark, f"{data_dir}/{table}")
    counts_before = stage(
        _aggregate_by_day(target.read(), count("*").alias("rows_before"))
    )
    if days_kept is not None:
        drop_expired_partitions(target, (run_date or today()) - timedelta(days_kept))
    target.clean_up(timedelta(hours=grace_hours))

    retained = target.read()
    user_count = count_distinct(
        "user_id" if "user_id" in retained.columns else lit(None)
    )
    counts_after = _aggregate_by_day(
        retained, count("*").alias("rows_after"), user_count.alias("users_after")
    )
    counts_on_disk = _aggregate_by_day(
        target.read_all_files(), count("*").alias("rows_in_files")
    )
    report = attach(
        attach(counts_before, counts_after, ["date_ist"], "left"),
        counts_on_disk,
        ["date_ist"],
        "left",
    )
    return report.fillna(0)


def drop_expired_partitions(table: Table, cutoff_date: date) -> None:
    """Drop partitions dated before ``cutoff_date`` without rewriting the remaining rows."""
    if table.folders and table.partition_by[:1] != ["date_ist"]:
        raise ValueError(
            f"{table.path} is not divided by date_ist, so its days cannot expire"
        )
    if expired := {
        name for name in table.partitions if name < f"date_ist={cutoff_date}"
    }:
        table.drop(expired)


def _aggregate_by_day(df: DataFrame, *aggregations: Column) -> DataFrame:
    day = col("date_ist") if "date_ist" in df.columns else lit(None).cast("date")
    return df.groupBy(day.alias("date_ist")).agg(*aggregations)
