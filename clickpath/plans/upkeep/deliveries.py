"""Export ingestion jobs: validation, deduplication, intraday merging and sampling.

Each job writes an export table to its own subfolder of ``out_dir``: ``accepted``,
``deduplicated``, ``current`` or ``sample``. That folder can be the ``data_dir`` of other jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from clickpath import schemas
from clickpath.functions.params import int_param
from clickpath.functions.times import local_date
from clickpath.functions.values import to_flag
from clickpath.operators.copies import split_by_key_uniqueness
from clickpath.operators.events import EVENT_KEY_COLUMNS, with_event_keys
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import get_export_shards, read_export, read_input
from clickpath.sources.scratch import resolve_output_folder
from clickpath.sources.shards import read_shards
from clickpath.sources.tables import Table, publish

_SAMPLE_BUCKETS = 2**32

# Scalar columns that are identical across all duplicates of an event.
_DEDUP_KEY = ["user_pseudo_id", "event_timestamp", "event_name"]


def export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Ingest export shards by local date, quarantine invalid rows and return counts by status.

    Reads the ``events_YYYYMMDD`` folders in ``data_dir``. If there are none, the export
    table in ``data_dir`` is first split into such folders.
    """
    shards = get_export_shards(spark, data_dir)
    accepted, quarantine = ingest_shards(
        spark, shards, resolve_output_folder(spark, out_dir), shop
    )
    written = (
        accepted.read()
        .withColumn("status", lit("accepted"))
        .unionByName(quarantine.read())
    )
    return written.groupBy("shard_date", "date_ist", "status").agg(
        count("*").alias("row_count")
    )


def ingest_shards(
    spark: SparkSession, shards: Mapping[date, str], out_dir: str, shop: Shop
) -> tuple[Table, Table]:
    """Load shards into the accepted and quarantine tables, and return both tables.

    Each shard has its own partitions, so reloading it replaces only that shard's rows.
    """
    df = read_shards(spark, shards).withColumns(
        {
            "date_ist": local_date(col("event_timestamp"), shop),
            "status": _validation_status(),
        }
    )
    is_valid = col("status") == "accepted"
    # Nearly all rows of a shard belong to one day, so they are written without a shuffle.
    partition_columns = ["date_ist", "shard_date"]
    accepted = Table(
        spark, f"{out_dir}/accepted/ga4_events", partition_columns, rebalance=False
    )
    quarantine = Table(spark, f"{out_dir}/export_quarantine", ["shard_date"])
    shard_suffixes = tuple(f"shard_date={day}" for day in shards)
    for table, output_df in [
        (accepted, df.filter(is_valid).drop("status")),
        (quarantine, df.filter(~is_valid)),
    ]:
        table.swap(
            {name for name in table.partitions if name.endswith(shard_suffixes)},
            output_df,
        )
    return accepted, quarantine


def _validation_status() -> Column:
    return (
        when(coalesce("user_pseudo_id", lit("")) == "", "no_user")
        .when(coalesce(array_size("event_params"), lit(0)) == 0, "no_params")
        .when(int_param("ga_session_id").isNull(), "no_session")
        .otherwise("accepted")
    )


def export_deduplicate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated export, keeping each event in its earliest shard.

    Duplicates are rows that match on every column except ``shard_date``. Returns one row per
    event with its first and last shard dates and its occurrence count.
    """
    unique, candidates = split_by_key_uniqueness(
        read_export(spark, data_dir), _DEDUP_KEY
    )
    unique = unique.withColumns(
        {"last_shard_date": col("shard_date"), "copies": lit(1)}
    )
    deduplicated = candidates.groupBy(*schemas.SHARD).agg(
        F.min("shard_date").alias("shard_date"),
        F.max("shard_date").alias("last_shard_date"),
        count("*").alias("copies"),
    )
    return _publish_events(
        unique, deduplicated, out_dir, "deduplicated", "shard_date"
    ).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        col("shard_date").alias("first_shard_date"),
        "last_shard_date",
        "copies",
    )


def _publish_events(
    unique: DataFrame,
    deduplicated: DataFrame,
    out_dir: str | None,
    folder: str,
    date_column: str,
) -> DataFrame:
    """Write an export table partitioned by ``date_column``, without shuffling the unique rows."""
    spark = unique.sparkSession
    path = f"{resolve_output_folder(spark, out_dir)}/{folder}/ga4_events"
    events = deduplicated.hint("rebalance", date_column).unionByName(unique)
    return Table(spark, path, [date_column], rebalance=False).overwrite(events).read()


def intraday_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Merge the intraday and daily exports into one row per event, preferring daily rows.

    The output table holds the full row from the preferred source's earliest shard. Returns
    each event with its origin and its row count in each source.
    """
    daily = read_export(spark, data_dir).withColumn("is_live", lit(False))
    intraday = read_input(spark, data_dir, "ga4_intraday")
    is_live = col("is_live")
    non_key_columns = [name for name in schemas.SHARD if name not in EVENT_KEY_COLUMNS]
    origin = when(is_live, "intraday").otherwise("daily")
    combined = daily.unionByName(intraday.withColumn("is_live", lit(True)))
    unique, candidates = split_by_key_uniqueness(combined, _DEDUP_KEY)
    unique = with_event_keys(unique, shop).withColumns(
        {
            "daily_rows": to_flag(~is_live),
            "intraday_rows": to_flag(is_live),
            "origin": origin,
        }
    )
    deduplicated = (
        with_event_keys(candidates, shop)
        .groupBy(*EVENT_KEY_COLUMNS, "date_ist")
        .agg(
            F.min(struct("is_live", "shard_date", *non_key_columns)).alias("winner"),
            count_if(~is_live).alias("daily_rows"),
            count_if(is_live).alias("intraday_rows"),
        )
        .select("*", "winner.*")
        .withColumn("origin", origin)
        .drop("winner", "is_live")
    )
    stored = _publish_events(
        unique.drop("is_live"), deduplicated, out_dir, "current", "date_ist"
    )
    return stored.select(
        *EVENT_KEY_COLUMNS, "origin", "shard_date", "daily_rows", "intraday_rows"
    )


def visitor_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: float = 0.1,
    salt: str = "visitors",
) -> DataFrame:
    """Write all export rows for a deterministic sample of visitors and return a row per visitor.

    Sampling depends only on a hash of ``salt`` and the id, so a higher rate only adds visitors.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    visitor_id = col("user_pseudo_id")
    bucket = pmod(xxhash64(lit(salt), visitor_id), lit(_SAMPLE_BUCKETS))
    is_sampled = visitor_id.isNotNull() & (bucket < rate * _SAMPLE_BUCKETS)
    stored = publish(
        read_export(spark, data_dir).filter(is_sampled), out_dir, "sample/ga4_events"
    )
    return stored.groupBy(visitor_id).agg(
        count("*").alias("events"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )
