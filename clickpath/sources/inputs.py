"""Readers for the input tables.

Each input is a Parquet file or folder named ``<table>.parquet``, or a table named ``<table>``
published by another job, such as a validated or deduplicated export. The daily export can also
be read in its raw form, from ``events_YYYYMMDD`` folders.
"""

from __future__ import annotations

import hashlib
import warnings
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from clickpath import schemas
from clickpath.functions.times import ALL_DATES, DateRange
from clickpath.session import (
    configure_scan_partition_size,
    enable_skew_join_optimization,
)
from clickpath.sources import files
from clickpath.sources.shards import write_temp_shards, list_shards, read_shards
from clickpath.sources.tables import Table

# Session setting that limits reads to shards in a date range, e.g. "2025-03-04..2025-03-06".
SHARDS_SETTING = "spark.clickpath.shards"

INPUT_SCHEMAS = {
    "ga4_events": schemas.EXPORT,
    "ga4_intraday": schemas.EXPORT,
    "stored_sessions": schemas.SESSIONS,
    "stored_users": schemas.USERS,
    "product_variants": schemas.CATALOG,
    "channel_rules": schemas.CHANNEL_RULES,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}

# Tables that do not exist yet on a shop's first run.
HISTORY_TABLES = ("stored_sessions", "stored_users")


def input_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, raising ``SchemaError`` on a mismatch.

    The file schema is validated first because an explicit schema reads missing columns as null.
    """
    published_table = Table(spark, f"{data_dir}/{table}")
    if published_table.exists:
        return schemas.enforce_schema(
            published_table.read(), INPUT_SCHEMAS[table], table
        )
    path = input_path(data_dir, table)
    schema = schemas.to_struct_type(INPUT_SCHEMAS[table])
    if table in HISTORY_TABLES and not files.glob(spark, path):
        warnings.warn(
            f"{path} does not exist; starting without that history", stacklevel=2
        )
        return spark.createDataFrame([], schema).limit(0)
    schemas.enforce_schema(spark.read.parquet(path), INPUT_SCHEMAS[table], table)
    return spark.read.schema(schema).parquet(path)


def read_export(
    spark: SparkSession, data_dir: str, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Read the daily export, one row per delivered event, within the configured shard range.

    An export partitioned by event date is also pruned to ``date_range`` plus a two-day margin.
    """
    enable_skew_join_optimization(spark)
    configure_scan_partition_size(spark)
    published_table = Table(spark, f"{data_dir}/ga4_events")
    if (
        published_table.exists
        and "date_ist" in (stored_df := published_table.read()).columns
    ):
        # Widen the range because the table may have been partitioned in another time zone.
        pruned_df = stored_df.filter(date_range.widened(2).hold("date_ist"))
        export_df = schemas.enforce_schema(pruned_df, schemas.EXPORT, "ga4_events")
    elif _has_export_table(spark, data_dir) or not list_shards(spark, data_dir):
        export_df = read_input(spark, data_dir, "ga4_events")
    else:
        return read_shards(spark, get_export_shards(spark, data_dir))
    return export_df.filter(_get_shard_range(spark).hold("shard_date"))


def get_export_shards(spark: SparkSession, data_dir: str) -> dict[date, str]:
    """Return in-range shard paths by date, first sharding the export table if no shards exist."""
    if not (shards := list_shards(spark, data_dir)):
        shards = list_shards(spark, write_temp_shards(read_export(spark, data_dir)))
    shard_range = _get_shard_range(spark)
    return {
        shard_date: path
        for shard_date, path in shards.items()
        if shard_date in shard_range
    }


def read_stored_model(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Read a model table. Return None if it is missing or an export (the fresher source) exists."""
    table = Table(spark, f"{data_dir}/{table_name}")
    if (
        not table.exists
        or _has_export_table(spark, data_dir)
        or list_shards(spark, data_dir)
    ):
        return None
    enable_skew_join_optimization(spark)
    configure_scan_partition_size(spark)
    return table.read()


def compute_run_fingerprint(settings: object, *input_dfs: DataFrame) -> str:
    """Hash a run's settings and input file metadata to distinguish a restart from a new run."""
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    digests = [
        df.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
        for df in input_dfs
        if not df.isEmpty()
    ]
    shard_range = _get_shard_range(input_dfs[0].sparkSession)
    return hashlib.sha256(repr((settings, shard_range, digests)).encode()).hexdigest()


def _has_export_table(spark: SparkSession, data_dir: str) -> bool:
    has_parquet = files.exists(spark, input_path(data_dir, "ga4_events"))
    return has_parquet or Table(spark, f"{data_dir}/ga4_events").exists


def _get_shard_range(spark: SparkSession) -> DateRange:
    return DateRange.parse(spark.conf.get(SHARDS_SETTING, ""))
