"""Read and write raw export shards: one folder per day, named ``events_YYYYMMDD``."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, to_date

from clickpath import schemas
from clickpath.session import configure_scan_partition_size
from clickpath.sources import files
from clickpath.sources.scratch import get_shared_folder
from clickpath.sources.writing import write_files

_PARALLEL_SCHEMA_CHECKS = 8


def list_shards(spark: SparkSession, folder: str) -> dict[date, str]:
    """Return the shard paths in ``folder``, keyed by date."""
    paths = files.glob(spark, f"{folder}/events_{'[0-9]' * 8}")
    return {datetime.strptime(path[-8:], "%Y%m%d").date(): path for path in paths}


def read_shards(spark: SparkSession, shards: Mapping[date, str]) -> DataFrame:
    """Read shards in a single scan, deriving ``shard_date`` from each row's folder name.

    Raises ``SchemaError`` if a required column is missing or has the wrong type in any shard.
    """
    configure_scan_partition_size(spark)
    if not shards:
        return spark.createDataFrame([], schemas.to_struct_type(schemas.EXPORT)).limit(
            0
        )

    @inheritable_thread_target(spark)
    def validate_shard_schema(path: str) -> None:
        shard_df = spark.read.option("mergeSchema", True).parquet(path)
        schemas.enforce_schema(shard_df, schemas.SHARD, path)

    with ThreadPoolExecutor(_PARALLEL_SCHEMA_CHECKS) as pool:
        list(pool.map(validate_shard_schema, shards.values()))
    df = spark.read.schema(schemas.to_struct_type(schemas.SHARD)).parquet(
        *shards.values()
    )
    date_suffix = regexp_extract("_metadata.file_path", r"/events_(\d{8})/[^/]+$", 1)
    return df.withColumn("shard_date", to_date(date_suffix, "yyyyMMdd"))


def write_shards(export_df: DataFrame, folder: str) -> None:
    """Write an export table as daily shards. Raise ``FileExistsError`` if a shard exists."""
    spark = export_df.sparkSession
    staging_folder = files.TemporaryFolder(spark, folder).path
    write_files(export_df, staging_folder, ["shard_date"])
    for path in files.glob(spark, f"{staging_folder}/shard_date=*"):
        shard_date = date.fromisoformat(path.rpartition("=")[2])
        files.rename(spark, path, f"{folder}/events_{shard_date:%Y%m%d}")


def write_temp_shards(export_df: DataFrame) -> str:
    """Write shards to a folder that is deleted on application exit, and return its path."""
    spark = export_df.sparkSession
    folder = files.TemporaryFolder(spark, get_shared_folder(spark)).path
    write_shards(export_df, folder)
    return folder
