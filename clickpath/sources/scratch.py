"""Staging of intermediate results in shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickpath.sources import files

_scope: ContextVar[list[files.TemporaryFolder]] = ContextVar("staged folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickpath-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new folder that is deleted on application exit."""
    return out_dir or files.TemporaryFolder(spark, get_shared_folder(spark)).path


def stage(
    df: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, using ``spark`` if given.

    This truncates the lineage like a checkpoint, but preserves column pruning and gives the
    optimizer accurate size statistics, so Spark broadcasts the result only if it is small.
    ``options`` are passed to the Parquet writer.
    """
    return _write(df, spark or df.sparkSession, _scope.get([]), **options)[0]


class RollingStage:
    """Stage the state of a loop, deleting the previous call's output on each call.

    The state outlives any ``temporary_stages`` block opened inside the loop.
    """

    def __init__(self):
        self._folder: files.TemporaryFolder | None = None
        self._scope = _scope.get([])

    def __call__(self, df: DataFrame) -> DataFrame:
        staged_df, folder = _write(df, df.sparkSession, self._scope)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return staged_df


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data staged inside the block when the block exits, instead of on application exit."""
    staged_folders: list[files.TemporaryFolder] = []
    token = _scope.set(staged_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in staged_folders:
            folder.remove()


def _write(
    df: DataFrame,
    spark: SparkSession,
    scope: list[files.TemporaryFolder],
    **options: str,
) -> tuple[DataFrame, files.TemporaryFolder]:
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    scope.append(folder)
    df.write.mode("append").options(**options).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path), folder
