"""What the corpus operators need from the cluster: Arrow tasks, staged tables and shared files."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickpath.functions.values import total
from clickpath.session import settings_applied
from clickpath.sources import files, scratch

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[object]

_PACKAGE_ARCHIVE = "clickpath-code.zip"
_READ_BUFFER_BYTES = 1 << 20
_MIN_ROWS_PER_CORE = 1_000

# Staged text is bulky, and once it is written nothing reads the shuffle files that led to it.
_STAGING_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_ship_package_lock = threading.Lock()


def map_batches(
    rows: DataFrame, function: Callable[..., Iterable[Columns]], schema: str, **options
) -> DataFrame:
    """``mapInArrow`` for a ``function(batches, **options)`` that yields lists of columns."""
    with _ship_package_lock:
        _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def task(batches: Batches) -> Batches:
        for columns in function(batches, **options):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    task.__name__ = function.__name__
    return rows.mapInArrow(task, schema)


def stage(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, and free the shuffle files that it took."""
    with settings_applied(rows.sparkSession, _STAGING_SETTINGS):
        return scratch.stage(rows)


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """The same rows, dealt out to the cores if their scan would leave half or more of them idle.

    They are staged, since Spark would push a costly filter below a mere shuffle.
    """
    per_task = rows.groupBy(spark_partition_id()).count()
    busy, count = per_task.agg(F.count("*"), total("count")).first()
    tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_CORE
    )
    return stage(rows.repartition(tasks)) if 0 < 2 * busy <= tasks else rows


def open_file(name: str, buffer_bytes: int = _READ_BUFFER_BYTES) -> BinaryIO:
    """Open a shared file for reading at any offset. It needs no Spark session."""
    system, path = _resolve_filesystem(name)
    return io.BufferedReader(system.open_input_file(path), buffer_bytes)


@contextmanager
def task_file(name: str) -> Iterator[BinaryIO]:
    """Write a shared file from a task.

    It stays hidden until it is whole, so a lost attempt leaves nothing that a reader would see.
    A second attempt takes the place of the first.
    """
    system, path = _resolve_filesystem(name)
    draft = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, path)


def _resolve_filesystem(name: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = name.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), name
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:/{quote(rest, safe='/:@')}"
    )


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application."""
    context = spark.sparkContext
    if any(name.endswith(_PACKAGE_ARCHIVE) for name in context.listFiles):
        return
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    name = files.qualify_path(
        spark, f"{scratch.resolve_output_folder(spark, None)}/{_PACKAGE_ARCHIVE}"
    )
    files.create_file(spark, name, content.getvalue())
    context.addPyFile(name)
