"""Read the export as a stream and apply each micro-batch to tables exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from clickpath import schemas
from clickpath.functions.times import DAY, HOUR, period_index
from clickpath.session import settings_applied
from clickpath.sources import files
from clickpath.sources.inputs import input_path
from clickpath.sources.scratch import stage, temporary_stages
from clickpath.sources.tables import Table

# Spark config key. When set to an interval such as "5 minutes", jobs run until they are stopped.
TRIGGER_INTERVAL_SETTING = "spark.clickpath.triggerInterval"

DEFAULT_BATCHES = 3
# Split a large backlog into more micro-batches to limit the work lost on interruption.
MAX_FILES_PER_BATCH = 10_000

# A micro-batch rewrites every partition it affects. Use the longest span that keeps partitions
# within MAX_PARTITION_ROWS, falling back to the shortest.
PARTITION_SPANS = (DAY, 6 * HOUR, HOUR)
MAX_PARTITION_ROWS = 20_000

# How long a long-running job retains superseded files for concurrent readers.
READER_GRACE_PERIOD = timedelta(hours=1)

# Store state on executor disks rather than in memory, and checkpoint only the changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps the export's user, event and timestamp columns to their names in the event table.
ACTION_COLUMNS = {
    "user_pseudo_id": "user_id",
    "event_name": "event",
    "event_timestamp": "event_ts",
}


@dataclass(frozen=True)
class Feed:
    """A stream of export rows and the folder that holds a job's tables and checkpoint."""

    rows: DataFrame
    source: str
    folder: str
    interval: str | None = None
    _tables: list[Table] = field(default_factory=list)

    @cached_property
    def span(self) -> int:
        """The time span of each table partition, computed and saved on the job's first run."""
        spark = self.rows.sparkSession
        span_path = f"{self.folder}/partition_span"
        if not files.exists(spark, span_path):
            timestamps = spark.read.schema("event_timestamp bigint").parquet(
                self.source
            )
            daily_counts = timestamps.groupBy(
                period_index(col("event_timestamp"), DAY)
            ).count()
            max_daily_rows = daily_counts.agg(F.max("count")).first()[0] or math.inf
            max_span = MAX_PARTITION_ROWS / max_daily_rows * DAY
            valid_spans = [span for span in PARTITION_SPANS if span <= max_span]
            files.create_text(
                spark, span_path, str(max(valid_spans, default=min(PARTITION_SPANS)))
            )
        return int(files.read_text(spark, span_path))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Register and return a table in the job's folder."""
        self._tables.append(
            Table(self.rows.sparkSession, f"{self.folder}/{name}", partition_by)
        )
        return self._tables[-1]

    def drain(self, writer: DataStreamWriter) -> None:
        """Process files added since the last run, either once or at every trigger interval."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with settings_applied(self.rows.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            query = writer.trigger(**trigger).start()
        query.awaitTermination()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
        mode: str = "append",
    ) -> None:
        """Call ``apply_batch(condense(batch_df), batch_id)`` for each micro-batch of a derived stream.

        The result of ``condense`` is staged, so ``apply_batch`` can read it repeatedly and outside
        the stream's own session. Spark replays the last batch after an interruption, so
        ``apply_batch`` must check ``is_batch_applied`` to stay idempotent.
        """
        spark = self.rows.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages():
                apply_batch(stage(condense(batch_df), spark), batch_id)
            for table in self._tables if self.interval else ():
                table.clean_up(READER_GRACE_PERIOD)

        self.drain(stream_df.writeStream.outputMode(mode).foreachBatch(process_batch))


def is_batch_applied(table: Table, batch: int) -> bool:
    """Return whether the batch is already committed. Writes record its ID in ``notes["batch"]``."""
    return table.notes.get("batch", -1) >= batch


def open_feed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    batches: int,
    columns: Iterable[str] = tuple(schemas.EXPORT),
) -> Feed:
    """Stream columns of an export table, reading the backlog in about ``batches`` micro-batches.

    A directory is streamed in place, so later runs pick up new files. A single file cannot be
    read incrementally, so it is split once into smaller files in the job's folder.
    """
    path = input_path(data_dir, table)
    schema = schemas.to_struct_type(schemas.subset(schemas.EXPORT, columns))
    if files.is_file(spark, path) or _count_files(spark, path):
        schemas.enforce_schema(
            spark.read.parquet(path), schemas.subset(schemas.EXPORT, columns), table
        )
    if files.is_file(spark, path):
        path = _split(spark.read.schema(schema).parquet(path), folder, batches)
    interval = spark.conf.get(TRIGGER_INTERVAL_SETTING, None)
    files_per_batch = MAX_FILES_PER_BATCH
    if not interval:
        files_per_batch = min(
            files_per_batch, max(1, math.ceil(_count_files(spark, path) / batches))
        )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return Feed(reader.parquet(path).select(*schema.names), path, folder, interval)


def _count_files(spark: SparkSession, folder: str) -> int:
    return spark.read.format("binaryFile").load(folder).count()


def _split(df: DataFrame, folder: str, batches: int) -> str:
    spark, path = df.sparkSession, f"{folder}/feed"
    if not files.glob(spark, path):
        temp_path = files.TemporaryFolder(spark, folder).path
        rows_per_file = math.ceil(
            df.count() / batches / spark.sparkContext.defaultParallelism
        )
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            temp_path
        )
        files.rename(spark, temp_path, path)
    return path
