"""Parquet tables with atomic commits, so that any job can be safely interrupted and rerun.

Every write goes to a new folder, ``data/write=<id>/``. It becomes visible only once a JSON
manifest in ``commits/`` lists it, along with the retained partition folders. The manifest also
stores the job's progress metadata (``notes``), keeping data and progress consistent. Files are
never overwritten and only ``clean_up`` deletes them, so a job can read the same table it is
writing. A table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import time
import warnings
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from clickpath.operators.joins import semi_join, anti_join
from clickpath.sources import files
from clickpath.sources.scratch import resolve_output_folder
from clickpath.sources.writing import write_files

# Compact a partition once it has this many folders, to limit the number of small files.
MAX_FOLDERS_PER_PARTITION = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DuplicateKeyError(ValueError):
    """A write was not committed because it contains duplicate keys."""


class Table:
    """A Parquet table partitioned by ``partition_by`` columns of type date, integer or boolean.

    Partitions are identified by folder name, such as ``date_ist=2025-03-04``. If ``key`` is given,
    each write is checked for duplicate keys before it is committed. Files are sorted by
    ``sort_by`` to enable data skipping on those columns. Disable ``rebalance`` if the input is
    already clustered by partition. Write methods accept progress metadata (``notes``) as
    keyword arguments; entries that are omitted keep their previous values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.rebalance = rebalance
        self._state = {"version": 0, "folders": [], "notes": {}}
        if latest_version := self._latest_version():
            self._state = self._read_commit(latest_version)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table, inferring its partition columns from the folder names."""
        table = cls(spark, path)
        segments = min(table.folders, default="").split("/")[1:]
        table.partition_by = [segment.partition("=")[0] for segment in segments]
        return table

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def notes(self) -> dict:
        """The progress metadata committed with the data."""
        return self._state["notes"]

    @property
    def folders(self) -> list[str]:
        """The folders under ``data/`` referenced by the current version."""
        return self._state["folders"]

    @property
    def partitions(self) -> set[str]:
        """The names of the partitions that contain data."""
        return set(map(_parse_partition_name, self.folders))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return _collect_partition_names(df, self.partition_by)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read committed rows, optionally limited to ``partitions``. Partition pruning applies."""
        if not self.exists:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(self._state["schema"])
        selected_folders = [
            f
            for f in self.folders
            if partitions is None or _parse_partition_name(f) in partitions
        ]
        return self._scan(selected_folders, schema)

    def read_all_files(self) -> DataFrame:
        """Read all data files in storage, including those outside the current version."""
        return self._scan(
            self._list("write=*"), StructType.fromJson(self._state["schema"])
        )

    def lookup(self, scope: DataFrame) -> DataFrame:
        """Return the rows that match ``scope``, using all its columns as the join key."""
        return semi_join(self._candidates(scope), scope)

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._commit([], schema, {})
        return self

    def overwrite(self, df: DataFrame, **notes) -> Table:
        """Replace the contents of the table with ``df``."""
        return self.swap(self.partitions, df, **notes)

    def append(self, df: DataFrame, **notes) -> Table:
        """Append ``df``. New columns are allowed and read as null for existing rows."""
        return self.swap((), df, **notes)

    def upsert(self, df: DataFrame, **notes) -> Table:
        """Upsert ``df`` by key, replacing matching rows in any partition.

        ``df`` is evaluated more than once, so stage it if it is expensive to compute.
        """
        return self.replace(df.select(*self.key), df, **notes)

    def replace(self, scope: DataFrame, df: DataFrame, **notes) -> Table:
        """Delete the rows that match ``scope`` on all its columns, and insert ``df``."""
        if not self.exists:
            return self.append(df, **notes)
        return self.update(scope, lambda matched_df: df, **notes)

    def update(
        self, scope: DataFrame, transform: Callable[[DataFrame], DataFrame], **notes
    ) -> Table:
        """Replace the rows matching ``scope`` on all its columns with their ``transform`` result.

        Only the affected partitions are rewritten. ``scope`` is evaluated more than once.
        """
        affected_partitions = self._partitions_within(scope)
        existing_df = self.read(affected_partitions)
        updated_df = transform(semi_join(existing_df, scope))
        return self.swap(
            affected_partitions,
            anti_join(existing_df, scope).unionByName(updated_df),
            **notes,
        )

    def swap(self, partitions: Collection[str], df: DataFrame, **notes) -> Table:
        """Drop the given partitions and append ``df`` in a single commit."""
        folder_counts = Counter(
            p for p in map(_parse_partition_name, self.folders) if p not in partitions
        )
        partitions_to_compact = {
            name for name, n in folder_counts.items() if n >= MAX_FOLDERS_PER_PARTITION
        }
        if partitions_to_compact:
            df = df.unionByName(
                self.read(partitions_to_compact), allowMissingColumns=True
            )
        new_folders = self._write(df)
        if self.key:
            self._refuse_repeated_keys(self._scan(new_folders, df.schema))
        retained_partitions = folder_counts.keys() - partitions_to_compact
        retained_folders = [
            folder
            for folder in self.folders
            if _parse_partition_name(folder) in retained_partitions
        ]
        return self._commit(retained_folders + new_folders, df.schema, notes)

    def drop(self, partitions: Collection[str], **notes) -> Table:
        """Drop the given partitions. Their files remain in storage until ``clean_up``."""
        retained_folders = [
            folder
            for folder in self.folders
            if _parse_partition_name(folder) not in partitions
        ]
        return self._commit(
            retained_folders, StructType.fromJson(self._state["schema"]), notes
        )

    def unused_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List dropped, superseded or uncommitted folders unused for at least ``retention``."""
        cutoff = time.time() - retention.total_seconds()
        referenced_folders = set(self.folders)

        def is_within_retention(path: str) -> bool:
            return (
                bool(retention)
                and files.get_modification_time(self.spark, path) > cutoff
            )

        for version in range(self.version, 1, -1):
            if not is_within_retention(self._commit_file(version)):
                break
            referenced_folders.update(self._read_commit(version - 1)["folders"])
        referenced_writes = {folder.partition("/")[0] for folder in referenced_folders}
        write_paths = files.glob(self.spark, f"{self.path}/data/write=*")
        write_paths = [
            path
            for path in write_paths
            if path.rpartition("/")[2] not in referenced_writes
        ]
        stale_folders = {
            folder for write in referenced_writes for folder in self._list(write)
        } - referenced_folders
        unused_paths = [
            *write_paths,
            *(f"{self.path}/data/{folder}" for folder in sorted(stale_folders)),
        ]
        return [path for path in unused_paths if not is_within_retention(path)]

    def clean_up(self, retention: timedelta = timedelta(0)) -> list[str]:
        """Delete the ``unused_folders`` written by this process and return the rest.

        The library never deletes data from other runs. Those folders are listed, one per line, in
        a new file under ``removable/`` for the storage owner to delete.
        """
        remaining_folders = [
            f
            for f in self.unused_folders(retention)
            if not files.remove_owned_folder(self.spark, f)
        ]
        text = "".join(
            f"{files.qualify_path(self.spark, folder)}\n"
            for folder in remaining_folders
        )
        listing_path = f"{self.path}/removable/{hashlib.sha256(text.encode()).hexdigest()[:16]}.txt"
        if remaining_folders:
            if not files.exists(self.spark, listing_path):
                files.create_text(self.spark, listing_path, text)
            warnings.warn(
                f"unused data of earlier runs remains; see {listing_path}", stacklevel=2
            )
        return remaining_folders

    def _candidates(self, scope: DataFrame) -> DataFrame:
        """Read the table, pruning on any partition columns present in ``scope``."""
        pruning_columns = [
            column for column in self.partition_by if column in scope.columns
        ]
        if not pruning_columns or not self.folders:
            return self.read()
        scope_partitions = _collect_partition_names(scope, pruning_columns)
        prefixes = tuple(f"{column}=" for column in pruning_columns)

        def matches_scope(partition: str) -> bool:
            return (
                "/".join(p for p in partition.split("/") if p.startswith(prefixes))
                in scope_partitions
            )

        return self.read(set(filter(matches_scope, self.partitions)))

    def _partitions_within(self, scope: DataFrame) -> set[str]:
        """Return the partitions affected by ``scope``.

        If ``scope`` lacks a partition column, scan the table for matches, reading only the
        columns needed to locate them.
        """
        if not self.folders or not self.partition_by:
            return self.partitions
        has_partition_columns = set(self.partition_by) <= set(scope.columns)
        return self.partitions_of(
            scope if has_partition_columns else self.lookup(scope)
        )

    def _write(self, df: DataFrame) -> list[str]:
        folder = files.create_owned_folder(self.spark, f"{self.path}/data/write=")
        if self.partition_by and self.rebalance:
            # Rebalance to write fewer files per partition and split those too large for one task.
            df = df.hint("rebalance", *self.partition_by)
        write_files(df, folder, self.partition_by, self.sort_by)
        return self._list(folder.rpartition("/")[2])

    def _list(self, write_pattern: str) -> list[str]:
        segments = [write_pattern, *(f"{column}=*" for column in self.partition_by)]
        paths = files.glob(self.spark, "/".join([self.path, "data", *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = f"{self.path}/data"
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        df = reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{f}" for f in folders)
        )
        return df.select(*schema.names)

    def _refuse_repeated_keys(self, df: DataFrame) -> None:
        duplicate = df.groupBy(*self.key).count().filter(col("count") > 1).first()
        if duplicate:
            raise DuplicateKeyError(f"{self.path}: {duplicate.asDict()}")

    def _commit(self, folders: list[str], schema: StructType, notes: dict) -> Table:
        state = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": {**self.notes, **notes},
        }
        files.create_text(
            self.spark, self._commit_file(state["version"]), json.dumps(state)
        )
        self._state = state
        return self

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _read_commit(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._commit_file(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the commit files.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def publish(
    df: DataFrame,
    out_dir: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    key: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table ``name`` in the job's output folder with ``df`` and read it back."""
    spark = df.sparkSession
    table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/{name}", partition_by, key
    )
    return table.overwrite(df).read()


def _collect_partition_names(df: DataFrame, columns: Sequence[str]) -> set[str]:
    segment_exprs = [
        concat(lit(f"{c}="), coalesce(col(c).cast("string"), lit(_NULL_PARTITION)))
        for c in columns
    ]
    partitions_df = df.select(*columns).distinct()
    return {
        name
        for (name,) in partitions_df.select(concat_ws("/", *segment_exprs)).collect()
    }


def _parse_partition_name(folder: str) -> str:
    return folder.partition("/")[2]
