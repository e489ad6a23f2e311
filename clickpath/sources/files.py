"""File listing and small-file I/O through the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import SparkSession

# Fully qualified paths of the folders this process created with ``create_owned_folder``.
_owned_folders: set[str] = set()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path in sort order, or None if nothing matches."""
    fs, path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[-1].getPath().toString() if statuses else None


def exists(spark: SparkSession, name: str) -> bool:
    """Return whether a file or folder exists at the given path."""
    fs, path = _get_fs_and_path(spark, name)
    return fs.exists(path)


def get_modification_time(spark: SparkSession, name: str) -> float:
    """Return the modification time of a file or folder, in seconds since the epoch."""
    fs, path = _get_fs_and_path(spark, name)
    return fs.getFileStatus(path).getModificationTime() / 1000


def is_file(spark: SparkSession, name: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, path = _get_fs_and_path(spark, name)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def read_text(spark: SparkSession, name: str) -> str:
    """Read a small UTF-8 text file."""
    fs, path = _get_fs_and_path(spark, name)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, name: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file``."""
    create_file(spark, name, text.encode())


def create_file(spark: SparkSession, name: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    temp_name = f"{name}.{uuid.uuid4().hex}.draft"
    fs, path = _get_fs_and_path(spark, temp_name)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename(spark, temp_name, name)


def rename(spark: SparkSession, draft: str, name: str) -> None:
    """Rename ``draft`` to ``name``; raise ``FileExistsError`` on a conflict or failed rename."""
    fs, source = _get_fs_and_path(spark, draft)
    _, target = _get_fs_and_path(spark, name)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(name)


def qualify_path(spark: SparkSession, name: str) -> str:
    """Return the path with its scheme and host, so it resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, name)
    return fs.makeQualified(path).toString()


def ensure_empty_folder(spark: SparkSession, name: str) -> str:
    """Create a folder if needed and return its qualified path. Raise if it is not empty."""
    fs, path = _get_fs_and_path(spark, name)
    if fs.exists(path) and fs.listStatusIterator(path).hasNext():
        raise FileExistsError(name)
    fs.mkdirs(path)
    return qualify_path(spark, name)


def create_owned_folder(spark: SparkSession, prefix: str) -> str:
    """Create a ``<prefix><uuid>`` folder that ``remove_owned_folder`` is allowed to delete."""
    folder = ensure_empty_folder(spark, f"{prefix}{uuid.uuid4().hex}")
    _owned_folders.add(folder)
    return folder


def remove_owned_folder(spark: SparkSession, name: str) -> bool:
    """Delete a folder only if this process owns it or an ancestor. Return True if deleted."""
    parts = qualify_path(spark, name).split("/")
    if _owned_folders.isdisjoint(accumulate(parts, "{}/{}".format)):
        return False
    fs, path = _get_fs_and_path(spark, name)
    return fs.delete(path, True)


class TemporaryFolder:
    """A new folder under ``parent``, deleted by ``remove`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/stage-{uuid.uuid4().hex}"
        self._system, self._made = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def _get_fs_and_path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
