"""Utilities for paths and small state files on any file system that Spark supports."""

import json
import re
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import ConcurrentWriteError

# Names that Spark ignores, excluding its own markers and checksums. Partitions such as ``_day=1`` are still read.
_HIDDEN_DATA_FILE_PATTERN = re.compile(r"_(?!SUCCESS$)[^=]*|\.(?!.*\.crc$).*")

# Parquet v2 uses delta encoding for increasing IDs and timestamps, and prefix compression for strings.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write zstd-compressed Parquet v2 to a new folder, regardless of the session's defaults."""
    df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, for operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def hidden_data(self, folder: str) -> list[str]:
        """Recursively list non-empty data paths that Spark skips because their names start with ``_`` or ``.``."""
        parent_glob, hidden_paths = folder, []
        while self._fs.globStatus(self._path(f"{parent_glob}/*")):
            paths = (
                entry.getPath()
                for entry in self._fs.globStatus(self._path(f"{parent_glob}/[_.]*"))
            )
            hidden_paths += [
                path
                for path in paths
                if _HIDDEN_DATA_FILE_PATTERN.fullmatch(path.getName())
            ]
            parent_glob += "/*"
        return [
            path.toString()
            for path in hidden_paths
            if self._fs.getContentSummary(path).getLength()
        ]

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def uri_path(self, path: str) -> str:
        """Return the absolute path, percent-encoded to match Spark's ``_metadata.file_path``."""
        return self._fs.makeQualified(self._path(path)).toUri().getRawPath()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the path already exists."""
        folder, _, _ = path.rpartition("/")
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._fs.rename(
            self._path(temp_path), self._path(path)
        ):
            return True
        self.delete(temp_path)
        return False

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


class CommitLog:
    """An append-only log of versioned JSON files, where the highest version holds the current state.

    Entries are immutable. Writers use optimistic concurrency control: each commits the version after
    the one it read, so if two start from the same version, the second commit fails.
    """

    def __init__(self, fs: FileSystem, folder: str):
        self._files = fs
        self._folder = folder

    def has(self, version: int) -> bool:
        return self._files.exists(self._entry_path(version))

    def latest(self) -> dict[str, Any] | None:
        """Return the entry with the highest version, or None if the log is empty.

        Versions are contiguous from 1, so a binary search finds it without listing an ever-growing folder.
        """
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self.has(version),
        )
        return (
            json.loads(self._files.read_text(self._entry_path(version)))
            if version
            else None
        )

    def publish(self, version: int, entry: dict[str, Any]) -> None:
        if not self._files.create(
            self._entry_path(version), json.dumps(entry, indent=1)
        ):
            raise ConcurrentWriteError(
                f"another writer published entry {version} of {self._folder} first"
            )

    def _entry_path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
