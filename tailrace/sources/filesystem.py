"""File operations missing from the DataFrame API, on any file system Spark is configured for."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StorePath:
    """A file or directory path, accessed through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StorePath:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def existing(self) -> StorePath:
        """Return this path, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(str(self))
        return self

    def n_bytes(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._store.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        statuses = self._store.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a small file atomically, raising ``FileExistsError`` rather than overwriting."""
        staging_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._store.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._store.rename(staging_path, self._path):
            self._store.delete(staging_path, False)
            raise FileExistsError(str(self))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def child_until_exit(self, prefix: str) -> StorePath:
        """Create a unique subdirectory; only that subdirectory is deleted on process exit."""
        child = self._make_child(prefix)
        self._store.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[StorePath]:
        """Create a unique subdirectory; only that subdirectory is deleted on context exit."""
        child = self._make_child(prefix)
        try:
            yield child
        finally:
            self._store.delete(child._path, True)

    def _make_child(self, prefix: str) -> StorePath:
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        return child
